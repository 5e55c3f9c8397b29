import random
from itertools import combinations

import pytest

from clickweave.llm.decontamination import (
    find_class_overlaps,
    drop_contaminated,
    find_overlaps,
)
from clickweave.llm.documents import BENCHMARK_SCHEMA
from clickweave.llm.spaced_seeds import SpacedSeeds
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_text,
    sorted_tuples,
    words,
)


def reference_overlap(text: list[str], item: list[str]) -> tuple[int, int] | None:
    length = min(len(item), 13)
    starts = [
        text_start
        for text_start in range(len(text) - length + 1)
        for item_start in range(len(item) - length + 1)
        if sum(
            a != b
            for a, b in zip(text[text_start : text_start + length], item[item_start:])
        )
        <= (length == 13) + (length >= 7)
    ]
    return (min(starts), max(starts) + length) if starts else None


def assert_matches_brute_force(
    spark, texts: list[list[str]], items: list[list[str]], seeds=SpacedSeeds()
) -> list:
    docs = make_documents(spark, list(enumerate(map(" ".join, texts))))
    overlaps_df = find_overlaps(
        docs,
        spark.createDataFrame(list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA),
        seeds,
    )
    expected = [
        [
            (n, *span)
            for n, item in enumerate(items)
            if (span := reference_overlap(text, item))
        ]
        for text in texts
    ]
    assert {row.doc_id: row.overlaps for row in overlaps_df.collect()} == dict(
        enumerate(expected)
    )
    return expected


@pytest.fixture(
    params=[SpacedSeeds(), SpacedSeeds(max_wordings=0)],
    ids=["plain seeds", "all seeds lengthened"],
)
def seeds(request) -> SpacedSeeds:
    return request.param


def test_tolerates_two_substitutions_at_any_position_but_not_three(spark, seeds):
    item = words(13, 1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    variants = [
        ["other" if pos in positions else word for pos, word in enumerate(item)]
        for positions in substitutions
    ]
    rows = [
        (n, " ".join([*words(240 + n % 20, n + 2), *passage]))
        for n, passage in enumerate(variants)
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item))], BENCHMARK_SCHEMA)
    actual = find_overlaps(make_documents(spark, rows), benchmark, seeds).collect()
    assert {row.doc_id: row.overlaps for row in actual if row.contaminated} == {
        n: [(7, 240 + n % 20, 253 + n % 20)]
        for n, positions in enumerate(substitutions)
        if len(positions) == 2
    }


def test_overlaps_match_brute_force_with_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    texts = [rng.choices("abc", k=rng.randrange(13, 300)) for _ in range(40)]
    items = [rng.choices("abc", k=rng.randrange(13, 40)) for _ in range(10)]
    expected = assert_matches_brute_force(spark, texts, items)
    assert [] in expected and sum(map(len, expected)) > 20


def test_finds_all_overlaps_with_hot_seeds_and_all_item_lengths(spark):
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randrange(24)) for _ in range(150)]
    items = [rng.choices("abc", k=rng.randrange(13, 40)) for _ in range(40)]
    items += [
        rng.choices("abc", k=length) for length in range(1, 13) for _ in range(3)
    ] + [["a"] * 20, *items[:5]]
    texts += [
        ["a"] * 15,
        *(
            [*item[:pos], "d", *item[pos + 1 :]]
            for item in items[40:76:3]
            for pos in range(12)
        ),
    ]
    expected = assert_matches_brute_force(
        spark, texts, items, SpacedSeeds(max_wordings=1)
    )
    assert {
        min(len(items[n]), 13) for overlaps in expected for n, _, _ in overlaps
    } == set(range(1, 14))


@pytest.mark.parametrize("n_items", [128, 129, 400])
def test_template_matches_every_item_that_contains_it(spark, n_items):
    template = words(11, 1)
    items = [[*template, f"question{n}", *words(14, n + 2)] for n in range(n_items)]
    texts = [
        [*template, "and", "more"],
        items[111],
        [*template[:10], "and", "then", "some"],
    ]
    assert list(map(len, assert_matches_brute_force(spark, texts, items))) == [
        n_items,
        n_items,
        0,
    ]


def test_shared_template_matches_collapse_into_one_item_class(spark):
    benchmark = spark.createDataFrame(
        [(n, f"{make_text(20, 1)} question{n} part{n} end{n}") for n in range(300)],
        BENCHMARK_SCHEMA,
    )
    overlaps = find_class_overlaps(
        make_documents(
            spark, [(n, f"{make_text(20, 1)} {make_text(9, n + 2)}") for n in range(50)]
        ),
        benchmark,
    )
    spans = overlaps.spans.collect()
    (item_class,) = {row.item_class for row in spans}
    assert (
        len(spans) == 50
        and overlaps.members.where(f"item_class = {item_class}").count() == 300
    )


def test_scripts_without_spaces_are_matched_by_character(spark):
    # These questions are synthetic test data.
    items = [
        "小明有十二个苹果，他给了小红五个，又买了三个，现在他一共有多少个苹果？",
        "ประเทศไทยมีกี่จังหวัดในภาคเหนือ",
        "東京タワーの高さは？",
    ]
    texts = [
        f"今天的作业是{items[0].replace('五', '六')}请回答",
        f"คำถามคือ{items[1]}ครับ",
        f"ねえ{items[2]}",
        "小明有十二个朋友。",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    actual = find_overlaps(
        make_documents(spark, list(enumerate(texts))), benchmark
    ).collect()
    assert {row.doc_id: [span.item_id for span in row.overlaps] for row in actual} == {
        0: [0],
        1: [1],
        2: [2],
        3: [],
    }


def test_drop_contaminated_handles_edge_case_rows_and_short_items(spark, seeds):
    short_item = words(9, 1)
    tiny_item = make_text(5, 2)
    question = make_text(30, 3)
    items = [
        (1, " ".join(short_item)),
        (2, tiny_item),
        (3, question),
        (3, question),
        (None, make_text(45, 906)),
        (4, None),
        (5, ""),
    ]
    contaminated = [
        (1, f"Q: {', '.join(short_item).upper()}?"),
        (None, f"{make_text(30_000, 4)}\n{question}"),
        (905, make_text(45, 906)),
    ]
    contaminated += [(2, tiny_item), (3, " ".join([*short_item[:-1], "other"]))]
    clean = [
        (4, f"{make_text(4, 2)} other"),
        (5, " ".join(["other", *short_item[1:-1], "other"])),
    ]
    clean += [row for row in make_edge_case_rows() if row not in contaminated]
    decontaminated_df = drop_contaminated(
        make_documents(spark, contaminated + clean),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        seeds,
    )
    assert sorted_tuples(decontaminated_df.collect()) == sorted_tuples(
        make_documents(spark, clean).collect()
    )


def test_keeps_all_documents_when_no_benchmark_item_meets_min_tokens(spark):
    benchmark = spark.createDataFrame([(1, "Yes.")], BENCHMARK_SCHEMA)
    docs = make_documents(spark, [(1, "yes")])
    assert drop_contaminated(docs, benchmark, SpacedSeeds(min_tokens=2)).count() == 1
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("1111111",))
