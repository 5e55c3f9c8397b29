import random

import pytest

from clickweave.llm import substrings
from clickweave.llm.documents import document_key
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_text,
    split,
    sorted_tuples,
)


def find_duplicate_word_positions(texts: dict, window_size: int) -> dict:
    """Return each text's word positions covered by a previously seen n-gram, scanning texts in key order."""
    seen, duplicate_positions = set(), {}
    for key, text in sorted(texts.items()):
        tokens, duplicate_positions[key] = split(text), set()
        for start in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[start : start + window_size])
            if ngram in seen:
                duplicate_positions[key] |= set(range(start, start + window_size))
            seen.add(ngram)
    return duplicate_positions


def assert_matches_brute_force(docs, window_size: int, anchor_size: int) -> None:
    rows = docs.select(document_key().alias("key"), "doc_id", "text").collect()
    duplicate_positions = find_duplicate_word_positions(
        {row.key: row.text for row in rows}, window_size
    )
    expected = [
        (
            row.doc_id,
            len(tokens),
            len(removed),
            [word for index, word in enumerate(tokens) if index not in removed],
            "mine",
        )
        for row in rows
        for tokens, removed in [(split(row.text), duplicate_positions[row.key])]
    ]
    actual = substrings.remove_repeats(docs, window_size, anchor_size).collect()
    assert sorted_tuples(
        (r.doc_id, r.n_words, r.n_removed, split(r.text), r.key) for r in actual
    ) == sorted_tuples(expected)
    assert [row.text for row in actual].count(None) == [row.text for row in rows].count(
        None
    )


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    passage, line = make_text(70, 1), make_text(13, 2)
    rows = [
        (3, f"{make_text(100, 3)} {line} {make_text(30, 4)}"),
        (4, f"{make_text(9, 5)} {line} {make_text(9, 6)} {passage}"),
        (5, f"{make_text(50, 7)} {make_text(9, 5)} {line} {make_text(9, 6)}"),
        (6, "the " * 300),
        (
            7,
            f"{make_text(19, 8)} x {make_text(19, 8)} y {make_text(20, 9)} z {make_text(20, 9)}",
        ),
        (8, passage.upper()),
        (-1, make_text(500, 907)),
        (None, passage),
        *(
            (100 + n, f"{make_text(n, 100 + n)}\n{passage}\n{make_text(5, 200 + n)}")
            for n in range(40)
        ),
    ]
    assert_matches_brute_force(
        make_documents(spark, rows + make_edge_case_rows()), 20, 8
    )


def test_remove_repeats_is_exact_when_all_anchors_are_shared(spark):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(200)))) for n in range(40)]
    assert_matches_brute_force(make_documents(spark, rows), 9, 3)


def test_repeats_are_maximal_and_include_source_location(spark):
    passage = make_text(300, 1)
    docs = make_documents(
        spark,
        [
            (1, f"{make_text(7, 2)} {passage} end"),
            (2, f"A\n\nheading:  {passage}\tand\nmore "),
        ],
    )
    assert substrings.find_repeats(docs).collect() == [(2, 2, 302, 1, 7)]
    assert (
        substrings.remove_repeats(docs).where("doc_id = 2").first().text
        == "A\n\nheading:  and\nmore "
    )


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor_words"):
        substrings.find_repeats(make_documents(spark, []), min_words=5, anchor_words=6)
