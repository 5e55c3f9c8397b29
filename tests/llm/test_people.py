import pytest

from clickweave.llm.people import find_common_words
from tests.llm.corpus import make_documents


@pytest.mark.parametrize(
    "max_broadcast, unasked",
    [(4, set()), (3, {"a"})],
    ids=["wanted words", "all words"],
)
def test_finds_same_common_candidate_words_with_and_without_broadcast(
    spark, max_broadcast, unasked
):
    texts = [*["a Rose Hill Baker"] * 4, "a rose hill Hill", None, ""]
    candidates_df = spark.createDataFrame(
        [[word] for word in ("rose", "rose", "hill", "baker", "absent")],
        "lowered string",
    )
    common_words_df = find_common_words(
        make_documents(spark, list(enumerate(texts))), candidates_df, max_broadcast
    )
    assert {row.lowered for row in common_words_df.collect()} == {"rose"} | unasked
