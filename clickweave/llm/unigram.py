"""Unigram language model with add-one (Laplace) smoothing, used as a baseline to make richer models' scores comparable."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.counting import (
    MAX_BROADCAST_FEATURES,
    WORD_FEATURES,
    count_features,
    sum_feature_values,
)
from clickweave.llm.documents import document_key
from clickweave.sources.scratch import store


def unigram_scores(
    docs: DataFrame, is_training: Column, max_broadcast: int = MAX_BROADCAST_FEATURES
) -> DataFrame:
    """Return ``(key, doc_id, n_tokens, n_known, train_tokens, log10_probability)`` for every input row.

    Each text is tokenized into words, with A-Z lowercased, plus an end-of-sequence (EOS) token. If the rows matching
    ``is_training`` have ``N`` tokens and vocabulary size ``V``, a token seen ``c`` times has probability
    ``(c + 1) / (N + V + 1)`` and is known if ``c > 0``. A null or empty text has only the EOS token. Duplicate rows
    are counted every time they occur. With no training rows, every token has probability 1.
    """
    counts = store(count_features(docs, WORD_FEATURES, is_training))
    n_eos_tokens = docs.where(is_training).count()
    n_words, n_distinct = counts.selectExpr(
        "coalesce(sum(n_training), 0)", "count_if(n_training > 0)"
    ).first()
    log_denominator = math.log10(
        n_words + n_eos_tokens + n_distinct + (n_eos_tokens > 0) + 1
    )

    feature_values = counts.selectExpr(
        "feature",
        "n",
        "log10(n_training + 1) AS log_count",
        "double(n_training > 0) AS known",
    )
    doc_sums = sum_feature_values(
        docs.select(document_key().alias("key"), "doc_id", "text"),
        WORD_FEATURES,
        feature_values,
        max_broadcast,
    )
    n_tokens = F.col("n_features") + 1
    return doc_sums.select(
        "key",
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(n_eos_tokens > 0)).alias("n_known"),
        F.lit(n_words + n_eos_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            + math.log10(n_eos_tokens + 1)
            - n_tokens * log_denominator
        ).alias("log10_probability"),
    )
