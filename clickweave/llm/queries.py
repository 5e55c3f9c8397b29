"""Queries that run each corpus operator on a full table in a data directory. Most return one row per document.

The ``*_SQL`` constants are DuckDB reference queries for the results that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (
    context_tree,
    decontamination,
    filter_audit,
    jaccard,
    licenses,
    mixing,
    pii,
    quality,
    simhash,
    substrings,
    unigram,
)
from clickweave.llm.documents import (
    typed_literal,
    in_fold,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    split_words,
    text_or_empty,
)
from clickweave.llm.language import LanguageIdentifier
from clickweave.llm.license_templates import EXACT_PHRASES
from clickweave.llm.secret_scan import SecretScanner
from clickweave.llm.whitening import Whitening
from clickweave.operators.skew import lookup_join
from clickweave.sources.scratch import store

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_EXPR}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
           unnest(list_filter(range(len(words)), lambda p: words[p + 1:p + len(phrase)] = phrase)) AS start
    FROM texts, phrases WHERE list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document declares. The ``base`` columns count only the three exact phrases."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    exact_matches = F.filter(
        "licenses", lambda match: match.template < len(EXACT_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches.start).cast("long").alias("first_word"),
        F.array_max(exact_matches.start).cast("long").alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, plus the number and kinds of replacements."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymised = pii.replace_personal_data(docs, pii.get_surrogate_key(spark))
    return pseudonymised.withColumn("kinds", F.array_join("kinds", ","))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


TEXT_SIGNALS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_EXPR} AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), windows AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM tokens
), twice AS (
    SELECT doc_id, start FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM twice, range(8) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality signals and results, with ``source`` as host. ``base_failed`` flags short or repetitive texts."""
    evaluated = quality.evaluate_quality(read_documents(spark, data_dir), host="source")
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's candidate count and the spans that the default forest model classifies as secrets.

    ``source`` is used as the file path. See ``SecretScanner.scan`` for edge cases.
    """
    docs = read_documents(spark, data_dir)
    return SecretScanner.for_corpus(docs).scan(docs, path="source")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's share of bytes proportional to the square root of its size."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's log10 probability under the context tree (``score``) and unigram baseline, holding out 1/7."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    baseline = unigram.unigram_scores(docs, ~held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    tree_scores = context_tree.context_tree_scores(docs, ~held_out).groupBy("key")
    tree_scores = tree_scores.agg(
        F.min("log10_probability").alias("score"),
        F.min("bits_per_byte").alias("bits_per_byte"),
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return lookup_join(baseline, tree_scores, "key").select(
        "doc_id", held_out.alias("held_out"), *metric_columns
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, and which items it matches."""
    overlaps = decontamination.find_overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids = F.array_join("overlaps.item_id", ",").alias("items")
    return overlaps.select(
        "doc_id", "contaminated", F.size("overlaps").alias("n_items"), item_ids
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and language span count, holding out 1/5 from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).label(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


UNREPEATED_WORDS_SQL = f"""
WITH tokens AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING) AS run
    FROM tokens
), judged AS (
    SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1 AS seen FROM windows
), marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, and report each document's removed word count and a hash of the rest."""
    deduplicated = substrings.remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", split_words(text_or_empty())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


SIMILAR_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_EXPR}, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[p + 1:p + 5], ' ')
                                  FOR p IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle) WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT links.doc_id, reach.other FROM links JOIN reach ON reach.doc_id = links.other
)
SELECT doc_id, len(shingles) AS n_shingles, (SELECT min(other) FROM reach WHERE doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sets.doc_id) AS n_links
FROM sets
"""


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component and degree, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.find_similar_groups(read_documents(spark, data_dir))


FILTER_STEPS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body, {_WORDS_EXPR} AS words FROM documents
), judged AS (
    SELECT part, quality, toxic,
           if(len(words) < 100, 'A', '') || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, step::INTEGER AS step, filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), fates AS (
    SELECT *, contains(fails, letter) AS failing, translate(fails, left(filter_order, step - 1), '') != fails AS gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter, count(*) FILTER (NOT failing AND NOT gone) AS kept,
           count(*) FILTER (failing AND NOT gone) AS removed, count(*) FILTER (failing AND gone) AS redundant,
           count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (failing AND NOT gone AND quality = 1) AS good_lost,
           count(*) FILTER (failing AND NOT gone AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""


def filter_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-language removal counts for all 120 permutations of five text filters.

    The filters are labelled A (too short), B (repetitive), C (excessive capitals), D (symbols) and E (exact duplicate).
    """
    evaluated = filter_audit.evaluate_text_filters(
        read_documents(spark, data_dir), part="lang"
    )
    labelled = filter_audit.with_labels(evaluated, read_labels(spark, data_dir))
    failures = dict(zip("ABCDE", map(F.col, filter_audit.TEXT_FILTERS)))
    steps = filter_audit.audit_filters(
        labelled, failures, "part", {"good": F.col("good"), "toxic": F.col("toxic")}
    )
    metric_columns = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    return steps.select(
        "part",
        F.array_join("filter_order", "").alias("filter_order"),
        "step",
        *metric_columns,
    )


DEVIATIONS_SQL = """
WITH entries AS (
    SELECT vec_id, unnest(range(len(embedding))) AS dimension,
           floor(1024 * unnest(embedding)::DOUBLE)::HUGEINT + 100000 AS x
    FROM embeddings WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
), totals AS (
    SELECT dimension, count(*) AS n, sum(x) AS total FROM entries GROUP BY dimension
)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM entries JOIN totals USING (dimension) GROUP BY vec_id, n
"""


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid embedding's top eight components, one per row. ``deviation`` is null on 64-bit overflow."""
    vectors = read_embeddings(spark, data_dir)
    model = Whitening.fit(vectors)
    transformed = store(model.transform(vectors).drop("embedding"))
    return transformed.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        typed_literal(model.explained, "array<double>")[F.col("pos")].alias(
            "explained"
        ),
        F.lit(model.identity_error(transformed)).alias("identity_error"),
    )
