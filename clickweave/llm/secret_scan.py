"""Secret scanning: high-recall regexes find candidates, and a random forest filters out false positives."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import seeded_uniform
from clickweave.llm.documents import (
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from clickweave.llm.secret_candidates import extract_candidates
from clickweave.llm.secret_examples import SEED_WORDS, generate_synthetic_findings
from clickweave.llm.secret_features import Dictionary, extract_features
from clickweave.sources.scratch import materialize, store

FINDING_COLUMNS = ["path", "before", "value", "after"]

_CONTEXT_TERMS = 128

# Bootstrap sampling depends on the partitioning, so the partition count is fixed to make training reproducible.
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class SecretScanner:
    """Random forest classifier using a candidate's length, character bigrams, dictionary coverage, path and context."""

    dictionary: Dictionary
    forest: PipelineModel | None

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, findings: DataFrame | None = None
    ) -> "SecretScanner":
        """Train on synthetic findings plus any reviewed ``findings``, building the dictionary from ``docs``."""
        labelled = generate_synthetic_findings(docs.sparkSession).select(
            *FINDING_COLUMNS, "is_secret"
        )
        if findings is not None:
            labelled = labelled.union(findings.select(*labelled.columns))
        return cls.fit(labelled, Dictionary.fit(docs, SEED_WORDS))

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Dictionary,
        max_findings: int = 20_000,
        n_trees: int = 40,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on ``find_candidates`` output labelled with a boolean ``is_secret`` column.

        At most ``max_findings`` rows are sampled by hash. Unlabelled rows are dropped, and null strings are treated
        as empty. Unless both classes are present, no model is trained and the scanner reports every candidate.
        """
        labelled = findings.where("is_secret IS NOT NULL").select(
            *FINDING_COLUMNS, F.col("is_secret").cast("int").alias("label")
        )
        labelled = store(labelled.fillna(""))
        sample_key = seeded_uniform(seed, "findings", *labelled.columns)
        # Downsample to twice the limit first, so partitions don't each send ``max_findings`` rows to the global limit.
        downsampled = labelled.where(sample_key * labelled.count() < 2 * max_findings)
        sample = _prepare_features(
            store(downsampled.orderBy(sample_key).limit(max_findings)), dictionary
        )
        partitioned = sample.repartitionById(
            _TRAINING_PARTITIONS, (sample_key * _TRAINING_PARTITIONS).cast("int")
        )
        examples = materialize(
            partitioned.sortWithinPartitions(sample_key).select(
                "label", "shape", "terms"
            )
        )
        if examples.select("label").distinct().count() < 2:
            return cls(dictionary, None)
        stages = [
            CountVectorizer(
                inputCol="terms",
                outputCol="context",
                vocabSize=_CONTEXT_TERMS,
                binary=True,
            ),
            VectorSizeHint(
                inputCol="shape",
                size=len(examples.first().shape),
                handleInvalid="optimistic",
            ),
            VectorAssembler(inputCols=["shape", "context"], outputCol="features"),
            RandomForestClassifier(
                numTrees=n_trees,
                maxDepth=12,
                featureSubsetStrategy="onethird",
                seed=seed,
            ),
        ]
        return cls(dictionary, Pipeline(stages=stages).fit(examples))

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability that each candidate is a real secret.

        Null strings are treated as empty, and long values are not truncated. Rows are scored independently. Other
        columns pass through, and empty input gives an empty result. ``findings`` is read twice.
        """
        if self.forest is None:
            return findings.withColumn("score", F.lit(1.0))
        inputs = findings.select(
            *prefix_input_columns(findings), *FINDING_COLUMNS
        ).fillna("", FINDING_COLUMNS)
        scored = self.forest.transform(_prepare_features(inputs, self.dictionary))
        return restore_input_columns(
            scored.withColumn("score", vector_to_array("probability")[1]), "score"
        )

    def scan(
        self, docs: DataFrame, path: str | Column, min_score: float = 0.5
    ) -> DataFrame:
        """Return ``(doc_id, n_candidates, n_secrets, secrets)`` for each input row.

        ``secrets`` holds ``(start, end, score)`` for each candidate scoring at least ``min_score``, with zero-based
        character offsets. Secret values are omitted, so the report is safe to share. Null or empty texts have no
        candidates, long texts are not truncated, and null paths are treated as empty. Rows are scanned independently,
        so IDs may be null or duplicated. Other columns are ignored, and empty input gives an empty result.
        """
        report = docs.select(
            "doc_id",
            F.coalesce(path).alias("path"),
            extract_candidates(text_or_empty()).alias("candidates"),
        )
        report = store(report.withColumn("number", F.monotonically_increasing_id()))
        scored = self.score(report.select("number", "path", F.inline("candidates")))
        span = F.struct(
            "start", (F.col("start") + F.length("value")).alias("end"), "score"
        )
        spans = F.sort_array(F.collect_list(F.when(F.col("score") >= min_score, span)))
        report = report.join(
            scored.groupBy("number").agg(spans.alias("secrets")), "number", "left"
        )
        report = report.withColumn("secrets", F.coalesce("secrets", F.array()))
        return report.selectExpr(
            "doc_id",
            "size(candidates) AS n_candidates",
            "size(secrets) AS n_secrets",
            "secrets",
        )


def _prepare_features(findings: DataFrame, dictionary: Dictionary) -> DataFrame:
    return extract_features(findings, dictionary).withColumn(
        "shape", array_to_vector("numbers")
    )
