"""PII pseudonymisation with realistic surrogates, using built-in Spark functions.

Only texts that may contain PII are parsed. Their mentions are exploded into rows, each distinct entity is assigned
a surrogate, and the texts are reassembled. All other texts pass through without a shuffle.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import entities, people
from clickweave.llm.documents import (
    bind,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from clickweave.llm.surrogates import ENTITY_KEYS, assign_surrogates
from clickweave.operators.skew import lookup_join
from clickweave.sources.scratch import store, get_folder_manager, temporary_tables

SECRET_CONFIG_KEY = "spark.clickweave.surrogate.secret"

# Scope for entities that are identified across the corpus rather than per document.
_GLOBAL_SCOPE = -1

_RESULT_COLUMNS = ("text", "n_replaced", "kinds")

_log = logging.getLogger(__name__)


def get_surrogate_key(spark: SparkSession) -> str:
    """Read the key from ``spark.clickweave.surrogate.secret``. The default is public and only suitable for testing."""
    if key := spark.conf.get(SECRET_CONFIG_KEY, None):
        return key
    _log.warning(
        "%s is not set, so surrogates come from a public key and can be traced back",
        SECRET_CONFIG_KEY,
    )
    return "trial key"


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace the PII in ``text``, and add ``n_replaced`` and the sorted ``kinds`` of PII detected.

    E-mail, street, IP and MAC addresses, and phone, card, bank account and social security numbers keep their format.
    Each maps to one unique surrogate across the corpus, which never collides with a real value in the corpus.
    Names keep their gender and script, and have the same guarantees per document. Standalone, inflected and all-caps
    occurrences of a name's words in that document are also replaced. An ambiguous name, such as Will, is left as is
    where it merely starts a sentence. The ``people.MIN_SCORE`` threshold is inclusive. Output is deterministic for a
    given ``secret_key`` and corpus. Intermediate tables contain raw PII and are deleted on exit, even on failure.

    Texts without PII, including null and empty ones, are unchanged. Long texts are scanned in full. Rows are
    rewritten independently, so ids may be null or duplicated, and identical texts stay identical. Other columns
    pass through, unless their name collides with an added column. Empty input gives an empty result.
    """
    may_have_pii = entities.may_have_entities(text_or_empty())
    folder_manager = get_folder_manager(docs.sparkSession)
    with temporary_tables(docs.sparkSession):
        rewritten = store(
            _pseudonymize_documents(
                store(_parse_documents(docs.where(may_have_pii))), docs, secret_key
            ),
            folder_manager,
        )
    default_columns = [
        F.lit(0).alias("n_replaced"),
        F.array().cast("array<string>").alias("kinds"),
    ]
    unchanged = docs.where(~may_have_pii).select(
        *prefix_input_columns(docs), "text", *default_columns
    )
    return restore_input_columns(unchanged, *_RESULT_COLUMNS).union(
        restore_input_columns(rewritten, *_RESULT_COLUMNS)
    )


def _parse_documents(docs: DataFrame) -> DataFrame:
    """Parse texts into ``name_spans``, ``mentions`` and ``gaps``. The row id ``number`` is only stable once stored."""

    def parse_text(spans):
        return entities.split_at_mentions(F.col("text"), F.size(spans) > 0).withField(
            "name_spans", spans
        )

    parsed_docs = docs.select(
        *prefix_input_columns(docs),
        F.inline(F.array(bind(people.extract_name_spans(F.col("text")), parse_text))),
    )
    return parsed_docs.withColumns(
        {"number": F.monotonically_increasing_id(), "input_text": F.lit("")}
    )


def _pseudonymize_documents(
    parsed_docs: DataFrame, docs: DataFrame, secret_key: str
) -> DataFrame:
    names = people.extract_name_words(
        parsed_docs.select(F.col("number").alias("scope"), F.inline("name_spans")), docs
    )
    names = store(names.withColumn("kind", F.lit(entities.NAME)))
    mentions = store(_resolve_mentions(parsed_docs, names))
    identifiers = mentions.where(F.col("kind") != entities.NAME).select(
        *ENTITY_KEYS, F.lit("").alias("pool")
    )
    distinct_entities = (
        identifiers.union(names.select(*ENTITY_KEYS, "pool"))
        .groupBy(*ENTITY_KEYS)
        .agg(F.min("pool").alias("pool"))
    )
    return _reassemble_documents(
        parsed_docs,
        lookup_join(
            mentions,
            assign_surrogates(distinct_entities, secret_key),
            ENTITY_KEYS,
            "left",
        ),
    )


def _resolve_mentions(parsed_docs: DataFrame, names: DataFrame) -> DataFrame:
    """Resolve mentions to entities. ``value`` is empty for a capitalised word that is not a name in that context."""
    mention = F.col("mention")
    kind = F.col("kind")
    form = F.col("form")
    indexed_mentions = F.posexplode(F.arrays_zip("mentions", "openers")).alias(
        "place", "entry"
    )
    mentions = (
        parsed_docs.select("number", indexed_mentions)
        .selectExpr(
            "number", "place", "entry.mentions AS mention", "entry.openers AS is_opener"
        )
        .withColumn("kind", F.explode(F.array(entities.classify_mention(mention))))
        .withColumn("form", entities.normalize_mention(mention, kind))
    )
    # Latin names may take a plural or genitive "s". If that form was also detected as a name, use the base form.
    forms = names.selectExpr(
        "scope AS number",
        "explode(array(value, value || 's')) AS form",
        "value",
        "is_wordlike",
    )
    forms = forms.groupBy("number", "form").agg(
        F.expr("min(value) AS name"), F.expr("any(is_wordlike) AS is_wordlike")
    )
    name = F.when(F.col("is_wordlike") & F.col("is_opener"), "").otherwise(
        F.coalesce("name", F.lit(""))
    )
    is_name = kind == entities.NAME
    entity_columns = {
        "scope": F.when(is_name, F.col("number")).otherwise(_GLOBAL_SCOPE)
    }
    entity_columns["value"] = F.when(is_name, name).otherwise(form)
    return lookup_join(mentions, forms, ["number", "form"], "left").withColumns(
        entity_columns
    )


def _reassemble_documents(parsed_docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Rebuild the texts, returning the input and result columns. Mentions without a ``surrogate`` are unchanged."""
    mention = F.col("mention")
    kind = F.col("kind")
    pool = F.col("pool")
    surrogate = F.concat("surrogate", F.substr("form", F.length("value") + 1))
    output_text = F.when(surrogate.isNull(), mention).otherwise(
        entities.format_like_mention(mention, kind, surrogate, pool)
    )
    replacement = F.struct(
        "place",
        output_text.alias("wording"),
        F.when(surrogate.isNotNull(), kind).alias("kind"),
    )
    replacements = mentions.groupBy("number").agg(
        F.sort_array(F.collect_list(replacement)).alias("pieces")
    )

    text = F.array_join(
        F.zip_with(
            "gaps", "pieces.wording", lambda gap, word: F.concat_ws("", gap, word)
        ),
        "",
    )
    kinds = F.array_compact("pieces.kind")
    result = parsed_docs.join(replacements, "number", "left").withColumn(
        "pieces", F.coalesce("pieces", F.array())
    )
    result = result.withColumns(
        {
            "text": text,
            "n_replaced": F.size(kinds),
            "kinds": F.sort_array(F.array_distinct(kinds)),
        }
    )
    return result.drop("number", "mentions", "gaps", "openers", "name_spans", "pieces")
