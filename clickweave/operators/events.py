"""Row-level preparation and cleaning of the event log."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import PAIR_COLUMNS
from clickweave.operators.skew import lookup_join

MAX_INLINE_CODES = 1_000


def flag_contacts(
    clicks: DataFrame, event_codes: DataFrame, max_inline: int = MAX_INLINE_CODES
) -> DataFrame:
    """Add ``is_contact`` and drop rows with an unknown event code. Supports streaming ``clicks``.

    Up to ``max_inline`` codes are inlined as a scan predicate, avoiding a join skewed by a few hot codes.
    """
    event_codes = event_codes.select("event", "is_contact")
    codes = event_codes.take(max_inline + 1)
    if len(codes) > max_inline:
        return clicks.join(event_codes, "event").select(*clicks.columns, "is_contact")
    event = F.col("event")
    is_contact_code = event.isin([code.event for code in codes if code.is_contact])
    valid_clicks = clicks.where(event.isin([code.event for code in codes]))
    return valid_clicks.withColumn("is_contact", is_contact_code.cast("int"))


def drop_null_ids(events: DataFrame) -> DataFrame:
    """Drop events with a null ``cookie`` or ``node``."""
    return events.where("cookie IS NOT NULL AND node IS NOT NULL")


def is_contact() -> Column:
    """Return a predicate matching events flagged as contacts."""
    return F.col("is_contact") != 0


def event_time() -> Column:
    """Cast ``event_date`` to ``timestamp_ntz`` so later operations are independent of the session time zone."""
    return F.col("event_date").cast("timestamp_ntz")


def min_event_time(clicks: DataFrame) -> datetime | None:
    """Return the earliest event time, or None if there are no events."""
    return clicks.agg(F.min(event_time())).first()[0]


def max_event_time(clicks: DataFrame) -> datetime | None:
    """Return the latest event time, or None if there are no events."""
    return clicks.agg(F.max(event_time())).first()[0]


def event_time_bounds(
    clicks: DataFrame, event_codes: DataFrame
) -> tuple[datetime | None, datetime | None]:
    """Return ``min_event_time`` of all events and ``max_event_time`` of those with a known code, in one scan."""
    by_code = clicks.groupBy("event").agg(
        F.min(event_time()).alias("first"), F.max(event_time()).alias("last")
    )
    max_known_time = F.max(F.when(F.isnotnull("is_contact"), F.col("last")))
    return tuple(
        by_code.join(event_codes, "event", "left")
        .agg(F.min("first"), max_known_time)
        .first()
    )


def with_week(clicks: DataFrame, origin: datetime | None = None) -> DataFrame:
    """Add a 1-based ``week`` number relative to ``origin`` (by default the earliest event time).

    The offset is the number of full days from the origin to the start of the event's date, so a
    partial first day counts as an extra day in week 1.
    """
    origin = origin or min_event_time(clicks)
    first_full_day = origin and origin.date() + timedelta(
        days=int(origin.time() != time.min)
    )
    days = F.datediff(event_time().cast("date"), F.lit(first_full_day).cast("date"))
    return clicks.withColumn(
        "week", (F.floor(F.greatest(days, F.lit(0)) / 7) + 1).cast("int")
    )


def frequent_pairs(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Return all events of the user-node pairs that have at least ``min_events`` events."""
    frequent = (
        events.groupBy(*PAIR_COLUMNS)
        .count()
        .where(F.col("count") >= min_events)
        .select(*PAIR_COLUMNS)
    )
    return lookup_join(events, frequent, PAIR_COLUMNS, "left_semi").select(
        *events.columns
    )


def dedupe_pairs(
    events: DataFrame, prefer_contact: bool = False, count_as: str | None = None
) -> DataFrame:
    """Deduplicate events to one full row per user-node pair. Supports streaming ``events``.

    Views take priority over contacts (reversed by ``prefer_contact``). Ties are broken by latest event,
    then smallest item (nulls last), then smallest event code. Partial aggregation reduces a hot pair to
    one row per task before the shuffle. ``count_as`` names an optional column for the pair's event count.
    """
    priority = F.struct(
        is_contact() == prefer_contact,
        "event_date",
        F.bitwise_not("item"),
        F.bitwise_not("event"),
    )
    payload = F.struct(
        *(column for column in events.columns if column not in PAIR_COLUMNS)
    )
    count_columns = [count_as] if count_as else []
    deduped = events.groupBy(*PAIR_COLUMNS).agg(
        F.max_by(payload, priority).alias("chosen"),
        *(F.count("*").alias(name) for name in count_columns),
    )
    return deduped.select("*", "chosen.*").select(*events.columns, *count_columns)


def place_counts(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute ``n_events`` per user, node and item, and left join the item's ``location`` and ``category``."""
    counts = (
        drop_null_ids(events)
        .groupBy(*PAIR_COLUMNS, "item")
        .agg(F.count("*").alias("n_events"))
    )
    # Null items never match. Salt them so they are not all shuffled to the same partition.
    counts = counts.withColumn(
        "salt", F.when(F.isnull("item"), F.hash(*PAIR_COLUMNS)).otherwise(0)
    )
    items = catalogue.select("item", "location", "category", F.lit(0).alias("salt"))
    return lookup_join(counts, items, ["item", "salt"], "left").drop("salt")
