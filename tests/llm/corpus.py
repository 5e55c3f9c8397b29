"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th he in er an ing tion st ou wh ly ble sh".split(),
    "de": "ein sch ung keit ach ü ö pf tz ver ge ber ß".split(),
    "es": "ción ez rr ñ ado os as ll ue ja mente ó í".split(),
    "ru": "ов ст ни ра ко по ый ая же чи лю ще".split(),
}

# Names that operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = "row key score words n_words copy position rate number kinds spans overlaps fingerprint host".split()
CONFLICTING_COLUMNS += ["input_text", "N_Removed", "dotted.name"]


def words(n: int, seed: int, language: str = "en") -> list[str]:
    rng = random.Random(f"{language} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4))) for _ in range(n)
    ]


def make_text(n: int, seed: int, language: str = "en") -> str:
    return " ".join(words(n, seed, language))


def make_documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns whose names collide with operator columns."""
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering nulls, empty and long texts, duplicate rows and a duplicate id."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (None, make_text(40, 904)),
        (None, None),
        (905, make_text(40, 905)),
        (905, make_text(40, 905)),
        (905, make_text(45, 906)),
        (907, make_text(long_text_words, 907)),
        (908, "ÉCOLE naïve 😀 İstanbul \x00 é 漢字"),
    ]


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
