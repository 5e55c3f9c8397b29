"""Person name detection using built-in Spark functions.

A regex extracts candidate spans of capitalised words. Each span is scored on its context, its shape, and how often
its words appear in lower case in the corpus. Matching a name list raises the score, but is not required.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm import person_names as names
from clickweave.llm.documents import bind, text_or_empty
from clickweave.operators.skew import MAX_BROADCAST_ROWS, lookup_join
from clickweave.sources.scratch import store

START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"

# Weight of each feature in a span's score. ``common word`` is applied once per common word.
EVIDENCE_WEIGHTS = {
    "title": 12,
    "introduction": 3,
    "label": 2,
    "given name": 2,
    "several words": 1,
    "no common word": 1,
    "family name": 1,
    "word before": 1,
    "word after": 1,
    "common word": -1,
    "article before": -2,
    "place or organisation": -4,
    "too long or repeated": -5,
}
MIN_SCORE = 2

# Minimum share of lower-case occurrences for a word to be common. Each spelling counts once per document.
_MIN_LOWERCASE_SHARE = 0.2

# Skip sentence-initial capitals and words in addresses or identifiers, where case is uninformative.
_CASE_EVIDENCE_PATTERN = (
    r"(?<!\S)(?:(?=\p{Ll})|(?<=[\p{L},] ))\p{L}++(?![@\d_]|\.\p{L})"
)

_MAX_WORDS = 4
_CONTEXT_CHARS = 24


def _regex_alternation(words: str | tuple[str, ...]) -> str:
    return f"(?:{'|'.join(words.split() if isinstance(words, str) else words)})"


_TITLES = " ".join(names.TITLES.values())
_GIVEN_NAMES = " ".join(names.GIVEN_NAMES.values())
_AMBIGUOUS_NAMES = " ".join(names.AMBIGUOUS_GIVEN_NAMES.values())

_NAME_PART = r"\p{Lu}\p{Ll}++"
_CAPITALISED = rf"(?:O['’])?{_NAME_PART}(?:{_NAME_PART})?+{END}"
_UPPERCASE_WORD = rf"(?:O['’])?\p{{Lu}}{{2,}}+{END}"
NAME_WORD = rf"(?:{_CAPITALISED}|{_UPPERCASE_WORD})"

_NAME_STOPWORD = _regex_alternation(
    f"{_TITLES} {names.FUNCTION_WORDS} {names.WORDS_BEFORE.title()} {names.LABELS.title()}"
)
_CANDIDATE_WORD = rf"(?!{_NAME_STOPWORD}{END}){_CAPITALISED}"
_INITIALS_AND_PARTICLES = (
    rf"(?:\p{{Lu}}\. ){{0,2}}(?:{_regex_alternation(names.PARTICLES)} ){{0,2}}"
)
_NAME_CONTINUATION = rf"(?:(?:-| {_INITIALS_AND_PARTICLES}){_CANDIDATE_WORD})"

_INTRODUCTION = rf"(?iu:{_regex_alternation(names.INTRODUCTIONS)}) "
_LABEL = rf"{START}(?iu:{_regex_alternation(names.LABELS)}): "
_WORD_BEFORE = (
    rf"{START}(?iu:{_regex_alternation(f'{names.WORDS_BEFORE} {names.LABELS}')}),?\s"
)
_ARTICLE_BEFORE = rf"{START}(?iu:{_regex_alternation(names.EXCLUDED_WORDS_BEFORE)}) "
WORD_AFTER = rf"^,? {_regex_alternation(names.WORDS_AFTER)}{END}"

# The leading lookarounds skip the word list alternations for most capitalised words. All-caps text has no name
# boundary, so a match needs a listed given name or a title with a full stop, and is limited to one family name.
_MULTIWORD_LOOKAHEAD = rf"(?={_CAPITALISED}[ -](?:\p{{Ll}}{{2,5}} ){{0,2}}\p{{Lu}})"
_UPPERCASE_PREFIX = rf"(?:{_regex_alternation(_TITLES.upper())}\. |{_regex_alternation(_GIVEN_NAMES.upper())}[ -])"
_SPAN_PATTERNS = (
    rf"(?:{_regex_alternation(_TITLES)}\.? ){{1,3}}{_INITIALS_AND_PARTICLES}(?:{_CANDIDATE_WORD}|{_UPPERCASE_WORD}){_NAME_CONTINUATION}{{0,3}}",
    rf"(?<=: )(?<={_LABEL}){_CANDIDATE_WORD}, {_CANDIDATE_WORD}{_NAME_CONTINUATION}?",
    rf"{_MULTIWORD_LOOKAHEAD}(?:{_regex_alternation(_GIVEN_NAMES)} {_UPPERCASE_WORD}|{_CANDIDATE_WORD}{_NAME_CONTINUATION}++)",
    rf"(?<=[\p{{L}}:,]\s)(?<={_INTRODUCTION}|{_LABEL}|{_WORD_BEFORE}){_CANDIDATE_WORD}",
    rf"(?=\p{{Lu}}{{2,}}+\.?[ -]\p{{Lu}}){_UPPERCASE_PREFIX}{{1,4}}(?:\p{{Lu}}\. )?{_UPPERCASE_WORD}(?:-{_UPPERCASE_WORD})?",
)
NAME_SPAN_PATTERN = rf"(?=\p{{Lu}}){START}(?:{'|'.join(_SPAN_PATTERNS)})"


def stem(word: Column) -> Column:
    """Strip Russian and Greek case and gender suffixes, so all inflections of a name share one stem."""
    return F.regexp_replace(F.initcap(word), names.INFLECTION, "")


def stem_names(words: str) -> list[str]:
    """Return the ``stem`` of each name in a whitespace-separated list."""
    return [re.sub(names.INFLECTION, "", word) for word in words.split()]


def is_title(word: Column) -> Column:
    return F.initcap(word).isin(_TITLES.split())


def extract_name_spans(text: Column) -> Column:
    """Return a ``(before, span, after)`` struct for each candidate name span in the text."""

    def with_context(parts: Column) -> Column:
        def build_span_struct(span: Column, index: Column) -> Column:
            context_chars = F.lit(_CONTEXT_CHARS)
            before = F.right(parts.gaps[index], context_chars)
            after = F.left(parts.gaps[index + 1], context_chars)
            return F.struct(
                before.alias("before"), span.alias("span"), after.alias("after")
            )

        return F.transform(parts.spans, build_span_struct)

    parts = F.regexp_extract_all(text, F.lit(NAME_SPAN_PATTERN), 0).alias(
        "spans"
    ), F.split(text, NAME_SPAN_PATTERN).alias("gaps")
    return bind(F.struct(*parts), with_context)


def extract_name_words(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Score ``(scope, before, span, after)`` candidates and return ``(scope, value, pool, is_wordlike)`` per name word.

    ``value`` is the word's ``stem``, and ``pool`` is its surrogate pool, such as ``given latin female``.
    ``is_wordlike`` flags names that are also ordinary words. Lower-case frequencies are computed over all of ``docs``.
    """
    spans = spans.withColumn("words", F.regexp_extract_all("span", F.lit(NAME_WORD), 0))
    candidate_words = spans.dropDuplicates(["span"]).select(
        "span", F.explode("words").alias("word")
    )
    candidate_words = candidate_words.withColumn("lowered", F.lower("word"))
    common_words = lookup_join(
        candidate_words, find_common_words(docs, candidate_words), "lowered"
    )
    spans = lookup_join(
        spans,
        store(common_words.groupBy("span").agg(F.collect_set("word").alias("common"))),
        "span",
        "left",
    )

    before = F.col("before")
    words = F.col("words")
    name = F.col("name")
    name_cues = {
        "title": is_title(words[0]),
        "introduction": before.rlike(f"{_INTRODUCTION}$"),
    }
    name_cues["label"] = before.rlike(f"{_LABEL}$")
    has_name_cue = F.greatest(*name_cues.values())

    def is_common(word: Column) -> Column:
        return F.array_contains("common", word).eqNullSafe(True)

    def is_ordinary(word: Column) -> Column:
        return is_common(word) & ~_is_given_name(word)

    # Skip leading ordinary words, such as a sentence's first word, unless there is a title, introduction or label.
    name_start = F.array_position(
        F.transform(words, lambda w: ~is_title(w) & (has_name_cue | ~is_ordinary(w))),
        True,
    )
    spans = spans.withColumn(
        "name",
        F.explode(
            F.when(name_start > 0, F.array(F.slice(words, name_start, F.size(words))))
        ),
    )
    n_ordinary = F.size(F.filter(name, is_ordinary))
    is_full_span = F.size(name) == F.size(words)
    features = name_cues | {
        "given name": _is_given_name(name[0]) & (is_full_span | (F.size(name) > 1)),
        "several words": ~F.col("span").endswith(F.array_join(name, "-")),
        "no common word": n_ordinary == 0,
        "family name": _is_family_name(F.element_at(name, -1)) & (F.size(name) > 1),
        "word before": before.rlike(f"{_WORD_BEFORE}$") & is_full_span,
        "word after": F.col("after").rlike(WORD_AFTER),
        "common word": n_ordinary,
        "article before": before.rlike(f"{_ARTICLE_BEFORE}$"),
        "place or organisation": F.arrays_overlap(
            words, F.split(F.lit(" ".join(names.NON_PERSON_WORDS.split())), " ")
        ),
        "too long or repeated": (F.size(name) > _MAX_WORDS)
        | (F.size(F.array_distinct(name)) < F.size(name)),
    }
    score = sum(
        weight * features[feature].cast("int")
        for feature, weight in EVIDENCE_WEIGHTS.items()
    )
    person_spans = spans.where(score >= MIN_SCORE).withColumn(
        "gender", _infer_gender(words, name)
    )

    word, position = F.col("word"), F.col("place")
    in_given_position = F.when(F.col("span").contains(", "), position > 0).otherwise(
        (position == 0) & (is_full_span | (F.size(name) > 1))
    )
    name_type = F.when(in_given_position | _is_given_name(word), "given").otherwise(
        "family"
    )
    script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(
        word.rlike(r"\p{IsGreek}"), "greek"
    )
    pool = F.concat_ws(" ", name_type, script.otherwise("latin"), "gender")
    is_wordlike = is_common(word) | word.isin(_AMBIGUOUS_NAMES.split())
    name_words = person_spans.select("*", F.posexplode(name).alias("place", "word"))
    return name_words.select(
        "scope",
        stem(word).alias("value"),
        pool.alias("pool"),
        is_wordlike.alias("is_wordlike"),
    )


def find_common_words(
    docs: DataFrame,
    candidate_words: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``lowered`` words that are often lower case in ``docs``, checking at least all ``candidate_words``.

    Up to ``max_broadcast_rows`` candidates are broadcast as hashes to avoid shuffling the rest of the vocabulary.
    Above that limit, every word is counted.
    """
    spellings = F.array_distinct(
        F.regexp_extract_all(text_or_empty(), F.lit(_CASE_EVIDENCE_PATTERN), 0)
    )
    occurrences = docs.select(F.explode(spellings).alias("spelling")).withColumn(
        "lowered", F.lower("spelling")
    )
    hashes = store(
        candidate_words.select(F.xxhash64("lowered").alias("hash")).distinct()
    )
    if hashes.count() <= max_broadcast_rows:
        occurrences = occurrences.join(
            F.broadcast(hashes), F.xxhash64("lowered") == F.col("hash"), "left_semi"
        )
    lowercase_shares = occurrences.groupBy("lowered").agg(
        F.expr("avg(int(spelling = lowered)) AS share")
    )
    return lowercase_shares.where(F.col("share") >= _MIN_LOWERCASE_SHARE).select(
        "lowered"
    )


def _is_given_name(word: Column) -> Column:
    return stem(word).isin(stem_names(f"{_GIVEN_NAMES} {_AMBIGUOUS_NAMES}"))


def _is_family_name(word: Column) -> Column:
    return stem(word).isin(stem_names(" ".join(names.FAMILY_NAMES.values()))) | stem(
        word
    ).rlike(names.FAMILY_ENDING)


def _infer_gender(words: Column, name: Column) -> Column:
    """Infer gender from the first gendered title or given name, falling back to the name's suffixes."""

    def get_gender_stems(gender: str) -> list[str]:
        tables = names.TITLES, names.GIVEN_NAMES, names.AMBIGUOUS_GIVEN_NAMES
        return stem_names(
            " ".join(
                text
                for table in tables
                for pool, text in table.items()
                if pool.split()[-1] == gender
            )
        )

    def lookup_gender(word: Column) -> Column:
        return F.coalesce(
            *(
                F.when(stem(word).isin(get_gender_stems(gender)), gender)
                for gender in ("female", "male")
            )
        )

    has_female_suffix = name[0].endswith("a") | F.element_at(name, -1).rlike(
        names.FEMALE_ENDING
    )
    suffix_gender = F.when(has_female_suffix, "female").otherwise("male")
    return F.coalesce(
        F.get(F.array_compact(F.transform(words, lookup_gender)), 0), suffix_gender
    )
