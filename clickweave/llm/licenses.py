"""License detection using a positional inverted index of rare words and built-in Spark functions.

The index maps each template's highest-IDF words to the template and their positions in it. Only the indexed words
of a text are looked up. Each occurrence votes for the template's possible start positions. Where all of a template's
postings agree on a start, its required key phrases are verified.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.documents import (
    bind,
    typed_literal,
    window_starts,
    restore_input_columns,
    prefix_input_columns,
    split_words,
    text_or_empty,
)
from clickweave.llm.license_templates import SEPARATOR, TEMPLATES, LicenseTemplate

_POSTINGS_TYPE = "map<string, array<struct<template: int, place: int, number: int, n_postings: int>>>"
_TEMPLATES_TYPE = """array<struct<label: string, words: array<string>, weights: array<double>,
    key_phrases: array<struct<places: array<int>, words: array<string>>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    rare_words: int = 2,
    slop: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of ``(start, template, label, score)`` matches in text order.

    A match is anchored on the template's rarest key phrase word, taking the first on ties. The other key phrases must
    appear intact within ``slop`` words of their expected positions. ``score`` is the IDF-weighted fraction of template
    words found within that distance, and must be at least ``min_score``. ``start`` is a 0-based word offset, negative
    if the text begins partway through the template. ``template`` is an index into ``templates``. Matching is
    case-insensitive. The ``rare_words`` words indexed per template come from its key phrases, so the index has no
    false negatives. Overlapping matches are all reported.

    Null and empty texts have no words or matches, and long texts are scanned in full. Rows are scanned independently,
    so ids may be null or duplicated; every duplicate row counts toward the IDF. Other columns pass through unless an
    added column has the same name. Empty input returns an empty result.
    """
    idf = compute_idf(
        docs, sorted({word for template in templates for word in template.words})
    )
    compiled_templates = [
        _compile_template(template, idf, slop) for template in templates
    ]
    postings = _build_inverted_index(compiled_templates, idf, rare_words)
    template_array = typed_literal(compiled_templates, _TEMPLATES_TYPE)

    def scan(words: Column) -> Column:
        matches = F.transform(
            _find_candidates(words, postings),
            lambda candidate: _verify_candidate(words, candidate, template_array, slop),
        )
        licenses = F.sort_array(
            F.filter(matches, lambda match: match.score >= min_score)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), licenses.alias("licenses")
        )

    rows = docs.select(
        *prefix_input_columns(docs), F.inline(F.array(bind(_tokenize_text(), scan)))
    )
    return restore_input_columns(rows, "n_words", "licenses")


def compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents. Collects one row per word to the driver."""
    doc_terms = F.array_distinct(
        F.filter(_tokenize_text(), lambda word: word.isin(vocabulary))
    )
    # Append an empty string to every document, so that its frequency is the total document count.
    doc_freqs = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _tokenize_text() -> Column:
    return split_words(F.lower(text_or_empty()), SEPARATOR)


def _compile_template(
    template: LicenseTemplate, idf: dict[str, float], slop: int
) -> dict:
    """Return the template with normalized IDF weights and each key phrase's allowed start positions (``places``)."""
    total_idf = sum(idf[word] for word in template.words)
    phrases = template.key_phrases
    anchor = max(phrases, key=lambda position: max(map(idf.get, phrases[position])))
    return {
        "label": template.label,
        "words": template.words,
        "weights": [idf[word] / total_idf for word in template.words],
        "key_phrases": [
            {
                "places": (
                    [position]
                    if position == anchor
                    else [*range(position - slop, position + slop + 1)]
                ),
                "words": words,
            }
            for position, words in phrases.items()
        ],
    }


def _build_inverted_index(
    compiled_templates: list[dict], idf: dict[str, float], rare_words: int
) -> dict[str, list[dict]]:
    index = defaultdict(list)
    for template_id, template in enumerate(compiled_templates):
        phrases = template["key_phrases"]
        required_words = [
            (word, offset, phrase["places"])
            for phrase in phrases
            for offset, word in enumerate(phrase["words"])
        ]
        rarest = sorted(required_words, key=lambda entry: -idf[entry[0]])[:rare_words]
        for rank, (word, offset, positions) in enumerate(rarest):
            posting = {
                "template": template_id,
                "number": rank,
                "n_postings": len(rarest),
            }
            index[word] += [
                posting | {"place": position + offset} for position in positions
            ]
    return index


def _find_candidates(words: Column, postings: dict[str, list[dict]]) -> Column:
    """Return the ``(template, start)`` candidates that receive a vote from every indexed word of the template."""
    index = typed_literal(postings, _POSTINGS_TYPE)
    indexed_words = list(postings)

    def get_votes(position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            fields = {name: posting[name] for name in ("template", "n_postings")}
            fields |= {"start": position - posting.place, "number": posting.number}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(index[words[position]], build_vote)

    def deduplicate_sorted(votes: Column) -> Column:
        return F.filter(votes, lambda vote, i: ~vote.eqNullSafe(F.get(votes, i + 1)))

    def intersect_postings(votes: Column) -> Column:
        def has_all_votes(vote: Column, i: Column) -> Column:
            last_vote = F.get(votes, i + vote.n_postings - 1)
            return (last_vote.start == vote.start) & (
                last_vote.template == vote.template
            )

        return F.filter(votes, has_all_votes)

    hits = F.filter(
        window_starts(words), lambda position: words[position].isin(indexed_words)
    )
    return bind(
        bind(F.sort_array(F.flatten(F.transform(hits, get_votes))), deduplicate_sorted),
        intersect_postings,
    )


def _verify_candidate(
    words: Column, candidate: Column, template_array: Column, slop: int
) -> Column:
    """Return the candidate as a scored match. The score is null unless every key phrase is at an allowed position."""
    template = template_array[candidate.template]
    start = candidate.start

    def word_matches_at(word: Column, position: Column) -> Column:
        return F.get(words, start + position).eqNullSafe(word)

    def contains_phrase(phrase: Column) -> Column:
        def phrase_matches_at(position: Column) -> Column:
            return F.array_min(
                F.transform(
                    phrase.words,
                    lambda word, offset: word_matches_at(word, position + offset),
                )
            )

        return F.exists(phrase.places, phrase_matches_at)

    def is_missing(_: Column, position: Column) -> Column:
        return ~F.exists(
            F.sequence(position - slop, position + slop),
            lambda i: word_matches_at(template.words[position], i),
        )

    matched_weight = F.aggregate(
        F.filter(template.weights, is_missing),
        F.lit(1.0),
        lambda acc, weight: acc - weight,
    )
    score = F.when(F.forall(template.key_phrases, contains_phrase), matched_weight)
    return F.struct(
        start.alias("start"),
        candidate.template.alias("template"),
        template.label.alias("label"),
        score.alias("score"),
    )
