"""High-recall regex patterns for detecting candidate credentials."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.documents import text_or_empty

# Number of context characters captured on each side of a candidate.
CONTEXT_CHARS = 60

# A candidate is a value assigned to a credential-like name, a password in a URL, the body of a private key,
# or a long token containing both letters and digits.
_SECRET_KEYWORD = "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?)"
_ASSIGNMENT = rf"""{_SECRET_KEYWORD}["']?[ \t]{{0,8}}(?::=|=>|[:=])[ \t]{{0,8}}"""
_ASSIGNED_VALUE = r"""(?:"([^"\n]{6,200})"|'([^'\n]{6,200})'|["']?([^\s"',;]{6,}))"""
_URL_USER = r"://[^\s:/@]{0,64}:"
_KEY_HEADER = r"PRIVATE KEY-----"
_TOKEN_CHAR = r"[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = re.compile(
    rf"""{_ASSIGNMENT}{_ASSIGNED_VALUE}|{_URL_USER}([^\s/@]{{3,128}})@|{_KEY_HEADER}\s+((?:[A-Za-z0-9+/=]++\s*+)+)"""
    rf"|(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})(?=[A-Za-z+/_-]*+\d)(?=[\d+/_-]*+[A-Za-z])({_TOKEN_CHAR}++(?:\.{_TOKEN_CHAR}{{10,}})*={{0,2}})"
)
# Matches every text that contains a candidate. Arrow evaluates it many times faster than the full pattern.
_PREFILTER_PATTERN = rf"{_ASSIGNMENT}|{_URL_USER}|{_KEY_HEADER}|\d{_TOKEN_CHAR}{{9}}|{_TOKEN_CHAR}{{9}}\d"

_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
    }
)


def find_candidates(docs: DataFrame, path: str | Column) -> DataFrame:
    """Return one ``(doc_id, path, start, before, value, after)`` row per candidate.

    ``start`` is a zero-based character offset. Null or empty texts have no candidates, long texts are not truncated,
    and null paths become empty strings. If candidates overlap, the earlier one is kept. Rows are processed
    independently, so IDs may be null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    candidates = extract_candidates(text_or_empty())
    return docs.select(
        "doc_id", F.coalesce(path, F.lit("")).alias("path"), F.inline(candidates)
    )


def extract_candidates(text: Column) -> Column:
    """Return an array of candidates with their surrounding context, ordered by offset. ``text`` must not be null."""

    @F.arrow_udf(
        "array<struct<start: int, before: string, value: string, after: string>>"
    )
    def secret_candidates(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            findings[row] = [
                _match_to_finding(match)
                for match in _CANDIDATE_PATTERN.finditer(texts[row].as_py())
            ]
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    return secret_candidates(text)


def _match_to_finding(match: re.Match) -> tuple[int, str, str, str]:
    text, (start, end) = match.string, match.span(match.lastindex)
    return (
        start,
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARS],
    )
