"""Detect PII in text, normalize its mentions and generate format-preserving replacements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.llm.documents import bind, split_words
from clickweave.llm.people import (
    END,
    NAME_WORD,
    NAME_SPAN_PATTERN,
    START,
    WORD_AFTER,
    is_title,
    stem,
)
from clickweave.llm.person_names import CASE_ENDINGS

EMAIL = "email"
ADDRESS = "ip"
CARD = "card"
SOCIAL_SECURITY = "ssn"
PHONE = "phone"
NAME = "name"
LONG_ADDRESS = "ipv6"
ACCOUNT = "iban"
DEVICE = "mac"
STREET = "street"

# Phone numbers are keyed on this many trailing digits, so national and international formats resolve to one entity.
_SUBSCRIBER_DIGITS = 9

# Includes uppercase letters because account numbers are alphanumeric.
_DIGIT = r"[\dA-Z]"

# North American, international, and national numbers with a leading 0. Numbers recognizable only by spaces or the
# leading 0 must not be part of a longer sequence of numbers.
_NOT_AFTER_NUMBER = r"(?<!\d[ .,:/-])"
_NOT_BEFORE_NUMBER = r"(?![ .,:/-]\d)"
_NATIONAL_PHONE = r"[2-9]\d\d \d{3} \d{4}|0[1-9](?:[ .]\d\d){4}|0[1-9]\d{1,3}[ /-](?:\d{3,4}[ -]\d{4}|\d{6,8})"
_PHONE_PATTERNS = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    r"\+\d(?:[ .-]?\(?\d\)?){6,13}\d",
    rf"{_NOT_AFTER_NUMBER}(?:{_NATIONAL_PHONE}){_NOT_BEFORE_NUMBER}",
)

# Any 7 to 15 digits after a label such as "tel" or "fax" are treated as a phone number.
_LABELLED_PHONE = r"(?=[\d ./-]{7})(?<=\b(?i:tel|phone|telephone|telefon|mobile|fax)\.?:? ?)\d(?:[ /-]?\d){6,14}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Version numbers, loopback and unspecified addresses, and netmasks are not PII.
_IPV4_EXCLUSIONS = (
    r"(?=\d++\.)(?<!\b(?i:version|release|build|ver|v)[.:]? ?)(?!(?:127|0|255)\.)"
)
_NUMBER_PATTERNS = {
    ADDRESS: rf"(?<!\d\.){_IPV4_EXCLUSIONS}{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    CARD: r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    SOCIAL_SECURITY: r"\d{3}-\d\d-\d{4}",
    PHONE: "|".join(_PHONE_PATTERNS),
    STREET: r"[1-9]\d{0,4} (?:\p{Lu}\p{Ll}++ ){1,3}(?:Street|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Terrace)",
}

# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT",
    28: "CY HU PL",
    29: "UA",
    31: "MT",
}
_IBAN_PATTERNS = (
    rf"(?:{'|'.join(codes.split())})\d\d(?: ?[\dA-Z]){{{n - 4}}}"
    for n, codes in _IBAN_LENGTHS.items()
)

# Global, private and link-local IPv6 addresses. Require three explicit groups so a slice like 2000::2 does not match.
_NETWORK = r"(?:[23]\p{XDigit}|[Ff][C-Ec-e])\p{XDigit}{2}"
_GROUP = r"(?::\p{XDigit}{1,4})"
_CODE_PATTERNS = {
    ACCOUNT: rf"(?=[A-Z][A-Z]\d)(?:{'|'.join(_IBAN_PATTERNS)})",
    LONG_ADDRESS: rf"{_NETWORK}(?:{_GROUP}{{7}}|{_GROUP}{{1,5}}:{_GROUP}{{1,5}}|:{_GROUP}{{2,6}})(?!\.\d)",
    DEVICE: r"(?=..:)(?<!\b\p{XDigit}{2}:)\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})",
}
_EMAIL = (
    r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)

# The lookaheads reject most words before any of the alternatives are tried.
_NUMBER = rf"(?=[\d(+])(?:{'|'.join(_NUMBER_PATTERNS.values())}|{_LABELLED_PHONE})"
_NUMBER_OR_CODE = rf"(?:{_NUMBER}|{'|'.join(_CODE_PATTERNS.values())}){END}"
_IDENTIFIER = rf"{_EMAIL}|{_NUMBER_OR_CODE}"


def may_have_entities(text: Column) -> Column:
    """Check for an identifier or a possible name. A cheap test for a digit, @ or colon guards the identifier regex."""
    has_identifier = text.rlike(r"[\d@:]") & text.rlike(rf"{START}(?:{_IDENTIFIER})")
    return has_identifier | text.rlike(NAME_SPAN_PATTERN)


def split_at_mentions(text: Column, has_people: Column) -> Column:
    """Split the text into ``mentions`` and the ``gaps`` before, between and after them.

    When ``has_people`` is true, every capitalized word is a mention, since it could be a standalone name.
    ``openers`` flags mentions that may be capitalized only because they start a sentence.
    """

    def with_openers(parts: Column) -> Column:
        def is_sentence_start(_: Column, index: Column) -> Column:
            gap_before = parts.gaps[index]
            gap_after = parts.gaps[index + 1]
            follows_sentence_end = F.right(gap_before, F.lit(4)).rlike(
                r"[.!?\n]\W*$"
            ) & ~is_title(F.get(parts.mentions, index - 1))
            starts_sentence = F.when(
                index == 0, gap_before.rlike(r"(?:^|[.!?\n])\W{0,4}$")
            ).otherwise(follows_sentence_end)
            return (
                starts_sentence
                & ~gap_after.isin(" ", "-")
                & ~F.left(gap_after, F.lit(20)).rlike(WORD_AFTER)
            )

        return parts.withField(
            "openers", F.transform(parts.mentions, is_sentence_start)
        )

    pattern = F.when(has_people, rf"{START}(?:{_IDENTIFIER}|{NAME_WORD})").otherwise(
        rf"{START}(?:{_IDENTIFIER})"
    )
    parts = _extract_all_matches(text, pattern).alias("mentions"), F.split(
        text, pattern
    ).alias("gaps")
    return bind(F.struct(*parts), with_openers)


def classify_mention(mention: Column) -> Column:
    entity_type = F.when(mention.contains("@"), EMAIL)
    for type_name, pattern in (_NUMBER_PATTERNS | _CODE_PATTERNS).items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), type_name)
    # Labelled phone numbers have no distinctive format, but are the only remaining mentions that start with a digit.
    return entity_type.when(mention.rlike(r"^\d"), PHONE).otherwise(NAME)


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Return the canonical form of a mention, ignoring case, separators, dialling prefix and inflection.

    IPv6 addresses reduce to their non-zero groups without leading zeros. Each mention keeps its own zeros when replaced.
    """
    digits = F.regexp_replace(mention, r"\D", "")
    return (
        F.when(entity_type.isin(EMAIL, DEVICE), F.lower(mention))
        .when(entity_type == PHONE, F.right(digits, F.lit(_SUBSCRIBER_DIGITS)))
        .when(entity_type.isin(CARD, SOCIAL_SECURITY), digits)
        .when(entity_type == ACCOUNT, F.replace(mention, F.lit(" ")))
        .when(
            entity_type == LONG_ADDRESS,
            F.array_join(split_words(F.lower(mention), "(?::0*)"), ":"),
        )
        .when(entity_type == NAME, stem(mention))
        .otherwise(mention)
    )


def format_like_mention(
    mention: Column, entity_type: Column, replacement: Column, pool: Column
) -> Column:
    """Format ``replacement`` to match the case, separators, dialling prefix and inflection of ``mention``."""

    def match_char_case(char: Column, index: Column) -> Column:
        return F.when(
            F.substring(mention, index + 1, 1).rlike(r"\p{Lu}"), F.upper(char)
        ).otherwise(char)

    def replace_digit(char: Column, index: Column) -> Column:
        remaining_digits = F.regexp_count(F.substr(mention, index + 1), F.lit(_DIGIT))
        should_replace = char.rlike(_DIGIT) & (
            remaining_digits <= F.length(replacement)
        )
        return F.when(
            should_replace, F.substring(replacement, -remaining_digits, 1)
        ).otherwise(char)

    extra_digits = F.left(
        replacement, F.length(replacement) - F.regexp_count(mention, F.lit(_DIGIT))
    )
    return (
        F.when(
            entity_type == EMAIL,
            F.array_join(F.transform(F.split(replacement, ""), match_char_case), ""),
        )
        .when(
            entity_type == NAME,
            _match_case(
                mention,
                F.concat(replacement, _inflection_suffix(F.lower(mention), pool)),
            ),
        )
        .when(entity_type == DEVICE, _match_case(mention, replacement))
        .when(entity_type.isin(ADDRESS, STREET), replacement)
        .when(
            entity_type == LONG_ADDRESS,
            _match_case(mention, _match_ipv6_format(mention, replacement)),
        )
        .otherwise(
            F.concat(
                extra_digits,
                F.array_join(F.transform(F.split(mention, ""), replace_digit), ""),
            )
        )
    )


def _inflection_suffix(name: Column, pool: Column) -> Column:
    """Return the suffix that inflects a stem from ``pool`` into the grammatical form of ``name``."""
    suffix = F.when(
        ~pool.contains("cyrillic"), F.substr(name, F.length(stem(name)) + 1)
    )
    for pool_prefix, suffix_rules in CASE_ENDINGS.items():
        for pattern, replacement in suffix_rules.items():
            suffix = suffix.when(
                pool.startswith(pool_prefix) & name.rlike(f"(?:{pattern})$"),
                replacement,
            )
    return suffix.otherwise("")


def _match_case(mention: Column, replacement: Column) -> Column:
    return F.when(
        mention.rlike(r"\p{Lu}") & ~mention.rlike(r"\p{Ll}"), F.upper(replacement)
    ).otherwise(replacement)


def _match_ipv6_format(mention: Column, replacement: Column) -> Column:
    """Substitute the groups of ``replacement`` into ``mention``, preserving zero groups, leading zeros and ``::``."""
    groups = F.split(mention, ":")

    def replace_group(group: Column, index: Column) -> Column:
        prefix = F.array_join(F.slice(groups, 1, index + 1), ":")
        n_nonzero_groups = F.regexp_count(prefix, F.lit("[^0:][^:]*"))
        return F.regexp_replace(
            group,
            F.lit("[^0].*"),
            F.split_part(replacement, F.lit(":"), n_nonzero_groups),
        )

    return F.array_join(F.transform(groups, replace_group), ":")


def _extract_all_matches(text: Column, pattern: Column) -> Column:
    return F.regexp_extract_all(text, pattern, 0)
