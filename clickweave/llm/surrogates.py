"""Keyed pseudonymization: collision-free surrogates that preserve each entity's type and format."""

import re
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.documents import bind, typed_literal
from clickweave.llm.entities import (
    ACCOUNT,
    ADDRESS,
    CARD,
    DEVICE,
    EMAIL,
    LONG_ADDRESS,
    NAME,
    STREET,
)
from clickweave.llm.people import stem_names
from clickweave.llm.person_names import (
    FAMILY_NAMES,
    GIVEN_NAMES,
    STEM_ENDINGS,
    SYLLABLES,
)
from clickweave.sources.scratch import store

ENTITY_KEYS = ["scope", "kind", "value"]

# Number of candidates generated per unassigned entity in the first, second and each subsequent pass.
_CANDIDATES_PER_PASS = (4, 16, 128)

# After this many passes, an identifier's format is considered exhausted and its surrogate may be longer.
_FORMAT_PRESERVING_PASSES = 3

# Maps a character pattern to its replacement alphabet. Unmatched characters are left unchanged.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiou]": "aeiou",
    "[аеиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουω]": "αεηιοω",
    r"\p{IsGreek}": "βγδθκλμνπρτφ",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    r"\p{IsHebrew}": "בגדהזחטלמנסרשת",
    r"\p{IsArabic}": "بتجحدرزسعفقلمن",
    r"\p{IsHan}": "安白东芳华健兰林明平青文小云",
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` column to the distinct entities ``(scope, kind, value, pool)``.

    Within a scope and kind, surrogates are unique and never equal a real value. Each pass generates several keyed
    candidates per entity. Candidates that equal a real value or an assigned surrogate are rejected; conflicts are
    resolved by lowest attempt number, then smallest value. Unassigned entities retry in the next pass, eventually
    with increasingly long formats, so assignment completes even if a format is exhausted. An identifier changes
    format only after 148 rejections, which requires a nearly full value space. Names are sampled from a list first
    and synthesized in later passes. The key is read from a single-row table to keep it out of the executed plans.
    """
    key_subquery = entities.sparkSession.sql(
        "SELECT * FROM VALUES (:key)", {"key": key}
    ).scalar()
    mapping = store(entities).withColumn("surrogate", F.lit(None).cast("string"))
    for pass_number in count():
        first_attempt = pass_number * _CANDIDATES_PER_PASS[-1]
        n_candidates = _CANDIDATES_PER_PASS[
            min(pass_number, len(_CANDIDATES_PER_PASS) - 1)
        ]
        attempts = F.sequence(
            F.lit(first_attempt), F.lit(first_attempt + n_candidates - 1)
        )
        pending = mapping.where("surrogate IS NULL").withColumn(
            "attempt", F.explode(attempts)
        )
        pending = pending.withColumn("seed", _keyed_seed(key_subquery))
        candidates = (
            pending.withColumn(
                "surrogate", _generate_surrogate(F.col("seed"), pass_number)
            )
            .drop("seed")
            .unionByName(
                mapping.where("surrogate IS NOT NULL").withColumn("attempt", F.lit(-1))
            )
            .unionByName(
                mapping.withColumns({"surrogate": F.col("value"), "attempt": F.lit(-2)})
            )
        )
        resolved = candidates.groupBy("scope", "kind", "surrogate").agg(
            F.expr("min(struct(attempt, value, pool)) AS by")
        )
        first_accepted = F.min_by(
            "surrogate", F.when(F.col("by.attempt") > -2, F.col("by.attempt"))
        )
        mapping = store(
            resolved.groupBy("scope", "kind", "by.value", "by.pool").agg(
                first_accepted.alias("surrogate")
            )
        )
        if not mapping.where("surrogate IS NULL").count():
            return mapping


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _keyed_seed(key: Column) -> Column:
    """Return a nested SHA-256 of the key, entity and attempt. It cannot be computed or reversed without the key."""
    inner_hash = F.sha2(F.concat_ws("\n", key, "kind", "attempt", "value"), 256)
    return F.sha2(F.concat(key, inner_hash), 256)


def _generate_surrogate(seed: Column, pass_number: int) -> Column:
    kind, value = F.col("kind"), F.col("value")
    padding = "0" * max(pass_number - _FORMAT_PRESERVING_PASSES + 1, 0)
    tld = F.regexp_extract(value, r"\.[^.]*$", 0)
    email_prefix = F.concat(
        F.lit(padding), F.left(value, F.length(value) - F.length(tld))
    )
    return (
        F.when(kind == NAME, _name(F.col("pool"), seed, pass_number))
        .when(kind == STREET, _generate_street_address(value, seed, pass_number))
        .when(kind == DEVICE, _generate_mac_address(value, seed))
        .when(kind == EMAIL, F.concat(_randomize_characters(email_prefix, seed), tld))
        .when(kind == ADDRESS, _generate_ipv4_address(value, seed, len(padding)))
        .when(
            kind == LONG_ADDRESS,
            _generate_ipv6_address(F.concat(value, F.lit(padding)), seed),
        )
        .when(kind == CARD, _generate_card_number(value, seed, padding))
        .when(kind == ACCOUNT, _generate_iban(F.concat(value, F.lit(padding)), seed))
        .otherwise(_randomize_characters(F.concat(value, F.lit(padding)), seed))
    )


def _random_index(seed: Column, position: Column, n_options: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(n_options)).cast("int")


def _randomize_characters(value: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a pseudorandom character of the same class and script."""

    def replace_character(character: Column, index: Column) -> Column:
        alphabets = (
            F.when(character.rlike(pattern), letters)
            for pattern, letters in _ALPHABETS.items()
        )
        alphabet = F.coalesce(*alphabets, character)
        return bind(
            alphabet,
            lambda letters: F.substring(
                letters, _random_index(seed, index, F.length(letters)) + 1, 1
            ),
        )

    return F.array_join(F.transform(F.split(value, ""), replace_character), "")


def _name(pool: Column, seed: Column, n_syllables: int) -> Column:
    """Sample a name stem from the pool, or synthesize one from its syllables and suffixes if ``n_syllables`` is nonzero."""
    parts_by_pool = {}
    for role, names_by_group in (("given", GIVEN_NAMES), ("family", FAMILY_NAMES)):
        for group, names in names_by_group.items():
            # Exclude soft and irregular Russian stems, which would need their own suffixes.
            regular_names = " ".join(
                name for name in names.split() if not re.search("(?:[йя]|ел|га)$", name)
            )
            (suffixes,) = (
                text.split()
                for prefix, text in STEM_ENDINGS.items()
                if f"{role} {group}".startswith(prefix)
            )
            synthetic_parts = [
                *map(list, SYLLABLES[group.split()[0]] * n_syllables),
                suffixes,
            ]
            parts_by_pool[f"{role} {group}"] = (
                synthetic_parts if n_syllables else [stem_names(regular_names)]
            )
    parts = typed_literal(parts_by_pool, "map<string, array<array<string>>>")[pool]
    return F.initcap(
        F.concat_ws(
            "",
            F.transform(
                parts,
                lambda options, index: options[
                    _random_index(seed, index, F.size(options))
                ],
            ),
        )
    )


def _generate_street_address(value: Column, seed: Column, n_syllables: int) -> Column:
    """Generate an address with the same house number length and street type, using a surname as the street name."""
    min_number = F.pow(10, F.instr(value, " ") - 2).cast("int")
    house_number = min_number + _random_index(seed, F.lit(-1), 9 * min_number)
    street_name = _name(F.lit("family latin male"), seed, n_syllables)
    return F.concat_ws(
        " ", house_number, street_name, F.substring_index(value, " ", -1)
    )


def _generate_mac_address(value: Column, seed: Column) -> Column:
    """Generate a MAC address that keeps the first byte (address type flags) and takes the other five from the seed."""
    return F.concat_ws(
        ":",
        F.substring(value, 1, 2),
        *(F.substring(seed, 1 + 2 * byte, 2) for byte in range(5)),
    )


def _generate_ipv4_address(value: Column, seed: Column, expansion_level: int) -> Column:
    """Generate an IPv4 address with the same number of digits in each octet.

    A nonzero ``expansion_level`` allows any octet value, and values above 255 once the IPv4 space is exhausted.
    """

    def replace_octet(octet: Column, index: Column) -> Column:
        if expansion_level:
            return _random_index(seed, index, 256 * max(expansion_level - 4, 1))
        low, high = (
            F.lit(bounds)[F.length(octet) - 1]
            for bounds in ([1, 10, 100], [10, 100, 255])
        )
        return low + _random_index(seed, index, high - low)

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _generate_ipv6_address(value: Column, seed: Column) -> Column:
    """Generate an IPv6 address with the same group lengths. The first group is kept, as it only reveals the network type."""

    def replace_character(character: Column, index: Column) -> Column:
        min_digit = (F.substring(value, index, 1) == ":").cast("int")
        digit = F.lower(F.hex(min_digit + _random_index(seed, index, 16 - min_digit)))
        return F.when((index < 4) | (character == ":"), character).otherwise(digit)

    return F.array_join(F.transform(F.split(value, ""), replace_character), "")


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and letter positions, and valid check digits (ISO 13616)."""
    country = F.left(value, F.lit(2))

    def update_mod97(remainder: Column, character: Column) -> Column:
        return F.concat(remainder, F.conv(character, 36, 10)).cast("int") % 97

    def build_iban(bban: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(bban, country, F.lit("00")), ""), F.lit(0), update_mod97
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), bban)

    return bind(
        F.upper(_randomize_characters(F.substr(value, F.lit(5)), seed)), build_iban
    )


def _generate_card_number(value: Column, seed: Column, padding: str) -> Column:
    """Generate a card number with the same first digit (card network) and Luhn remainder, so invalid numbers stay invalid."""
    middle_digits = F.concat(F.substring(value, 2, F.length(value) - 2), F.lit(padding))

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(
                luhn_remainder(value) - luhn_remainder(F.concat(payload, F.lit("0"))),
                F.lit(10),
            ),
        )

    return bind(
        F.concat(F.left(value, F.lit(1)), _randomize_characters(middle_digits, seed)),
        append_check_digit,
    )
