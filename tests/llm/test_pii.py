import random
import re
from ipaddress import IPv4Address, IPv6Address
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from clickweave.llm.person_names import FAMILY_NAMES, GIVEN_NAMES
from clickweave.llm.pii import replace_personal_data, get_surrogate_key
from clickweave.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_text,
    sorted_tuples,
    words,
)

# All people, addresses and numbers in this file are synthetic test data.
TEXTS = {
    "email": "Write to Jo.Doe42@mail.example.com, or (jo.doe42@mail.example.com).",
    "same email": "jo.doe42@mail.example.com|иван.петров@пример.рф",
    "phones": "+1 (202) 555-0143 or 202-555-0143; +44 20 7946 0958",
    "national": "202 555 0143; 020 7946 0958; 01 99 00 12 34; 030/23125678; Tel.: 2025550143; fax 555-0177",
    "devices": "00:00:5E:00:53:AF 00:00:5e:00:53:af 00:00:5e:00:53:b0",
    "streets": "221 Old Quill Street, 7 Inkwell Rd, 221 Old Quill Street",
    "introduced": "My name is Keisha Okafor. Mr. van der Quill thanked Keisha and John Abel Ink Nib.",
    "figures": "Rows 100 250 300 4000 5, order 2025550143, hotel 1234567, 01.02.2024 and 0a:1b:2c:3d:4e:5f:6a:7b.",
    "cards": "4111 1111 1111 1111, 4111111111111111 and 4111111111111112",
    "others": "From 192.0.2.17: 078-05-1120.",
    "people": "Mrs. Jane Quill met John Quill. Later Quill thanked Jane, and Dr Okafor left.",
    "accounts": "DE89 3704 0044 0532 0130 00,DE89370400440532013000,GB82 WEST 1234 5698 7654 32",
    "long addresses": "2001:db8::a0:7 2001:0DB8:0000:0000:0000:0000:00A0:0007 2001:db8:a0::7 fe80::1ff:fe23:4567:890a",
    "capitals": "QUILL WINS. Jane Quill and Pierre DUPONT beat MRS. EMMA OKAFOR TODAY.",
    "cyrillic": "Ольга Тестова и Иван Тестов",
    "inflected": "Иван Петров пришёл. Мы видели Ивана и дом Петрова, и говорили с Петровым.",
    "greek": "Ο Στέφανος Δοκιμάκης ήρθε. Το σπίτι του Δοκιμάκη.",
    "genitive": "Anna Quill kam. Annas kleiner Bruder kennt die Quills.",
    "unlisted": "Mark Thompson; Barack Obama; Wei Zhang; Olga Petrova. Patient: Smith, John",
    "wordlike": "Dr. Will Turner arrived. Will you come? Ask for Will.",
    "things": "San Antonio Spurs in Buenos Aires run version 1.2.3.4 on 127.0.0.1. Machine Learning is Big Business.",
    "lower case": "machine learning is big business, so mark it, ask, and suddenly you will",
    "titles": "Ask the Prof. Dr. about it.",
    "long": f"{make_text(30_000, 1)} 198.51.100.7",
    "clean": "Version 1.2.3.4.5 of 2024-01-31 costs 1,299.00; pi is 3.1415926535897932. John said Hello World.",
    "code": "MS OFFICE at 20:15:30 reads rows[2000::2], face::add and DE12AB34CD56EF7890AB12CD34EF5678.",
}


SENTENCE_TEMPLATES = [
    "{0} {1} will chair the meeting. We owe it to {1}.",
    "Suddenly {0} {1} stood up, and {0} left.",
    "A report by {0} van {1}, who knows {2} {3}.",
    "Dear {0},\nplease call Dr. {1}.\nRegards,\n{2}",
    "Author: {1}, {0}\nThe book made {1} famous.",
    "She met {0} J. {1} and {2} {1} there.",
]


def make_sentences_with_names() -> list[tuple[str, list[str]]]:
    """Return (sentence template, names) pairs using names that are absent from the name lists."""
    name_pool = sorted({word.title() for word in words(400, 77, "es")})
    return [
        (
            SENTENCE_TEMPLATES[i % len(SENTENCE_TEMPLATES)],
            random.Random(i).sample(name_pool, 4),
        )
        for i in range(60)
    ]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def rows(spark) -> list:
    sentence_rows = [
        (doc_id, template.format(*names))
        for doc_id, (template, names) in enumerate(make_sentences_with_names(), 100)
    ]
    return replace_personal_data(
        make_documents(
            spark, [*enumerate(TEXTS.values()), *sentence_rows, *make_edge_case_rows()]
        ),
        "key",
    ).collect()


@pytest.fixture(scope="module")
def after(rows) -> dict[str, str]:
    by_id = {row.doc_id: row.text for row in rows}
    return {name: by_id[doc_id] for doc_id, name in enumerate(TEXTS)}


@pytest.mark.parametrize(
    "name", ["email", "same email", "phones", "cards", "others", "long"]
)
def test_replaces_identifiers_and_preserves_format(after, name):
    assert shape(after[name]) == shape(TEXTS[name])
    assert not re.search(
        r"(?i)doe42|петров|555-0143|7946|4111 ?1111|192\.0|05-1120|100\.7", after[name]
    )


def test_surrogates_are_consistent_across_formats_and_documents(after):
    first, second = re.findall(r"[\w.]+@[\w.]+\.com", after["email"])
    assert after["email"] == f"Write to {first}, or ({second})."
    assert first.lower() == second and re.fullmatch(
        rf"{second}\|[а-я.]+@[а-я]+\.рф", after["same email"]
    )
    international, national, british = (
        re.sub(r"\D", "", part) for part in re.split("or|;", after["phones"])
    )
    assert international == f"1{national}" and british.startswith("44")
    spaced, plain, mistyped = (
        re.sub(r"\D", "", part) for part in re.split(",|and", after["cards"])
    )
    assert (
        spaced == plain
        and plain[0] == "4"
        and passes_luhn(plain)
        and not passes_luhn(mistyped)
    )


def test_name_surrogates_preserve_gender_script_and_coreference(after):
    pattern = (
        r"Mrs\. (\S+) (\S+) met (\S+) \2\. Later \2 thanked \1, and Dr (\S+) left\."
    )
    jane, quill, john, okafor = names = re.fullmatch(pattern, after["people"]).groups()
    assert (
        jane in GIVEN_NAMES["latin female"].split()
        and john in GIVEN_NAMES["latin male"].split()
    )
    assert quill != okafor and not {"Jane", "Quill", "John", "Okafor"} & set(names)
    pools = [
        table[f"cyrillic {gender}"]
        for gender in ("female", "male")
        for table in (GIVEN_NAMES, FAMILY_NAMES)
    ]
    assert all(
        name in pool.split()
        for name, pool in zip(after["cyrillic"].replace(" и ", " ").split(), pools)
    )


def test_unlisted_names_map_one_to_one_and_other_text_is_unchanged(rows):
    texts = {row.doc_id: row.text for row in rows}
    for doc_id, (template, names) in enumerate(make_sentences_with_names(), 100):
        pairs = set(
            zip(
                re.split(r"(\W)", template.format(*names)),
                re.split(r"(\W)", texts[doc_id]),
                strict=True,
            )
        )
        assert (
            len(pairs)
            == len({old for old, _ in pairs})
            == len({new for _, new in pairs})
        )
        assert all(
            new not in names if old in names else new == old for old, new in pairs
        ), texts[doc_id]


def test_detects_names_without_title_or_listed_given_name(after):
    assert set(re.findall(r"\w+", after["unlisted"])) & set(
        re.findall(r"\w+", TEXTS["unlisted"])
    ) == {"Patient"}
    family_name, given_name = after["unlisted"].split(": ")[1].split(", ")
    assert (
        family_name in FAMILY_NAMES["latin male"].split()
        and given_name in GIVEN_NAMES["latin male"].split()
    )


def test_inflected_names_share_surrogate_and_common_words_are_unchanged(after):
    patterns = {
        "inflected": r"(\w+) (\w+) пришёл\. Мы видели \1а и дом \2а, и говорили с \2ым\.",
        "greek": r"Ο [Α-ώ]+ος ([Α-ώ]+)ης ήρθε\. Το σπίτι του \1η\.",
        "genitive": r"(\w+) (\w+) kam\. \1s kleiner Bruder kennt die \2s\.",
        "wordlike": r"Dr\. (?!Will )(\w+) \w+ arrived\. Will you come\? Ask for \1\.",
    }
    for name, pattern in patterns.items():
        assert re.fullmatch(pattern, after[name]), after[name]
        assert not re.search(
            r"Ивана?\b|Петров|Στέφαν|Δοκιμάκ|Anna|Quill|Turner", after[name]
        )


def test_does_not_leak_pii_in_checkpoints_or_key_in_query_plans(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet
    checkpoint_dir = Path(get_checkpoint_dir(spark))

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result = replace_personal_data(
        make_documents(spark, [(1, f"{TEXTS['people']} {TEXTS['email']}")]),
        "made-up key",
    )
    checkpoint_data = " ".join(
        str(pq.read_table(path).to_pylist())
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert result.first().text in checkpoint_data and not re.search(
        "(?i)quill|okafor|doe42", checkpoint_data
    )
    assert any("sha2" in plan for plan in plans) and not any(
        "made-up key" in plan for plan in plans
    )


def test_warns_when_using_public_default_key(spark, caplog):
    assert get_surrogate_key(spark) and "public key" in caplog.text


def test_national_labelled_and_international_phone_formats_share_surrogate(after):
    old = TEXTS["national"].split(";")
    new = after["national"].split(";")
    assert shape(after["national"]) == shape(TEXTS["national"]) and not set(old) & set(
        new
    )
    spaced, london, _, _, labelled, _ = (re.sub(r"\D", "", part) for part in new)
    _, dashed, british = (
        re.sub(r"\D", "", part) for part in re.split("or|;", after["phones"])
    )
    assert spaced == labelled == dashed and british == f"44{london[1:]}"


def test_street_and_mac_address_surrogates_are_consistent_and_preserve_format(after):
    assert re.fullmatch(r"([1-9]\d\d \w+ Street), [1-9] \w+ Rd, \1", after["streets"])
    assert not re.search("Quill|Inkwell", after["streets"])
    upper, lower, other = after["devices"].split()
    assert (
        upper == lower.upper()
        and lower != other
        and not {lower, other} & set(TEXTS["devices"].split())
    )
    assert all(
        re.fullmatch(r"00(:[\da-f]{2}){5}", address) for address in (lower, other)
    )


def test_fully_replaces_self_introduced_and_multipart_names(after):
    pattern = r"My name is (\w+) (\w+)\. Mr\. van der (\w+) thanked \1 and (\w+) (\w+) (\w+) (\w+)\."
    names = re.fullmatch(pattern, after["introduced"]).groups()
    assert names[0] in GIVEN_NAMES["latin female"].split() and len(set(names)) == len(
        names
    )
    assert not set(names) & set(re.findall(r"\w+", TEXTS["introduced"]))


def test_iban_surrogates_preserve_country_code_and_have_valid_checksum(after):
    spaced, plain, british = ibans = after["accounts"].replace(" ", "").split(",")
    assert shape(after["accounts"]) == shape(TEXTS["accounts"]) and not re.search(
        "37040044|WEST", plain + british
    )
    assert spaced == plain and (plain[:2], british[:2]) == ("DE", "GB")
    assert all(
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        for iban in ibans
    )


def test_equivalent_ipv6_notations_share_surrogate(after):
    old = TEXTS["long addresses"].split()
    new = after["long addresses"].split()
    compressed, expanded, other, link_local = addresses = list(map(IPv6Address, new))
    assert (
        compressed == expanded != other
        and link_local.is_link_local
        and not set(addresses) & set(map(IPv6Address, old))
    )
    assert list(map(len, new)) == list(map(len, old)) and new[1] == new[1].upper()


def test_uppercase_and_title_case_names_share_surrogate(after):
    pattern = r"(\S+) WINS\. \S+ (\S+) and \S+ (\S+) beat MRS\. (\S+) (\S+) TODAY\."
    headline, quill, dupont, emma, okafor = re.fullmatch(
        pattern, after["capitals"]
    ).groups()
    assert (
        headline == quill.upper() != quill
        and emma in GIVEN_NAMES["latin female"].upper().split()
    )
    assert (
        len(
            {headline, dupont, okafor} & set(FAMILY_NAMES["latin male"].upper().split())
        )
        == 3
    )
    assert not re.search("(?i)quill|jane|pierre|dupont|emma|okafor", after["capitals"])


def test_texts_without_pii_are_unchanged(spark, rows, after):
    assert all(
        after[name] == TEXTS[name]
        for name in ("clean", "code", "titles", "figures", "things")
    )
    assert after["long"].startswith(make_text(30_000, 1))
    edge_case_rows = [row for row in rows if row.doc_id is None or row.doc_id > 900]
    assert sorted_tuples(row[:2] for row in edge_case_rows) == sorted_tuples(
        make_edge_case_rows()
    )
    assert all(
        (row.n_replaced, row.kinds) == (0, []) for row in edge_case_rows
    ) and all(row.number == "mine" for row in rows)
    others_doc_id = list(TEXTS).index("others")
    assert [
        (row.n_replaced, row.kinds) for row in rows if row.doc_id == others_doc_id
    ] == [(2, ["ip", "ssn"])]


def test_surrogates_do_not_collide_in_dense_value_spaces(spark, after):
    addresses = list(
        map(".".join, product("12345678", "123456789", "123456789", "1234"))
    )
    surnames = [f"Z{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    pii_text = " ".join([*addresses, *(f"Mr {name} ," for name in surnames)])
    docs = make_documents(spark, [(1, pii_text), (1, pii_text), (None, TEXTS["email"])])
    rows = sorted(
        replace_personal_data(docs, "another key").collect(),
        key=lambda row: -len(row.text),
    )
    surrogates = [word for word in rows[0].text.split() if word not in ("Mr", ",")]
    assert len(set(surrogates)) == len(addresses) + len(surnames) and not set(
        surrogates
    ) & {*addresses, *surnames}
    assert all(
        re.fullmatch("[A-Z][a-zà-ü]+", name) for name in surrogates[len(addresses) :]
    )
    assert all(IPv4Address(address) for address in surrogates[: len(addresses)])
    assert rows[0] == rows[1] and rows[2].text != after["email"]
