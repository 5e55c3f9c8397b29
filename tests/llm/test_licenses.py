import math
import random
import re

import pytest

from clickweave.llm.license_templates import TEMPLATES, LicenseTemplate
from clickweave.llm.licenses import compute_idf, scan_licenses
from tests.llm.corpus import make_documents, make_edge_case_rows, make_text

NOTICES = {
    "This project is licensed under the terms of the MIT license.": "mit",
    "Permission is hereby granted, entirely free of charge, to any person obtaining a copy of this software": "mit",
    '"license": "ISC",': "isc",
    "Distributed under the GNU General Public License v3.": "gpl-3",
    "the GNU General Public License as published by the Free Software Foundation, version 2 of the License": "gpl-2",
    "GNU Lesser General Public License as published by the Free Software Foundation, either version 3": "lgpl",
    "Use of this source code is governed by a BSD-style license.": "bsd",
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc",
    "// SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2 mit",
    "# SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "# SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
    "# SPDX-License-Identifier: AGPL-3.0-only": "agpl",
    "# SPDX-License-Identifier: ISC": "isc",
    "She studied at MIT, and the general public may apply for a license, version 3 of the form says.": "",
}


def reference_license_scan(words: list[str], idf: dict[str, float]) -> list[tuple]:
    """Find license matches by checking every template at every position, without an index."""

    def occurs_near(phrase: list[str], pos: int, tolerance: int) -> bool:
        return any(
            words[i : i + len(phrase)] == phrase
            for i in range(max(pos - tolerance, 0), pos + tolerance + 1)
        )

    matches = []
    for template_id, template in enumerate(TEMPLATES):
        phrases, template_words = template.key_phrases, template.words
        _, anchor_offset = min(
            (-idf[word], offset)
            for offset, phrase in phrases.items()
            for word in phrase
        )
        for start in range(-len(template_words), len(words)):
            if all(
                occurs_near(phrase, start + offset, 0 if offset == anchor_offset else 3)
                for offset, phrase in phrases.items()
            ):
                matched_idf = sum(
                    idf[word]
                    for offset, word in enumerate(template_words)
                    if occurs_near([word], start + offset, 3)
                )
                if (score := matched_idf / sum(map(idf.get, template_words))) >= 0.6:
                    matches.append(
                        (start, template_id, template.label, pytest.approx(score))
                    )
    return sorted(matches)


def test_scan_matches_brute_force_on_edited_notices(spark):
    rng, texts = random.Random(0), list(NOTICES)
    for _ in range(120):
        words = [
            word for template in rng.sample(TEMPLATES, 3) for word in template.words
        ]
        for pos in rng.choices(range(len(words)), k=3):
            words[pos : pos + rng.randrange(2)] = rng.choices(words, k=rng.randrange(3))
        texts.append(" ".join(words))
    tokenized = [re.findall("[a-z0-9]+", text.lower()) for text in texts]
    vocabulary = {word for template in TEMPLATES for word in template.words}
    idf = {
        word: 1
        + math.log(
            (1 + len(tokenized)) / (1 + sum(word in words for words in tokenized))
        )
        for word in vocabulary
    }
    actual = [
        row.licenses
        for row in scan_licenses(
            make_documents(spark, list(enumerate(texts)))
        ).collect()
    ]
    assert actual == [reference_license_scan(words, idf) for words in tokenized]
    assert (
        dict(
            zip(
                NOTICES,
                (
                    " ".join(sorted({match.label for match in matches}))
                    for matches in actual
                ),
            )
        )
        == NOTICES
    )


def test_finds_every_template_at_its_offset_and_handles_edge_case_rows(spark):
    license_rows = [
        (n, f"{make_text(n, n)}\n# {template.wording.upper()}\n{make_text(3, n)}")
        for n, template in enumerate(TEMPLATES)
    ]
    rows = scan_licenses(
        make_documents(
            spark, [*license_rows, *make_edge_case_rows(), (950, "cc by nc " * 20_000)]
        )
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    for template_id, template in enumerate(TEMPLATES):
        assert (template_id, template_id, template.label, 1.0) in by_id[
            template_id
        ].licenses
    assert [match.start for match in by_id[950].licenses] == list(range(0, 60_000, 3))
    edge_case_rows = [
        row for row in rows if row.doc_id is None or 900 < row.doc_id < 950
    ]
    assert len(edge_case_rows) == len(make_edge_case_rows()) and all(
        row.licenses == [] and row.words == "mine" for row in edge_case_rows
    )
    assert [by_id[doc_id].n_words for doc_id in (901, 902, 903, 907, 908)] == [
        0,
        0,
        0,
        30_000,
        5,
    ]


def test_key_phrases_are_required_and_other_words_are_optional(spark):
    template = LicenseTemplate(
        "demo", "this work is [freely usable] by all people [without warranty] today"
    )
    texts = [
        "this work is freely usable by all people without warranty today",
        "this text is freely usable by all people without warranty today",
        "is freely usable by all people without warranty",
        "this work is freely usable by all people without charge today",
        "this work is freely usable by all nice people without warranty today",
        "this work is freely usable by all of the very nice people without warranty today",
        "this work is freely usable by all people without any warranty today",
        "a b c freely usable d e f without warranty g",
    ]
    rows = scan_licenses(
        make_documents(spark, list(enumerate(texts))), [template], rare_words=1
    ).collect()
    assert [[match.start for match in row.licenses] for row in rows] == [
        [0],
        [0],
        [-2],
        [],
        [1],
        [],
        [],
        [],
    ]
    assert (
        1
        == rows[0].licenses[0].score
        > rows[1].licenses[0].score
        > rows[2].licenses[0].score
    )


def test_idf_is_computed_over_all_documents(spark):
    docs = make_documents(
        spark, [(1, "The MIT, the"), (2, "the"), (2, "the"), (3, None)]
    )
    expected = {
        "the": 1 + math.log(5 / 4),
        "mit": 1 + math.log(5 / 2),
        "gnu": 1 + math.log(5),
    }
    assert compute_idf(docs, list(expected)) == pytest.approx(expected)


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseTemplate("demo", "anything goes")
