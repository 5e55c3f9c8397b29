"""Templates for matching license declarations in text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Any non-alphanumeric ASCII character is a word separator.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class LicenseTemplate:
    """A template for the license ``label``. Its [key phrases] are required; other words may be replaced or added."""

    label: str
    wording: str

    def __post_init__(self):
        if not self.key_phrases:
            raise ValueError(f"template {self.wording!r} has no [key phrase]")

    @property
    def words(self) -> list[str]:
        return _words(self.wording)

    @property
    def key_phrases(self) -> dict[int, list[str]]:
        """The words of each key phrase, keyed by its starting word position in the template."""
        matches = re.finditer(r"\[.*?\]", self.wording)
        return {
            len(_words(self.wording[: match.start()])): words
            for match in matches
            if (words := _words(match[0]))
        }


def _words(text: str) -> list[str]:
    return [word for word in re.split(SEPARATOR, text.lower()) if word]


# The simplest declarations, which require an exact phrase match.
EXACT_PHRASES = (
    LicenseTemplate("mit", "[under the MIT License]"),
    LicenseTemplate("apache-2", "[Apache License, Version 2]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
)

# SPDX identifier prefix for each label.
_SPDX_IDS = {
    "agpl": "AGPL",
    "apache-2": "Apache-2.0",
    "artistic": "Artistic",
    "boost": "BSL-1.0",
    "bsd": "BSD",
    "cc-by": "CC-BY-4.0",
    "cc-by-nc": "CC-BY-NC",
    "cc-by-nd": "CC-BY-ND",
    "cc-by-sa": "CC-BY-SA",
    "cc0": "CC0",
    "cddl": "CDDL",
    "epl": "EPL",
    "eupl": "EUPL",
    "gfdl": "GFDL",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}

# The names, opening sentences and standard notices of common licenses.
_NOTICES = {
    "agpl": [
        "GNU [Affero General Public License]",
        "[GNU AGPL]",
        "[AGPLv3]",
        "[AGPL-3.0]",
    ],
    "all-rights-reserved": ["[All rights reserved]"],
    "apache-2": [
        "http://www.[apache.org/licenses/LICENSE-2.0]",
        "[Apache License] [2.0]",
        "[Apache 2.0] [License]",
        "[under] the [Apache 2.0]",
    ],
    "artistic": ["[under] the terms of the [Artistic License]"],
    "boost": ["[Boost Software License]"],
    "bsd": [
        "[Redistribution and use] in [source and binary forms], with or without modification, are permitted",
        "[BSD] 3-[Clause]",
        "the [BSD] [License]",
    ],
    "cc-by": [
        "[CC BY 3.0]",
        "[CC BY 4.0]",
        "[Creative Commons Attribution 3.0]",
        "[Creative Commons Attribution 4.0]",
    ],
    "cc-by-nc": [
        "[Creative Commons] Attribution-[NonCommercial]",
        "[Creative Commons] Attribution-[Non-Commercial]",
    ],
    "cc-by-nd": [
        "[CC BY-ND]",
        "[Creative Commons] [Attribution-NoDerivatives]",
        "[Attribution-NoDerivs]",
    ],
    "cc-by-sa": [
        "[CC BY-SA]",
        "[Creative Commons] [Attribution-ShareAlike]",
        "[Attribution-Share Alike]",
    ],
    "cc0": [
        "[CC0 1.0] Universal",
        "[under] a [CC0]",
        "[creativecommons.org/publicdomain/zero]",
    ],
    "cddl": ["[Common Development and Distribution License]"],
    "epl": ["[Eclipse Public License]"],
    "eupl": ["[European Union Public Licence]", "[under] the [EUPL]"],
    "gfdl": ["[GNU Free Documentation License]"],
    "isc": [
        "[use, copy, modify], and/or distribute this software for any purpose [with or without fee]",
        "[ISC License]",
    ],
    "lgpl": [
        "GNU [Lesser General Public License]",
        "GNU [Library General Public License]",
        *("[GNU LGPL]", "[LGPLv2]", "[LGPLv3]", "[LGPL-2.1]", "[LGPL-3.0]"),
    ],
    "mit": [
        "[Permission is] hereby [granted], [free of charge], to any person obtaining a copy of this software",
        *(
            "[MIT] [License]",
            "[MIT Licence]",
            "[MIT licensed]",
            "[opensource.org/licenses/MIT]",
        ),
    ],
    "mpl-2": ["the [Mozilla Public License], v. [2.0]", "[MPL-2.0]"],
    "unlicense": [
        "This is [free and unencumbered] software released into the [public domain]",
        "[unlicense.org]",
    ],
    "zlib": [
        "[Altered source versions] must be [plainly marked] as such",
        "[zlib License]",
    ],
}


def _generate_templates() -> Iterator[LicenseTemplate]:
    for label, spdx_id in _SPDX_IDS.items():
        yield LicenseTemplate(label, f"[SPDX-License-Identifier]: [{spdx_id}]")
        yield LicenseTemplate(label, f"[License: {spdx_id}]")
    for cc_path in ("by/3.0", "by/4.0", "by-nc", "by-nd", "by-sa"):
        yield LicenseTemplate(
            f"cc-{cc_path.partition('/')[0]}",
            f"[creativecommons.org/licenses/{cc_path}]",
        )
    for version in (2, 3):
        fsf_notice = f"[GNU General Public License] as published by the Free Software Foundation, either [version {version}]"
        name_variants = (
            f"[{name}] [{suffix}]"
            for name in ("GNU General Public License", "GPL")
            for suffix in (f"version {version}", f"v{version}")
        )
        for wording in (
            fsf_notice,
            *name_variants,
            f"[version {version}] of the [GNU General Public License]",
            f"[GPLv{version}]",
        ):
            yield LicenseTemplate(f"gpl-{version}", wording)


TEMPLATES = (
    *EXACT_PHRASES,
    *(
        LicenseTemplate(label, wording)
        for label, wordings in _NOTICES.items()
        for wording in wordings
    ),
    *_generate_templates(),
)
