"""Unicode script ranges and script-based word tokenisation."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweave.llm.batches import extract_byte_ranges

# First and last code point of the main Unicode blocks of each script. Letters outside them count as "other".
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "other": [],
}
N_SCRIPTS = len(SCRIPT_RANGES)

_NO_LETTER, _MARK = -1, -2


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Non-letters map to negative values."""
    table = np.full(sys.maxunicode + 1, N_SCRIPTS - 1, np.int8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            table[first : last + 1] = script_id
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(len(table))]
    )
    table[categories != "L"] = _NO_LETTER
    table[categories == "M"] = _MARK
    return table


@dataclass(frozen=True)
class ScriptWords:
    """A batch of texts tokenised into lower-cased, single-script words. Combining marks stay with their base letter.

    Word ``i`` spans ``lengths[i]`` characters from offset ``starts[i]`` in text ``owners[i]``, and has vocabulary
    index ``types[i]``. The ``type_*`` arrays hold the vocabulary's scripts, lengths and concatenated code points.
    """

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    types: np.ndarray
    type_scripts: np.ndarray
    type_lengths: np.ndarray
    type_letters: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: np.ndarray) -> "ScriptWords":
        lowercased = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *lowercased, ""]).encode("utf-32-le"), np.int32
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in lowercased)])

        scripts = table[code_points]
        marks = np.flatnonzero(scripts == _MARK)
        scripts[marks] = scripts[
            np.maximum.accumulate(np.where(scripts[marks - 1] == _MARK, 0, marks - 1))
        ]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        word_start_indices = np.flatnonzero(scripts[boundaries] >= 0)
        starts = boundaries[word_start_indices]
        ends = boundaries[word_start_indices + 1]

        encoded = pc.dictionary_encode(extract_byte_ranges(code_points, starts, ends))
        type_ids = np.asarray(encoded.indices)
        type_letters = np.frombuffer(
            b"".join(encoded.dictionary.to_numpy(zero_copy_only=False)), np.int32
        )
        word_by_type = np.zeros(len(encoded.dictionary), np.int64)
        word_by_type[type_ids] = np.arange(len(type_ids))
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        lengths = ends - starts
        offsets = starts - text_starts[text_indices]
        return cls(
            text_indices,
            offsets,
            lengths,
            type_ids,
            scripts[starts[word_by_type]],
            lengths[word_by_type],
            type_letters,
        )
