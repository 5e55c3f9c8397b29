"""Task-local word shingling. Each shingle is represented by a 64-bit hash, called a *token*."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickweave.functions.arrays import concat_ranges
from clickweave.llm.batches import Words, extract_byte_ranges, concat_text_bytes


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele et al., 2014), mixing bits so that sums of hashes do not cancel."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenSets:
    """Token sets stored in one flat array. Set ``s`` occupies the next ``sizes[s]`` ``tokens``, in ascending order."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> "TokenSets":
        """Build each text's shingle set after lowercasing A-Z and splitting on ASCII whitespace.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        encoded = pc.dictionary_encode(words.values())
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        padded = np.insert(
            hashes[np.asarray(encoded.indices)],
            np.repeat(words.bounds[1:], shingle_words),
            0,
        )
        rolling_hashes = padded.copy()
        for offset in range(1, shingle_words):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes[:-offset] += padded[offset:]

        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        tokens = splitmix64_finalize(
            rolling_hashes[
                concat_ranges(
                    words.bounds[:-1] + shingle_words * np.arange(len(texts)), counts
                )
            ]
        )
        set_offsets = np.append(0, np.cumsum(counts))
        for start, end in pairwise(set_offsets.tolist()):
            tokens[start:end].sort()
        duplicates = np.setdiff1d(
            np.flatnonzero(tokens[1:] == tokens[:-1]) + 1, set_offsets
        )
        return cls(
            np.delete(tokens, duplicates),
            counts - np.diff(np.searchsorted(duplicates, set_offsets)),
        )

    @classmethod
    def of_binary(cls, packed: pa.Array) -> "TokenSets":
        data, offsets = concat_text_bytes(packed, b"")
        return cls(data.view(np.uint64), np.diff(offsets) // 8)

    def binary(self) -> pa.Array:
        ends = np.cumsum(self.sizes)
        return extract_byte_ranges(self.tokens, ends - self.sizes, ends).cast(
            pa.binary()
        )

    @property
    def owners(self) -> np.ndarray:
        """Index of the set that contains each token."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def where(self, mask: np.ndarray) -> "TokenSets":
        return (
            self
            if mask.all()
            else TokenSets(self.tokens[np.repeat(mask, self.sizes)], self.sizes[mask])
        )

    def digests(self) -> np.ndarray:
        """Return each set's 128-bit digest as a row of two 64-bit integers, used to identify duplicate sets."""
        bounds = pairwise([0, *np.cumsum(self.sizes).tolist()])
        digests = b"".join(
            xxhash.xxh3_128_digest(self.tokens[start:end]) for start, end in bounds
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2)
