"""Words and hashes of many texts at once, as numpy arrays. This code runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once. The arrays derived from it take some thirty times as much memory.
CHUNK_BYTES = 1 << 19

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``size`` bytes each. No text is split."""
    chunk_of = np.cumsum(pc.binary_length(texts).to_numpy()) // size
    cuts = np.flatnonzero(np.diff(chunk_of)) + 1
    return (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(texts)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits scrambled, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_range_hasher(
    symbols: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any runs ``symbols[start:end]``, each in constant time."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(symbols) + 1, base, np.uint64))

    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(_HASH_BASE)[:-1], out=sums[1:])
    inverses = powers(pow(_HASH_BASE, -1, 1 << 64))
    return lambda starts, ends: mix64(
        (sums[ends] - sums[starts]) * inverses[starts]
        + ((ends - starts).astype(np.uint64) << 32)
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from each position on, wrapping around at the end."""
    grams = hashes
    for shift in range(1, size):
        grams = grams * _HASH_BASE + np.roll(hashes, -shift)
    return grams * _HASH_BASE


@dataclass(frozen=True)
class Words:
    """The words of some texts, as byte ranges of one buffer."""

    #: The texts in UTF-8, each followed by a line feed.
    data: np.ndarray
    #: Where each text starts in ``data``, and where the last one ends.
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Words as they are written: whatever stands between ASCII white space."""
        data, offsets = _concat_texts(texts)
        return cls._runs(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Words in lower case, with punctuation counting as white space."""
        data, offsets = _concat_texts(pc.utf8_lower(texts))
        in_word = _IS_LETTER.take(data)
        # Beyond ASCII, punctuation is U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
        short = np.flatnonzero(data == 0xC2)
        long = np.flatnonzero((data | 1) == 0xE3)
        long = long[data[long + 1] == 0x80]
        in_word[np.concatenate([short, short + 1, long, long + 1, long + 2])] = False
        return cls._runs(data, offsets, in_word)

    @classmethod
    def _runs(cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return build_range_hasher(self.data)(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def by_text(self) -> Iterator[tuple[int, int]]:
        """The first word of each text, and the one after its last."""
        return pairwise(self.bounds.tolist())

    def character_spans(
        self, firsts: np.ndarray, afters: np.ndarray
    ) -> list[tuple[int, int]]:
        """Where the word runs ``first:after``, all of one text, lie in it, in code points."""
        if not len(firsts):
            return []
        starts = self.starts[firsts]
        ends = self.ends[afters - 1]
        origin = self.offsets[np.searchsorted(self.offsets, starts[0], "right") - 1]
        continuing = np.flatnonzero((self.data[origin : ends.max()] & 0xC0) == 0x80)
        places = np.stack([starts, ends], axis=1) - origin
        return list(map(tuple, (places - np.searchsorted(continuing, places)).tolist()))


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    return data, np.cumsum([0, *(len(text) + 1 for text in encoded)])
