"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of the bytes a :class:`Alphabet` accepts. Words get 64-bit
polynomial hashes, and so do windows of consecutive words. All arithmetic wraps
modulo 2**64; the multipliers are odd, so powers have inverses and a hash does
not depend on where a word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each byte counts as when hashed."""

    accepts: np.ndarray
    folded: np.ndarray


def alphabet(separators: bytes, lower: bool) -> Alphabet:
    """All bytes but ``separators`` form words; ``lower`` folds A-Z to a-z."""
    accepts = np.ones(256, dtype=bool)
    accepts[list(separators)] = False
    folded = np.arange(256, dtype=np.uint8)
    if lower:
        folded[ord("A") : ord("Z") + 1] += 32
    return Alphabet(accepts, folded)


ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters.
ASCII_MARKS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` for i below ``size``."""
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _sized_powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, max(SEGMENT_BYTES, 1 << (size + 1).bit_length()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of polynomial hashes over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Words:
    """Words of consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i
    are those from ``firsts[i]`` to ``firsts[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    @cached_property
    def _sums(self) -> np.ndarray:
        power, _ = _sized_powers(_WORD_BASE, len(self.hashes))
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * power[: len(self.hashes)], out=sums[1:])
        return sums

    def window_hashes(self, length: int | np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hashes of the ``length`` words from each position in ``at``."""
        _, inverse = _sized_powers(_WORD_BASE, len(self.hashes))
        return mixed((self._sums[at + length] - self._sums[at]) * inverse[at])

    def window_starts(self, length: int) -> np.ndarray:
        """Positions from which ``length`` words of one text follow."""
        at = np.arange(len(self.hashes), dtype=np.int64)
        return at[at + length <= np.repeat(self.firsts[1:], self.counts())]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its texts; null is empty."""
    texts = pa.array(texts.to_pylist(), pa.large_string()) if texts.type == pa.string_view() else texts
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, size: int = SEGMENT_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each; a longer text is alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    """The words of the texts that ``offsets`` delimits in ``data``."""
    base, end = int(offsets[0]), int(offsets[-1])
    breaks = np.unique(offsets)
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = base
    while at < end:
        stop = _cut(data, letters, at, min(at + SEGMENT_BYTES, end), end)
        parts.append(_segment(data[at:stop], at, breaks, letters))
        at = stop
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    starts, ends, hashes = (np.concatenate(x) for x in zip(*(parts or [none]), strict=True))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets, side="left"))


def _cut(data: np.ndarray, letters: Alphabet, at: int, stop: int, end: int) -> int:
    """``stop``, moved on to the next byte that ends a word."""
    while stop < end:
        gap = np.flatnonzero(~letters.accepts[data[stop : stop + 4096]])
        if len(gap):
            return stop + int(gap[0])
        stop = min(stop + 4096, end)
    return stop


def _segment(
    piece: np.ndarray, at: int, breaks: np.ndarray, letters: Alphabet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(piece) + 2, dtype=bool)
    inside[1:-1] = letters.accepts[piece]
    starting = inside[1:-1] & ~inside[:-2]
    ending = inside[1:-1] & ~inside[2:]
    own = breaks[np.searchsorted(breaks, at, "right") : np.searchsorted(breaks, at + len(piece))] - at
    starting[own] |= inside[1:-1][own]
    ending[own - 1] |= inside[1:-1][own - 1]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    power, inverse = _sized_powers(_BYTE_BASE, len(piece))
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum((letters.folded[piece].astype(np.uint64) + np.uint64(1)) * power[: len(piece)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return starts + at, ends + at, hashes


def hash_words(words: list[bytes]) -> np.ndarray:
    """The hashes that :func:`split_words` gives these words."""
    power, _ = _sized_powers(_BYTE_BASE, max(map(len, words), default=0))
    out = np.zeros(len(words), dtype=np.uint64)
    for i, word in enumerate(words):
        codes = np.frombuffer(word, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        out[i] = (codes * power[: len(codes)]).sum(dtype=np.uint64)
    return mixed(out)
