"""Hashing the words of whole texts with array operations.

A batch of texts is one array of UTF-8 bytes; every word gets a 64-bit hash from
running sums over those bytes, so no Python code runs once per word.  Long
batches are worked through in blocks cut between words, which keeps the arrays
small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a fixed one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_classes(separators: bytes) -> np.ndarray:
    """True for every byte that belongs to words."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code per byte; with ``fold_case`` A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


@dataclass
class Words:
    """The words of a batch: where each begins and ends, its hash, and each text's share."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray  # of text i, words firsts[i] to firsts[i + 1]
    prefixes: dict[int, np.ndarray] = field(default_factory=dict)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


class WordHasher:
    """Finds and hashes words; ``prefix_bytes`` also hashes the first bytes of each."""

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = True, prefix_bytes: tuple[int, ...] = ()):
        self.inside = byte_classes(separators)
        if self.inside[10]:
            raise ValueError("a line feed must separate words, since it stands between texts")
        self.codes = byte_codes(fold_case)
        self.prefix_bytes = prefix_bytes
        self._grow(BLOCK_BYTES)

    def _grow(self, count: int) -> None:
        self.powers, self.inverses = _powers(_MULTIPLIER, count + 1), _powers(_INVERSE, count + 1)

    def __call__(self, texts: list[bytes]) -> Words:
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
        parts = [self._block(data, begin, end) for begin, end in self._blocks(data)]
        starts, ends, hashes, *prefixes = (np.concatenate(x) for x in zip(*parts, strict=True))
        return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), dict(zip(self.prefix_bytes, prefixes, strict=True)))

    def spans(self, text: bytes, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, the hash that so many bytes from each position on have as a word."""
        data = np.frombuffer(text, dtype=np.uint8)
        if len(data) >= len(self.powers):
            self._grow(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        for n in (n for n in lengths if n <= len(data)):
            yield n, mix((sums[n:] - sums[:-n]) * self.inverses[: len(data) - n + 1])

    def _blocks(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        begin = 0
        while begin < len(data):
            end = min(begin + BLOCK_BYTES, len(data))
            while self.inside[data[end - 1]]:  # the last byte of all is a separator
                gaps = np.flatnonzero(~self.inside[data[begin:end]])
                end = begin + int(gaps[-1]) + 1 if len(gaps) else min(end + BLOCK_BYTES, len(data))
            yield begin, end
            begin = end

    def _block(self, data: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, ...]:
        block = data[begin:end]
        if len(block) >= len(self.powers):
            self._grow(len(block))
        edges = np.flatnonzero(np.diff(self.inside[block], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(self.codes[block] * self.powers[: len(block)], out=sums[1:])
        base, scale = sums[starts], self.inverses[starts]
        until = lambda stop: mix((sums[stop] - base) * scale)
        return starts + begin, ends + begin, until(ends), *(until(np.minimum(starts + n, ends)) for n in self.prefix_bytes)


def batches(texts: list[str | None], size: int = BATCH_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in runs of about ``size`` bytes, each with the index of its first."""
    held: list[bytes] = []
    first = total = 0
    for i, text in enumerate(texts):
        held.append((text or "").encode())
        total += len(held[-1])
        if total >= size:
            yield first, held
            held, first, total = [], i + 1, 0
    if held:
        yield first, held


def sum_by_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum per-word ``values`` (one or more columns) within each text."""
    sums = np.zeros((len(words.firsts) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(np.diff(words.firsts))
    if len(full):
        sums[full] = np.add.reduceat(values, words.firsts[:-1][full], axis=0)
    return sums
