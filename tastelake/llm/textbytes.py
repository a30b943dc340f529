"""Whole Arrow batches of texts as numpy byte arrays: words, lines and their hashes.

A batch of texts is one UTF-8 buffer with offsets, so words of thousands of texts are
found and hashed by a few array operations instead of a Python loop per word. A word is
a run of bytes other than the six ASCII white-space characters; no UTF-8 sequence
contains one of these bytes, so this is the same as splitting the decoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, which bounds the arrays; a
#: longer text forms a group of its own.
GROUP_BYTES = 1_500_000

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_rng = np.random.default_rng(20240501)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWER = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_WINDOW = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets of the texts in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def groups(texts: pa.Array, max_bytes: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``max_bytes`` each, in order, every text once."""
    _, offsets = utf8(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), start + 60_000, len(texts))
        yield texts.slice(start, end - start)
        start = end


@dataclass
class Words:
    """Words of several texts in order. ``first`` has the index of each text's first word
    and ends with the number of words, so text i has words first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _segment_hashes(data: np.ndarray, start: np.ndarray, use: np.ndarray) -> np.ndarray:
    """A hash of the used bytes from each start to the next one, by value and position."""
    if not len(start):
        return np.zeros(0, np.uint64)
    origin = np.repeat(start, np.diff(np.append(start, len(data))))
    place = np.arange(start[0], len(data)) - origin
    value = _BYTE_VALUE[data[start[0]:]] * _POWER[place & 0xFFFF] * use[start[0]:]
    return mix(np.add.reduceat(value, start - start[0]))


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[:1] = after[-1:] = False
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, _segment_hashes(data, start, inside), np.searchsorted(start, offsets))


def windows(w: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and index of the first word of every run of ``width`` words within a text."""
    n = len(w.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = w.hash[:n] * _WINDOW[0]
    for j in range(1, width):
        total += w.hash[j:j + n] * _WINDOW[j]
    text = w.text_of()
    at = np.flatnonzero(text[:n] == text[width - 1:])
    return mix(total[at]), at


def shingles(w: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of each run of ``width`` words, in the order of the texts. A
    text with fewer words has one shingle of all its words; one without words has none."""
    hashes, at = windows(w, width)
    text = w.text_of()[at]
    count = np.diff(w.first)
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        total = np.array([np.sum(w.hash[w.first[i]:w.first[i + 1]] * _WINDOW[:count[i]]) for i in short], np.uint64)
        hashes, text = np.append(hashes, mix(total)), np.append(text, short)
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    return hashes, text


@dataclass
class Lines:
    """Lines of several texts, split at line feeds; ``text`` has the text each belongs to."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


def lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Every line that has at least one byte; equal lines have equal hashes."""
    content = data != 10
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(content), np.empty_like(content)
    before[1:], after[:-1] = content[:-1], content[1:]
    before[:1] = after[-1:] = False
    start = np.flatnonzero(content & (~before | edge[:-1]))
    end = np.flatnonzero(content & (~after | edge[1:])) + 1
    return Lines(start, end, _segment_hashes(data, start, content), np.searchsorted(offsets, start, "right") - 1)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each offsets[i]:offsets[i + 1]."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]
