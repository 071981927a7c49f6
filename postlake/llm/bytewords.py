"""Word and word-run hashes of whole batches of texts, computed with numpy.

A word is a maximal run of bytes other than the ASCII space and the control
characters tab to carriage return. Texts stay in their Arrow buffer; nothing is
decoded, so a batch costs a few vector passes however many words it has.
Hashes are 64-bit: among n different words or runs about n^2 / 2^65 collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Fold the values ``x`` into the hashes ``h``; the order of folding matters."""
    h = (h ^ x) * _M1
    h ^= h >> np.uint64(32)
    h *= _M2
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """The words of a run of texts: ``offsets[i]:offsets[i + 1]`` are those of text ``i``."""

    data: np.ndarray  # bytes of all texts, eight zero bytes at the end
    starts: np.ndarray  # byte range of each word
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def joined(self, text: int, keep: np.ndarray | None = None) -> bytes:
        """The text's words, or those marked in ``keep``, joined by single spaces."""
        a, b = self.offsets[text], self.offsets[text + 1]
        s, e = self.starts[a:b], self.ends[a:b]
        if keep is not None:
            s, e = s[keep], e[keep]
        if not len(s):
            return b""
        # each word and the byte after it, that byte then turned into a space
        n = e - s + 1
        at = np.cumsum(n)
        out = self.data[np.repeat(s - (at - n), n) + np.arange(at[-1])]
        out[at - 1] = 0x20
        return out[:-1].tobytes()


def split(data: np.ndarray, bounds: np.ndarray, lower: bool = False, cuts: np.ndarray | None = None) -> Words:
    """Find and hash the words of the texts ``data[bounds[i]:bounds[i + 1]]``; words are also cut at ``cuts``."""
    data = np.concatenate([_LOWER[data] if lower else data, np.zeros(8, np.uint8)])
    size = int(bounds[-1])
    word = _WORD[data[: size + 1]]
    word[size] = False
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    if cuts is not None:
        edge[cuts] = True
    before = np.zeros(size + 1, bool)
    before[1:] = word[:-1]
    starts = np.flatnonzero(word & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~word))
    return Words(data, starts, ends, np.searchsorted(starts, bounds), _hash(data, starts, ends))


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts
    h = mix(np.full(len(starts), _M2), left.astype(np.uint64))
    at, live = starts, None
    while len(at):
        part = mix(h if live is None else h[live], eights[at] & _KEEP[np.minimum(left, 8)])
        if live is None:
            h = part
            live = np.flatnonzero(left > 8)
            at, left = at[live] + 8, left[live] - 8
        else:
            h[live] = part
            on = left > 8
            live, at, left = live[on], at[on] + 8, left[on] - 8
    return h


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive words, by its first word; texts are not kept apart."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.full(n, _M1)
    for j in range(k):
        h = mix(h, hashes[j : j + n])
    return h


def pieces(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``most`` bytes at the most.

    Yields the index of the run's first text, its bytes and the bounds of its
    texts. A longer text comes alone and whole; a null counts as empty.
    """
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def split_batch(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Words of a string column, piece by piece, with the index of each piece's first text."""
    for first, data, bounds in pieces(texts):
        yield first, split(data, bounds, lower)
