"""Byte-level BPE by longest matches and backtracking, and its decoding.

Bytes are mapped to the characters of Latin-1, so that one Aho-Corasick pass over
a word finds every token at every place. Encoding then goes from left to right
and takes the longest token that is compatible with the one before: two tokens
are if BPE, run over both together, would leave them as they are. At a dead end
it goes back to the token before and tries a shorter one. As each prefix of a word
has one encoding, a place once found dead stays dead, so the time is linear in the
word's length. Compatibility is worked out once for each pair of tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are split before merging, one match at a time.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO = 600_000


class ByteBpe(dict):
    """Encoder and decoder for one table of ranks. As a dictionary, it remembers the ids of words."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        self.tokens = {r: t for t, r in ranks.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}  # the two tokens of which each was last merged
        self.never = max(self.tokens, default=0) + 1
        self.found = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.found.add_word(token.decode("latin-1"), (rank, len(token)))
        self.found.make_automaton()

    def _split_token(self, t: int) -> tuple[int, int] | None:
        """The last merge that makes the token; None for a single byte."""
        if t not in self.halves:
            token = self.tokens[t]
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                least = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], self.never))
                parts[least : least + 2] = [parts[least] + parts[least + 1]]
            self.halves[t] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[t]

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether no merge across the border of two tokens comes before the merges that make them.

        The merges are undone from the latest on, on whichever side it was; at
        each point the two tokens at the border must not merge earlier.
        """
        pair = (a, b)
        if pair not in self.compatible:
            before = self.never  # a border merge must not rank below this
            while True:
                both = self.ranks.get(self.tokens[a] + self.tokens[b])
                if both is not None and both < before:
                    self.compatible[pair] = False
                    break
                left, right = self._split_token(a), self._split_token(b)
                if left is None and right is None:
                    self.compatible[pair] = True
                    break
                # merges of equal rank run from left to right, so at a tie the left token was made first
                if right is None or (left is not None and a > b):
                    before, a = a, left[1]
                else:
                    before, b = b + 1, right[0]
        return self.compatible[pair]

    def word(self, raw: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if raw in self.ranks:
            return [self.ranks[raw]]
        at: list[list[tuple[int, int]]] = [[] for _ in range(len(raw) + 1)]
        for end, (rank, n) in self.found.iter(raw.decode("latin-1")):
            at[end + 1 - n].append((rank, n))  # shorter ones come first
        dead = bytearray(len(raw) + 1)
        ids: list[int] = []
        ways = [len(at[0])]  # for each token taken and the next: how many of its place are untried
        place = 0
        while place < len(raw):
            while ways[-1]:
                ways[-1] -= 1
                rank, n = at[place][ways[-1]]
                if not dead[place + n] and (not ids or self._stay_apart(ids[-1], rank)):
                    ids.append(rank)
                    place += n
                    ways.append(len(at[place]))
                    break
            else:
                dead[place] = 1
                ways.pop()
                place -= len(self.tokens[ids.pop()])
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) > MEMO:
            self.clear()
        found = np.array(self.word(word.encode()), "<u4").tobytes()
        if len(word) <= 100:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join([self[w] for w in self.split.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def load_ranks(path: str) -> ByteBpe:
    """The encoder of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids`` of each document, ``ids`` as little-endian unsigned 32-bit numbers; null counts as empty.

    ``ranks`` is the path of the rank file, readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids = [bpe.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def round_trip_report(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document, its number of tokens and digests of its ids and of the bytes decoded from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks)
        digest = lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            ids = [bpe.encode(t or "") for t in batch.column("text").to_pylist()]
            columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(digest, ids), pa.string()), pa.array([digest(bpe.decode(x)) for x in ids], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
