"""Token ids of texts whose words recur: each word is given to the tokenizer library once.

The memo is exact only for cuts at which the tokenizer starts afresh, so each
way of cutting a text says why it may. What a memo holds is bounded: beyond
``LIMIT`` words it starts anew.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from postlake.llm.bytewords import pieces, split

LIMIT = 1_500_000
#: Latin letters, then punctuation: one match of the split pattern, or two.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,!?;:]*")


@lru_cache(4)
def load(path: str):
    """The tokenizer of a ``tokenizers`` file, once per process and on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordIds(dict):
    """The ids of words, as little-endian 32-bit numbers; ``lead`` stands before each word."""

    def __init__(self, path: str, lead: str = ""):
        self.path, self.lead = path, lead
        vocabulary = load(path).get_vocab()
        #: tokens that begin a word after a space, or else those that end a match
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[i for t, i in vocabulary.items() if (t.startswith("Ġ") if lead else t.endswith("</w>"))]] = True

    def learn(self, words: set[str]) -> None:
        if len(self) > LIMIT:
            self.clear()
        new = words.difference(self)
        plain = [w for w in new if _PLAIN.fullmatch(w)] if self.edge.any() else []
        self._learn_together(plain)
        rest = list(new.difference(plain))
        found = load(self.path).encode_batch_fast([self.lead + w for w in rest], add_special_tokens=False)
        self.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, found, strict=True))

    def _learn_together(self, words: list[str], group: int = 100) -> None:
        """Encode plain words a hundred at a time; their tokens show where each begins or ends."""
        groups = [words[k : k + group] for k in range(0, len(words), group)]
        found = load(self.path).encode_batch_fast([self.lead + " ".join(g) for g in groups], add_special_tokens=False)
        for g, e in zip(groups, found, strict=True):
            ids = np.array(e.ids, "<u4")
            edges = np.flatnonzero(self.edge[ids])
            if self.lead:
                ends = np.append(edges[1:], len(ids))
            else:
                ends = edges[np.cumsum([2 - w[-1].isalpha() for w in g]) - 1] + 1
            raw, begin = ids.tobytes(), 0
            for w, end in zip(g, (4 * ends).tolist(), strict=True):
                self[w], begin = raw[begin:end], end


@lru_cache(4)
def memo(path: str, lead: str = "") -> WordIds:
    return WordIds(path, lead)


def _ascii(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_LETTER, _SYMBOL = _ascii(string.ascii_letters), _ascii(string.punctuation.replace("'", ""))
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


@dataclass
class TextTokens:
    """Tokens of some texts in order, as little-endian 32-bit numbers, and how many each text has."""

    ids: np.ndarray
    lengths: np.ndarray


class BlankFree:
    """A tokenizer that drops white space, takes letters as lower case and splits them from symbols.

    No token of it reaches across a blank, nor from a letter to a symbol, so a text may be cut there.
    Only an apostrophe may belong to the letters after it, and a special token's string, in
    whatever case, is kept whole. Pieces are told apart by 64-bit hashes (see ``bytewords``).
    """

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        # sorted by hash; a dictionary would take several times the memory, and worker processes keep theirs between tasks
        self.hashes, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.empty(0, "<u4")

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words; those of letters only a hundred at a time, as each ends where its last token does."""
        plain = [i for i, w in enumerate(words) if _PLAIN_WORD.fullmatch(w)]
        rest = sorted(set(range(len(words))).difference(plain))
        together, _ = self._encoded([" ".join([words[i] for i in plain[k : k + 100]]) for k in range(0, len(plain), 100)])
        ends = np.flatnonzero(self.last[together]) + 1
        others, sizes = self._encoded([words[i] for i in rest])
        sizes = np.concatenate([np.diff(ends, prepend=0), sizes])
        hashes, begins = hashes[plain + rest], len(self.ids) + np.cumsum(sizes) - sizes
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.begins = np.insert(self.begins, at, begins[order])
        self.sizes = np.insert(self.sizes, at, sizes[order])
        self.ids = np.concatenate([self.ids, together, others])

    def tokens(self, texts: pa.Array) -> Iterator[TextTokens]:
        """Tokens of a string column, some texts at a time; null counts as empty."""
        for _, data, bounds in pieces(texts):
            lower = data.tobytes().lower()
            if any(s in lower for s in self.special):
                words = [data[a:b].tobytes().decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield TextTokens(*self._encoded(words))
                continue
            letter, symbol = _LETTER[data], _SYMBOL[data]
            cuts = np.flatnonzero(letter[:-1] & symbol[1:] | symbol[:-1] & letter[1:]) + 1
            words = split(data, bounds, lower=True, cuts=cuts)
            hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.hashes) > LIMIT:
                self._forget()
            slots = np.searchsorted(self.hashes, hashes)
            new = np.flatnonzero(np.searchsorted(self.hashes, hashes, "right") == slots)
            if len(new):
                at = first[new]
                spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
                self._learn(hashes[new], [lower[a:b].decode() for a, b in spans])
                slots = np.searchsorted(self.hashes, hashes)
            slots = slots[which]
            n = self.sizes[slots]
            ends = np.concatenate([[0], np.cumsum(n)])
            yield TextTokens(self.ids[np.repeat(self.begins[slots] - ends[:-1], n) + np.arange(ends[-1])], np.diff(ends[words.offsets]))


@lru_cache(4)
def blank_free(path: str) -> BlankFree:
    return BlankFree(path)
