"""Encode texts with a tokenizer that never joins words, asking it once for each new word.

Natural text repeats its words, and byte-pair merges are slow next to a look-up. The encoder
keeps the ids of the words it has met in sorted arrays, asks the tokenizers library only for new
ones, and puts the texts' ids together from there.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np

from verselab.llm.arrays import Texts, find_words

MARK = "\x01"
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
# without the bar, which special tokens such as <|endoftext|> hold
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[b for b in string.punctuation.encode() if b != ord("|")]] = True


class WordEncoder:
    """Ids of whole texts for a tokenizer that drops white space and never joins what stands on
    either side of it, nor a letter and the punctuation after it.

    Holds at most ``most_words`` words and then starts anew; results do not depend on that.
    """

    def __init__(self, path: str, most_words: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def ids_of(self, words: list[str]) -> list[np.ndarray]:
        """The tokenizer's ids of each word.

        Words of letters only go in as one text, as each ends with the only token of its own that
        may end a word; the others follow with a mark between them.
        """
        found: dict[int, np.ndarray] = {}
        letters = [i for i, w in enumerate(words) if w.isalpha()]
        others = [i for i, w in enumerate(words) if not w.isalpha() and MARK not in w]
        if letters:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words[i] for i in letters)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(letters):
                found |= {i: ids[a:b] for i, a, b in zip(letters, np.append(0, ends), ends)}
        if others and len(self.mark) == 1:
            ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(words[i] for i in others)], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(cuts) == len(others) - 1:
                found |= {i: ids[a:b] for i, a, b in zip(others, np.append(0, cuts + 1), np.append(cuts, len(ids)))}
        return [found[i] if i in found else np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32) for i, w in enumerate(words)]

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words with their sorted hashes."""
        ids = self.ids_of(words)
        length = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(max(len(flat), self.used), np.uint32)])
        self.ids[self.used:self.used + len(flat)] = flat
        at = self.used + np.cumsum(length) - length
        self.used += len(flat)
        where = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, where, hashes)
        self.at = np.insert(self.at, where, at)
        self.length = np.insert(self.length, where, length)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands among the known words, or -1."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[place] == hashes, place, -1)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, offsets: text i has ``ids[offsets[i]:offsets[i + 1]]``)."""
        words = find_words(texts, cut=(LETTERS, PUNCTUATION))
        distinct, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.most_words:
            self.forget()
        new = np.flatnonzero(self.places(distinct) < 0)
        if len(new):
            data = texts.data.tobytes()
            pick = example[new]
            self.learn(distinct[new], [data[a:b].decode() for a, b in zip(words.start[pick], words.end[pick])])
        place = self.places(distinct)
        length = self.length[place][which].astype(np.int64) if len(distinct) else np.zeros(0, np.int64)
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        source = np.repeat(self.at[place][which] - (ends - length), length) + np.arange(total) if total else np.zeros(0, np.int64)
        return self.ids[source], np.append(0, ends)[words.first]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for all tasks of this Python worker."""
    return WordEncoder(path)
