"""Token ids of texts for vocabularies that drop white space, from a table of distinct words.

No token of such a vocabulary reaches across white space, so the ids of a text are those of
its words, joined by position. Every distinct word is encoded once per table. Words of
Latin letters, digits and ASCII signs are cut into the vocabulary's units here and merged by
the library's model; every other word goes through the whole library. A text with a
separator control character, which only Python counts as white space, is one word.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TABLE_WORDS = 500_000
# How the supported vocabularies cut a text without white space into units.
UNIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# The same pattern for lower-case plain words, with the space between words as its own unit.
_PLAIN_UNIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]| |[^ a-z0-9à-öø-ÿß]+")
_SEPARATOR = re.compile("[\x1c-\x1f]")


class IdLists:
    """Growing table of id lists, joined by row numbers."""

    def __init__(self) -> None:
        self.ids = np.empty(0, np.int32)
        self.sizes = np.empty(0, np.int64)
        self.begins = np.empty(0, np.int64)

    def extend(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids = np.concatenate([self.ids, ids])
        self.sizes = np.concatenate([self.sizes, sizes])

    def join(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given rows one after another, and the size of each row."""
        sizes = self.sizes[rows]
        shift = self.begins[rows] - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))], sizes


class Rows(dict):
    """Row number of each distinct key, with the keys met since the last look in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = row = len(self)
        self.new.append(key)
        return row

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum())), sizes


class WordTokenizer:
    """``encode`` gives the ids that the library gives without its own special tokens."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        steps = [step["type"] for step in config["normalizer"]["normalizers"]]
        cut, to_bytes = config["pre_tokenizer"]["pretokenizers"]
        if (steps != ["NFC", "Replace", "Lowercase"] or cut["pattern"] != {"Regex": UNIT_PATTERN}
                or to_bytes["type"] != "ByteLevel" or config["model"]["type"] != "BPE"):
            raise ValueError("this vocabulary does not cut texts at white space in the known way")
        self.library = Tokenizer.from_str(tokenizer)
        self.model = self.library.model
        self.added = re.compile("|".join(re.escape(token["content"]) for token in config["added_tokens"]) or r"(?!)")
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {code: spell.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x100)}
        self.start()

    def start(self) -> None:
        self.words, self.word_ids = Rows(), IdLists()
        self.units, self.unit_ids = Rows(), IdLists()

    def are_plain(self, words: list[str]) -> np.ndarray:
        plain = np.fromiter(map(bool, map(_PLAIN_WORD.fullmatch, words)), bool, len(words))
        if self.added.search(" ".join(words)):
            plain &= [self.added.search(word) is None for word in words]
        return plain

    def encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        units = _PLAIN_UNIT.findall(" ".join(words).lower())
        rows = np.fromiter(map(self.units.__getitem__, units), np.int64, len(units))
        new = self.units.take_new()
        self.unit_ids.extend(*flat([[] if unit == " " else [token.id for token in self.model.tokenize(
            unit if unit.isascii() else unit.translate(self.spelling))] for unit in new]))
        ids, sizes = self.unit_ids.join(rows)
        word = np.cumsum(rows == self.units[" "]) if len(words) > 1 else np.zeros(len(rows), np.int64)
        return ids, np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > TABLE_WORDS:
            self.start()
        words = [text.split() if _SEPARATOR.search(text) is None else [text] for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        self.encode_new_words()
        ids, sizes = self.word_ids.join(rows)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return np.split(ids, ends[:-1]) if texts else []

    def encode_new_words(self) -> None:
        new = self.words.take_new()
        if not new:
            return
        plain = self.are_plain(new)
        known = IdLists()
        order = np.argsort(~plain, kind="stable")
        if plain.any():
            known.extend(*self.encode_plain([new[i] for i in order[:plain.sum()]]))
        others = [new[i] for i in order[plain.sum():]]
        if others:
            known.extend(*flat([e.ids for e in self.library.encode_batch_fast(others, add_special_tokens=False)]))
        self.word_ids.extend(*known.join(np.argsort(order)))
