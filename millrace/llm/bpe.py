"""Byte-pair encoders built from a tokenizer's JSON file.

The merge loop is tiktoken's, several times faster than the tokenizers library
on the same vocabulary; both give the same ids. A file whose settings these
encoders do not cover is served by the tokenizers library itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
#: White space as tokenizer patterns see it; Python's own also has U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
_CUT = re.compile(rf"(?<=[^{SPACE}]) ")
#: Stand for the end of a word and of a unit inside ``WordEndEncoder``.
WORD_END, UNIT_END = "\x03", "\x02"


def _letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return ({chr(byte): byte for byte in shown}
            | {chr(256 + place): byte for place, byte in enumerate(hidden)})


def _vocabulary(model: dict, end: bytes = b"") -> dict[bytes, int]:
    """Token bytes to id; ids follow merge order, so they serve as merge ranks."""
    letters, suffix = _letters(), model.get("end_of_word_suffix") or ""
    ranks = {}
    for token, number in model["vocab"].items():
        ends = bool(suffix) and token.endswith(suffix)
        body = token[:-len(suffix)] if ends else token
        if all(letter in letters for letter in body):
            ranks[bytes(letters[letter] for letter in body) + (end if ends else b"")] = number
    return ranks


def cut_text(text: str, limit: int) -> list[str]:
    """Pieces of about ``limit`` characters, cut before a space that follows a
    non-space, where no token of a byte-level vocabulary can lie across."""
    pieces, start = [], 0
    while len(text) - start > limit:
        found = _CUT.search(text, start + limit)
        if not found:
            break
        pieces.append(text[start:found.start()])
        start = found.start()
    return [*pieces, text[start:]]


class ByteLevelEncoder:
    """Ids of a byte-level vocabulary, equal to the tokenizers library's."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.slow = Tokenizer.from_file(path)
        self.slow.no_truncation()
        self.slow.no_padding()
        model, before = settings["model"], settings["pre_tokenizer"] or {}
        self.specials = {x["content"]: x["id"] for x in settings["added_tokens"]}
        plain = not any(x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"]
                        for x in settings["added_tokens"])
        self.covered = (plain and settings["normalizer"] is None and model["type"] == "BPE"
                        and before.get("type") == "ByteLevel" and before.get("use_regex")
                        and not before.get("add_prefix_space") and not model.get("dropout")
                        and not model.get("ignore_merges"))
        if self.covered:
            ranks = {token: number for token, number in _vocabulary(model).items()
                     if number not in self.specials.values()}
            self.fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN,
                                          mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if not self.covered or any(special in text for special in self.specials):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, from one call for all of them."""
        if not self.covered or any(special in text for special in self.specials for text in texts):
            return [found.ids for found in self.slow.encode_batch_fast(texts, add_special_tokens=False)]
        return self.fast.encode_ordinary_batch(texts, num_threads=1)

    def encode_plain(self, text: str) -> list[int]:
        """The text's ids if strings of special tokens in it are ordinary text."""
        if self.covered:
            return self.fast.encode_ordinary(text)
        self.slow.encode_special_tokens = True
        try:
            return self.slow.encode(text, add_special_tokens=False).ids
        finally:
            self.slow.encode_special_tokens = False


@lru_cache(maxsize=4)
def token_spellings(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens of a byte-level vocabulary by id, end to end, and how many
    each has. Decoding needs no more than this, so no encoder is built for it."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    letters = _letters()
    specials = {x["content"]: x["id"] for x in settings["added_tokens"]}
    numbers = settings["model"]["vocab"] | specials
    tokens = [b""] * (max(numbers.values()) + 1)
    for token, number in numbers.items():
        tokens[number] = (token.encode() if token in specials
                          else bytes(letters[letter] for letter in token))
    return (np.frombuffer(b"".join(tokens), np.uint8),
            np.fromiter(map(len, tokens), np.int64, len(tokens)))


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder per worker process and file."""
    return ByteLevelEncoder(path)


class WordEndEncoder:
    """Ids of a vocabulary whose tokens mark the end of a word, for many short texts.

    White space only separates words there, so a text's ids are those of its
    space-separated units in order. An end letter is put after every word: the
    vocabulary's "letter plus end mark" tokens have the lowest ids, so the merge
    loop joins that letter first, as the marks demand.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.slow = Tokenizer.from_file(path)
        self.slow.no_truncation()
        self.slow.no_padding()
        if not settings["model"].get("end_of_word_suffix"):
            raise ValueError(f"{path} has no end-of-word suffix")
        self.specials = [x["content"] for x in settings["added_tokens"]]
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(f"{UNIT_END}|{split.replace('[^', f'[^{UNIT_END}')}")
        ranks = _vocabulary(settings["model"], WORD_END.encode())
        self.mark = ranks[(UNIT_END + WORD_END).encode()]
        self.fast = tiktoken.Encoding("word-end", pat_str=f"[^{WORD_END}]*{WORD_END}",
                                      mergeable_ranks=ranks, special_tokens={})

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All units' ids end to end, and how many each has."""
        odd = {place: self.slow.encode(unit, add_special_tokens=False).ids
               for place, unit in enumerate(units)
               if WORD_END in unit or UNIT_END in unit
               or "<" in unit and any(special in unit for special in self.specials)}
        if odd:
            units = ["" if place in odd else unit for place, unit in enumerate(units)]
        # A final sigma is lower-cased like any other, which str.lower() does not do.
        text = unicodedata.normalize("NFC", UNIT_END.join([*units, ""]))
        words = self.words.findall(text.replace("\u03a3", "\u03c3").lower())
        ids = np.array(self.fast.encode_ordinary(WORD_END.join([*words, ""])), np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        counts = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        if odd:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for place, found in odd.items():
                parts[place] = np.array(found, np.uint32)
            ids, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64)
        return ids, counts


@lru_cache(maxsize=4)
def word_end_encoder(path: str) -> WordEndEncoder:
    """One encoder per worker process and file."""
    return WordEndEncoder(path)
