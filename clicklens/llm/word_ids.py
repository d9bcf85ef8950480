"""Token ids of whole texts through the ``tokenizers`` library, each distinct
word encoded once per worker.

A text is cut where no match of the tokenizer's split pattern spans the cut
(after every match in plain Latin texts, at spaces in others), so the ids of
the text are the ids of its pieces in a row. The pieces repeat heavily; a
bounded memo keeps the ids of those already seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from struct import pack

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Split pattern that the byte-level pre-tokenizer applies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece beyond this length is encoded but not kept.
MEMO_CHARS = 64
MEMO_PIECES = 800_000
#: The letters of the quick path, as a character class's content.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def plain_pattern(pattern: str) -> str:
    """``pattern`` with its Unicode classes spelled out as ASCII digits and
    ``LETTERS``, which matches the same in texts without others."""
    inside = re.sub(r"\[[^]]*\]", lambda m: m[0].replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9"), pattern)
    return inside.replace(r"\p{L}", f"[{LETTERS}]").replace(r"\p{N}", "[0-9]")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 bytes stand for themselves, the others
    take the code points from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Pieces:
    """Cuts a text into pieces and a piece into the strings the vocabulary's
    merges work on, as the given tokenizer file does.

    The quick path covers pieces of ASCII and Latin-1 letters, where Unicode
    versions and normal forms can't matter; ``words`` returns None for any
    other piece, which the library then encodes as a whole."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        config = json.loads(spec)
        pre = config["pre_tokenizer"]
        steps = pre.get("pretokenizers", [pre])
        split = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), None)
        self.drops_space = split is not None
        self.find = re.compile(plain_pattern(split or BYTE_LEVEL_PATTERN)).findall
        self.lower = bool(config["normalizer"])
        specials = {t["content"][0] for t in config["added_tokens"]}
        alphabet = "".join(c for c in map(chr, range(32, 127)) if c not in specials)
        self.plain = re.compile(f"[\t\n\r{re.escape(alphabet)}{LETTERS}]*").fullmatch
        space = "" if self.drops_space else " ?"
        self.is_word = re.compile(f"{space}[{LETTERS}]+").fullmatch
        self.table = byte_symbols()

    def cut(self, text: str) -> list[str]:
        """Single words where the quick path holds for the whole text, else
        the stretches between safe cuts."""
        if self.plain(text):
            return self.find(text.lower() if self.lower else text)
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        if "\0" in text or re.search(r"\s \s", text):
            return re.split(r"(?<=\S)(?= )|(?= \S)", text)
        return text.replace(" ", "\0 ").split("\0")

    def words(self, piece: str) -> list[str] | None:
        if self.is_word(piece):
            return [piece]
        return self.find(piece.lower() if self.lower else piece) if self.plain(piece) else None

    def symbols(self, word: str) -> str:
        if self.lower:
            word = word.lower()
        if word.isascii() and word.isalpha():
            return word
        return word.encode().decode("latin-1").translate(self.table)


class WordIds(dict):
    """Memo from piece to its ids as packed little-endian unsigned 32-bit
    integers; ``encode`` joins them for a whole text. The memo is emptied
    when it holds ``MEMO_PIECES`` pieces, which costs time but no result."""

    def __init__(self, spec: str):
        super().__init__()
        self.pieces = Pieces(spec)
        self.model = self.pieces.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        words = self.pieces.words(piece)
        if words is None:
            ids = self.pieces.tokenizer.encode(piece, add_special_tokens=False).ids
            packed = pack(f"<{len(ids)}I", *ids)
        elif len(words) == 1:
            ids = [t.id for t in self.model.tokenize(self.pieces.symbols(words[0]))]
            packed = pack(f"<{len(ids)}I", *ids)
        else:
            packed = b"".join([self[w] for w in words])
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces.cut(text))) if text else b""


_LOADED: dict[tuple[type, str], object] = {}


def load(kind: Callable, spec: str):
    """One ``kind(spec)`` per worker process, kept between tasks."""
    key = (kind, spec)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = kind(spec)
    return _LOADED[key]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Text of tokenizer file ``name`` in ``folder`` (default: the folder
    that the environment variable TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def shared_spec(spark: SparkSession, name: str, folder: str | None):
    """The tokenizer file as a broadcast value; its size is that of the
    vocabulary, one or two megabytes, whatever the corpus."""
    return spark.sparkContext.broadcast(read_tokenizer(name, folder))
