"""Byte-level BPE encoding and decoding with the tiktoken library and a local
rank file.

Ids travel as one binary per document, packed little-endian unsigned 32-bit
integers, so both directions stay compact and Spark can hash them directly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in parts of about this many characters.
PART_CHARS = 50_000
#: No match of the pattern spans the start of a space between two
#: non-space characters.
SAFE_CUT = regex.compile(r"(?<=\S)(?= \S)")

_ENCODINGS: dict[bytes, tiktoken.Encoding] = {}


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    if ranks not in _ENCODINGS:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[ranks] = tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    return _ENCODINGS[ranks]


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in order, cut at the first safe place after every ``size``
    characters; a stretch without one stays whole."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def rank_file(spark: SparkSession, name: str, folder: str | None):
    """The rank file as a broadcast value (under a megabyte)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs``: the ids of the whole text.

    Strings of special tokens are ordinary text. A null or empty text gives
    an empty binary; repeated rows are encoded each; other columns are
    ignored.
    """
    shared = rank_file(docs.sparkSession, ranks, folder)

    def run(batches):
        enc = encoding(shared.value)
        for batch in batches:
            packed = [b"".join(np.array(enc.encode_ordinary(p), "<u4").tobytes() for p in parts(t.as_py() or ""))
                      for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """Add ``data``, the raw bytes that ``ids`` stand for, to rows of
    ``doc_id, ids``. Bytes are returned undecoded, so ids that end within a
    character lose nothing. Null ids give empty bytes."""
    shared = rank_file(encoded.sparkSession, ranks, folder)

    def run(batches):
        enc = encoding(shared.value)
        for batch in batches:
            data = [enc.decode_bytes(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, data binary")
