"""Packing documents into training sequences of several context sizes.

Each document is cut into full windows of the largest size; what remains is
routed to the smallest context size that holds it. A sequence of a tier
starts with one such piece, and its gap is filled from shorter pieces, whole
where one fits and cut where none does. Sequences are then dealt into step
groups of about equal numbers of tokens.

The work is local to a task: a pool of documents is packed at a time, and
pieces that fill no sequence wait for the next pool.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from heapq import heappush, heappop

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.word_ids import WordIds, load, shared_spec

CONTEXTS = (512, 1024, 2048, 4096)
#: Tokens packed together, and tokens per step group.
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 16
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context int, step_group long")

#: A piece is (length, document number in the pool, start).
Piece = tuple[int, int, int]


def fill(gap: int, shorter: list[Piece]) -> Iterator[Piece]:
    """Take pieces from the sorted list ``shorter`` until ``gap`` is full or
    the list is empty: the longest that fits, else the start of the longest."""
    while gap and shorter:
        at = bisect_right(shorter, gap, key=lambda piece: piece[0])
        length, doc, start = shorter.pop(at - 1)
        if length > gap:
            insort(shorter, (length - gap, doc, start + gap))
            length = gap
        gap -= length
        yield length, doc, start


def pack(pieces: list[Piece], contexts: tuple[int, ...], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences that are exactly full, and the pieces left over. With
    ``last``, what is left over is cut into sequences of smaller powers of
    two, so no sequence needs padding."""
    waiting, sequences = sorted(pieces), []
    longest = contexts[-1]
    while waiting and waiting[-1][0] >= longest:
        length, doc, start = waiting.pop()
        sequences.append([(longest, doc, start)])
        if length > longest:
            insort(waiting, (length - longest, doc, start + longest))
    total = sum(piece[0] for piece in waiting)
    for size in [*reversed(contexts), *(1 << b for b in reversed(range(contexts[0].bit_length() - 1)))]:
        if size < contexts[0] and not last:
            break
        # A tier starts sequences with pieces over half its size; the lowest one with any.
        while total >= size and (waiting[-1][0] > size // 2 or size <= contexts[0]):
            sequences.append(list(fill(size, waiting)) if waiting[-1][0] > size else
                             [head := waiting.pop(), *fill(size - head[0], waiting)])
            total -= size
    return sequences, waiting


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group for each sequence: the longest first, each to the group with
    the fewest tokens so far."""
    heap = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    groups = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, groups[i] = heappop(heap)
        heappush(heap, (tokens + sizes[i], groups[i]))
    return groups


def packed_pieces(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None, end_id: int = 2,
                  contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """Pack the whole text of every row of ``docs``; one row per piece.

    ``ids`` (packed little-endian unsigned 32-bit integers) are those from
    ``start`` of a document of ``doc_tokens`` ids, the end id included; they
    lie at ``offset`` of sequence ``sequence_id``, whose length ``context``
    is a power of two and full. Sequences of one ``step_group`` are meant for
    one training step. ``contexts`` are ascending powers of two.

    A null or empty text is a document of one id. Repeated rows are packed
    each, a null ``doc_id`` stays null, and other columns are ignored.
    """
    spec = shared_spec(docs.sparkSession, tokenizer, folder)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        words = load(WordIds, spec.value)
        next_id = next_group = TaskContext.get().partitionId() << 32
        held: list[tuple[int | None, bytes]] = []
        pieces: list[Piece] = []
        pooled = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal held, pieces, pooled, next_id, next_group
            sequences, pieces = pack(pieces, contexts, last)
            sizes = [sum(p[0] for p in s) for s in sequences]
            groups = step_groups(sizes, STEP_TOKENS)
            rows = []
            for sequence, size, group in zip(sequences, sizes, groups):
                offset = 0
                for length, doc, start in sequence:
                    doc_id, ids = held[doc]
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, next_id,
                                 offset, size, next_group + group))
                    offset += length
                next_id += 1
            next_group += max(groups, default=-1) + 1
            kept = sorted({doc for _, doc, _ in pieces})
            at = {doc: i for i, doc in enumerate(kept)}
            held, pieces, pooled = [held[d] for d in kept], [(n, at[d], s) for n, d, s in pieces], 0
            names = [c.split()[0] for c in PIECES.split(", ")]
            kinds = [pa.binary() if n == "ids" else pa.int32() if n == "context" else pa.int64() for n in names]
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = words.encode(text.as_py()) + end
                pieces.append((len(ids) // 4, len(held), 0))
                held.append((doc_id.as_py(), ids))
                pooled += len(ids) // 4
                if pooled >= POOL_TOKENS:
                    yield packed(last=False)
        yield packed(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
