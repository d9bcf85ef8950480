"""Token counts by byte-pair merging, without producing any ids.

A word starts as a linked list of symbols. A heap gives the adjacent pair
with the lowest merge rank, leftmost first; merging it relinks the list and
queues the two new neighbours. The count is the number of initial symbols
minus the number of merges. Each distinct word is merged once per worker.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.word_ids import MEMO_CHARS, MEMO_PIECES, Pieces, load, shared_spec


class MergeCounts(dict):
    """Memo from piece to its number of tokens."""

    def __init__(self, spec: str):
        super().__init__()
        self.pieces = Pieces(spec)
        model = json.loads(spec)["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.suffix = model.get("end_of_word_suffix") or ""

    def merged(self, word: str) -> int:
        """Number of tokens of one word, given as byte symbols."""
        part = list(word)
        part[-1] += self.suffix
        ranks, count = self.ranks.get, len(part)
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        heap = [(r, i) for i, pair in enumerate(zip(part, part[1:])) if (r := ranks(pair)) is not None]
        heapify(heap)
        size = count
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            # An entry is stale once either symbol was merged away or has grown.
            if part[i] is None or j >= size or ranks((part[i], part[j])) != rank:
                continue
            part[i] += part[j]
            part[j] = None
            after[i] = k = after[j]
            count -= 1
            if k < size:
                before[k] = i
                if (r := ranks((part[i], part[k]))) is not None:
                    heappush(heap, (r, i))
            h = before[i]
            if h >= 0 and (r := ranks((part[h], part[i]))) is not None:
                heappush(heap, (r, h))
        return count

    def __missing__(self, piece: str) -> int:
        words = self.pieces.words(piece)
        if words is None:
            count = self.other(piece)
        elif len(words) == 1:
            count = self.merged(self.pieces.symbols(words[0]))
        else:
            count = sum([self[w] for w in words])
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = count
        return count

    def other(self, piece: str) -> int:
        """Tokens of a piece outside plain Latin text, normalised and split by
        the library. A piece that holds a special token's string is counted
        by the library itself, which makes one token of that string."""
        tokenizer = self.pieces.tokenizer
        if any(t.content in piece for t in tokenizer.get_added_tokens_decoder().values()):
            return len(tokenizer.encode(piece, add_special_tokens=False))
        if tokenizer.normalizer:
            piece = tokenizer.normalizer.normalize_str(piece)
        return sum(self.merged(w) for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(piece))

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.pieces.cut(text))) if text else 0


def token_counts(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``n_tokens`` equals the number of ids the tokenizer file gives for the
    whole text without begin or end tokens; ``over_limit`` tells whether it
    exceeds ``limit``. A null or empty text has no bytes and no tokens,
    repeated rows are counted each, and other columns are ignored. The
    tokenizer must be a byte-level BPE file of the ``tokenizers`` library.
    """
    spec = shared_spec(docs.sparkSession, tokenizer, folder)

    def count(batches):
        counter = load(MergeCounts, spec.value)
        for batch in batches:
            ids, texts = batch.columns
            found = pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
            size = pa.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, size, found], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
