import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from clicklens.llm import byte_bpe, packing, token_counts, token_files
from clicklens.llm.token_counts import MergeCounts
from clicklens.llm.word_ids import WordIds, read_tokenizer

# Made-up texts with odd spacing, scripts, special strings and lengths.
TEXTS = ["", None, " ", "a  b", "a   b", "x \n \n y", "  lead", "trail  ", "it's I'LL don't", "É éx ÀÉ", "中文字 测试",
         "<|endoftext|> a<|startoftext|>b", "tab\t\t x\x1cy", "ΑΣ ΣΑΣ İI", "😀😀 x", "x" * 3000, "12345 1 2", "\r\n\r\n  a",
         "the same words the same words " * 900, " a   b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", b"x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens binary").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def library_ids(name, text):
    return Tokenizer.from_str(read_tokenizer(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_once_give_the_ids_of_whole_texts(name):
    spec = read_tokenizer(name)
    words, counts, library = WordIds(spec), MergeCounts(spec), Tokenizer.from_str(spec)
    draw = random.Random(5)
    signs = "aB é'\n\t  .,1ß<|s中́"
    made = ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + made:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == want, text
        assert counts.count(text) == len(want), text


def test_token_counts(docs, empty):
    got = {r.doc_id: r for r in token_counts.token_counts(docs).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library_ids("word_bpe_49k.json", text))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 2048)
    assert token_counts.token_counts(docs).count() == docs.count()
    assert token_counts.token_counts(empty).count() == 0


def test_byte_bpe_round_trip(spark, docs, empty):
    ranks = byte_bpe.rank_file(spark, "byte_bpe_50k.tiktoken", None).value
    enc: tiktoken.Encoding = byte_bpe.encoding(ranks)
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs)).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == enc.encode_ordinary(text or "")
        assert bytes(got[i].data) == (text or "").encode()
    assert byte_bpe.decode(byte_bpe.encode(empty)).count() == 0


def test_long_texts_are_cut_where_no_match_spans():
    text = "one two  three\n four   five six " * 50
    enc = byte_bpe.encoding(open_ranks())
    for size in (1, 7, 40):
        cut = list(byte_bpe.parts(text, size))
        assert len(cut) > 10 and "".join(cut) == text
        assert [i for p in cut for i in enc.encode_ordinary(p)] == enc.encode_ordinary(text)
    assert list(byte_bpe.parts("x" * 100, 10)) == ["x" * 100]


def open_ranks():
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_code_lengths_are_optimal_within_the_limit():
    # A brute-force search over all length lists that satisfy Kraft's sum.
    from itertools import product
    draw = random.Random(2)
    for _ in range(30):
        counts = np.array([draw.choice([1, 2, 3, 10, 100, 1000]) for _ in range(draw.randint(2, 5))])
        bits = token_files.code_lengths(counts, 3)
        best = min(int(np.dot(counts, b)) for b in product((1, 2, 3), repeat=len(counts))
                   if sum(2.0 ** -x for x in b) <= 1)
        assert bits.max() <= 3 and int(np.dot(counts, bits)) == best


def test_token_folder_round_trip(spark, docs, empty, scratch_dir):
    token_files.write_token_folder(docs, f"{scratch_dir}/a", parts=4)
    rows = token_files.read_token_folder(spark, f"{scratch_dir}/a").orderBy("start").collect()
    at = 0
    for row in rows:
        ids = library_ids("byte_bpe_50k.json", TEXTS[row.doc_id]) + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and (row.start, row.n_tokens) == (at, len(ids))
        at += len(ids)
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 3])
    token_files.write_token_folder(empty, f"{scratch_dir}/b")
    assert token_files.read_token_folder(spark, f"{scratch_dir}/b").count() == 0


def test_packing_places_every_id_once(docs, empty):
    rows = packing.packed_pieces(docs.dropDuplicates(["doc_id"]), contexts=(16, 64, 256)).collect()
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(r.ids) == 4 * r.length and len(texts.setdefault(r.doc_id, b"")) == 4 * r.start
        texts[r.doc_id] += bytes(r.ids)
        assert r.doc_tokens == len(library_ids("word_bpe_49k.json", TEXTS[r.doc_id])) + 1
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(texts[i], "<u4").tolist() == library_ids("word_bpe_49k.json", text) + [2]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n & (n - 1) == 0 and n <= 256 for n in sequences.values())
    assert packing.packed_pieces(docs).count() >= docs.count()
    assert packing.packed_pieces(empty).count() == 0


def test_short_pieces_leave_less_than_one_short_sequence():
    sequences, left = packing.pack([(40, i, 0) for i in range(1000)], packing.CONTEXTS, last=False)
    assert sum(p[0] for p in left) < packing.CONTEXTS[0]
    assert {sum(p[0] for p in s) for s in sequences} <= set(packing.CONTEXTS)


def test_step_groups_are_balanced():
    draw = random.Random(1)
    sizes = [draw.choice([512, 1024, 4096]) for _ in range(500)]
    groups = packing.step_groups(sizes, 1 << 16)
    totals = np.bincount(groups, weights=sizes)
    assert totals.max() - totals.min() <= 4096
