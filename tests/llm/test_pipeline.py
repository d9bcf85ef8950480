import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline

# All documents and labels here are made up for the tests. The last columns
# have names that the stages use themselves.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, toxic int, quality string, span_doc string, "
           "spans long, text_sha256 string, component_id int, keep_id long")


def table(spark, texts):
    rows = [(doc, text, "en", "s", len(text or ""), 1, "q", "d", 2, "x", 3, 4) for doc, text in texts]
    return spark.createDataFrame(rows, COLUMNS)


def words(draw, n):
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, tmp_path):
    draw = random.Random(3)
    texts = []
    for i in range(800):
        text = words(draw, 40) + (draw.sample(["nasty", "vile", "rotten", "foul"], 2) if i % 4 == 0 else [])
        draw.shuffle(text)
        texts.append((i, " ".join(text)))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = table(spark, texts)
    kept = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    right = sum((i in ids_kept) == (i % 4 > 0) for ids_kept in [ids(kept)] for i in range(600, 800))
    assert right >= 190


def test_exact_copies_go_and_other_texts_of_their_id_stay(spark):
    docs = table(spark, [(1, "a b c"), (2, "a bc"), (3, "other"), (3, "abc"), (4, "abc "), (5, None), (6, ""), (None, "abc"), (7, "same"), (7, "same")])
    kept = pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "abc"), (1, "a b c"), (3, "other"), (5, ""), (7, "same")]


def test_near_copies_and_repeated_passages_go(spark):
    draw = random.Random(4)
    base, passage = words(draw, 100), words(draw, 60)
    near = base[:50] + ["edited"] + base[51:]
    parts = [words(draw, 50) for _ in range(4)]
    docs = table(spark, [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(parts[0] + passage + parts[1])),
                         (4, " ".join(parts[2] + passage + parts[3])), (5, ""), (6, None), (None, "x")])
    kept = pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == Counter([1, 3, 4, 5, 6, None])
    cut = pipeline.cut_repeated_passages(spark, kept, "")
    assert cut.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    whole = {r.doc_id: (r.text, r.n_chars) for r in kept.where("text is not null").collect()}
    rest = " ".join(parts[2] + parts[3])
    assert got == whole | {4: (rest, len(rest)), 6: (None, None)}


def test_packed_sequences_hold_every_document_once(spark):
    draw = random.Random(5)
    docs = table(spark, [(i, " ".join(words(draw, draw.randrange(3000)))) for i in range(40)] + [(50, None)])
    pieces = pipeline.pack_sequences(spark, docs, "").collect()
    held = Counter()
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        held[p.doc_id] += p.length
    assert held == {p.doc_id: p.doc_tokens for p in pieces} and set(held) == {*range(40), 50}
    assert all(np.frombuffer(p.ids, "<u4")[-1] == 2 for p in pieces if p.start + p.length == p.doc_tokens)


@pytest.mark.parametrize("stage", [s for s in pipeline.STAGES if s[0] != "toxicity"], ids=lambda s: s[0])
def test_no_documents_give_none(spark, stage):
    assert stage[1](spark, table(spark, []), "").count() == 0
