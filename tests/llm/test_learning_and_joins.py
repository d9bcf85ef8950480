import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import jaccard_join, quality, repeated_passages, toxicity, vector_search

# All texts and vectors here are made up for the tests.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw, n):
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def copies(spark):
    """Texts with exact and near copies, shared passages, short and odd rows."""
    draw = random.Random(4)
    passage = words(draw, 60)
    texts = [words(draw, draw.randint(20, 150)) for _ in range(40)]
    base = words(draw, 120)
    for _ in range(60):
        near = list(base)
        for _ in range(draw.randint(0, 6)):
            near[draw.randrange(120)] = "edited"
        texts.append(near)
    texts += [words(draw, 30) + passage + words(draw, 40) for _ in range(30)]
    texts += [texts[0], texts[0], ["a"], ["A"], ["a", "b"], ["The"] * 300, ["The"] * 200]
    rows = [(i, " ".join(t), None, None, None) for i, t in enumerate(texts)] + [(900, "", "en", "s", 0), (901, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


def test_near_duplicates_equal_a_comparison_of_all_pairs(copies):
    def shingle_set(text):
        w = (text or "").lower().split()
        return frozenset([tuple(w)] if 0 < len(w) < 5 else [tuple(w[i:i + 5]) for i in range(len(w) - 4)])
    sets = {r.doc_id: shingle_set(r.text) for r in copies.collect()}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(copies).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}


def test_similar_sets_share_a_combination():
    draw = np.random.default_rng(6)
    for n in [*range(1, 40), 63, 64, 100, 127, 128, 500, 3000]:
        for _ in range(20):
            common = draw.integers(0, 2**64, n, np.uint64)
            others = draw.integers(0, 2**64, n // 3, np.uint64)
            cut = draw.integers(0, len(others) + 1)
            left, right = (np.unique(np.concatenate([common, part])) for part in (others[:cut], others[cut:]))
            assert np.isin(jaccard_join.combinations(left), jaccard_join.combinations(right)).any(), n


def test_documents_that_only_share_paragraphs_form_no_cluster(spark):
    draw = random.Random(8)
    paragraphs = [words(draw, 60) for _ in range(60)]
    texts = [sum(draw.sample(paragraphs, 6), []) for _ in range(600)]
    sets = [jaccard_join.shingles(" ".join(t)) for t in texts]
    rows = [(i, len(s), bytearray(s.tobytes())) for i, s in enumerate(sets)]
    pairs, links = jaccard_join._combined(spark.createDataFrame(rows, "doc_id long, n long, keys binary"))
    found = {(r.a, r.b) for r in pairs.collect()}
    hubs = Counter(r.b for r in links.collect())
    assert len(found) < 600 * 599 / 2 / 10 and sum(hubs.values()) < 600
    held = [set(s.tolist()) for s in sets]
    similar = {(a, b) for a in range(600) for b in range(a + 1, 600)
               if 100 * len(held[a] & held[b]) >= 75 * len(held[a] | held[b])}
    assert similar <= found | {(b, a) for a, b in ((r.a, r.b) for r in links.collect())}


def test_repeated_passages_are_cut_from_all_but_the_first(copies):
    before = {r.doc_id: r.text for r in copies.collect()}
    after = {r.doc_id: r.text for r in repeated_passages.without_repeats(copies).collect()}
    assert after.keys() == before.keys() and after[901] is None
    passage = " ".join(before[100].split()[30:90])
    assert [d for d, t in after.items() if passage in (t or "")] == [100]
    assert all(after[d] == before[d] for d in range(40))
    counts = defaultdict(set)
    for doc, text in before.items():
        w = (text or "").split()
        for i in range(len(w) - 49):
            counts[tuple(w[i:i + 50])].add(doc)
    for r in repeated_passages.repeated_passages(copies).collect():
        w = before[r.doc_id].split()[r.start_word:r.end_word]
        assert len(w) >= 50 and min(counts[tuple(w[:50])]) < r.doc_id


def repeats(texts):
    """Words of each text that lie in 50 words which an earlier one has too."""
    first, found = {}, set()
    for doc, w in enumerate(texts):
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i:i + 50]), doc) < doc:
                found.update((doc, j) for j in range(i, i + 50))
    return found


def listed(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return {(r.doc_id, j) for r in repeated_passages.repeated_passages(docs).collect() for j in range(r.start_word, r.end_word)}


def test_copies_after_a_very_common_notice_meet(spark):
    draw = random.Random(5)
    notice = words(draw, 40)
    # Texts of a notice and 12 words: all passages of 50 words hold some of both.
    endings = [words(draw, 12) for _ in range(2201)]
    texts = [notice + e for e in endings] + [notice + e for e in endings]
    want = repeats(texts)
    assert len(want) == 2201 * 52 and listed(spark, texts) == want


@pytest.mark.parametrize("task_rows", [1, 20, 32768])
def test_a_very_common_passage_and_what_follows_it(spark, monkeypatch, task_rows):
    monkeypatch.setattr(repeated_passages, "TASK_ROWS", task_rows)
    draw = random.Random(7)
    notice, others = words(draw, 70), [words(draw, 45) for _ in range(4)]
    texts = [words(draw, 30) + notice[draw.randrange(15):] + draw.choice(others) + words(draw, 30) for _ in range(120)]
    texts += [notice + words(draw, 5) + notice + others[0]]
    assert listed(spark, texts) == repeats(texts)


def test_overlapping_parts_of_one_text_are_listed_whole(spark):
    draw = random.Random(6)
    text, texts = words(draw, 300), []
    for _ in range(150):
        at = draw.randrange(240)
        texts.append(words(draw, 20) + text[at:at + draw.randint(45, 120)] + words(draw, 20))
    assert listed(spark, texts) == repeats(texts)


def test_lines_repeated_on_and_on_are_listed_whole(spark):
    draw = random.Random(9)
    texts = []
    for length in (1, 2, 7, 20, 34, 35, 36):
        line = words(draw, length)
        texts += [words(draw, 20) + line * (n // length) + line[:length // 2] + words(draw, 30) for n in (90, 1500, 700)]
    assert listed(spark, texts) == repeats(texts)


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(300, 6))] + [[0.5] * 6] * 50
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000, None), (1001, [float("nan")] * 6), (1020, [None] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.top_k_neighbours(df, F.col("vec_id") % 20 == 0, k=5, leaves=16).collect()))
    whole = np.floor(64 * np.array(vectors))
    want = []
    for q in range(0, 350, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    assert vector_search.top_k_neighbours(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def shuffled_bytes(plan) -> int:
    """Bytes that the exchanges of an executed plan have written."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec" or kind.endswith("QueryStageExec"):
        return shuffled_bytes(plan.executedPlan() if kind == "AdaptiveSparkPlanExec" else plan.plan())
    own = plan.metrics().apply("shuffleBytesWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_vector_search_shuffles_a_small_multiple_of_the_data(spark):
    # Made-up vectors without near neighbours, and many copies of one.
    draw = np.random.default_rng(4)
    vectors = np.concatenate([draw.normal(size=(7000, 32)) / 6, np.full((1000, 32), 0.2)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = vector_search.top_k_neighbours(df, F.col("vec_id") % 20 == 0)
    got = found.collect()
    assert 0 < shuffled_bytes(found._jdf.queryExecution().executedPlan()) < 4 * vectors.size * 4
    whole = np.floor(64 * np.float32(vectors).astype(float))
    ids = np.arange(len(whole))
    want = []
    for q in ids[::20]:
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores))[:21] if i != q][:20]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_vectors_of_huge_whole_numbers_and_of_no_components(spark):
    rows = [(0, [1e7, 3.0]), (1, [1e7, 1.0]), (2, [1e7, 2.0]), (3, [-1e7])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_k_neighbours(df, F.col("vec_id") == 0, k=2).collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 4096 * (10 ** 14 + 6)), (0, 2, 1, 4096 * (10 ** 14 + 3))]
    empty = df.selectExpr("vec_id", "array_remove(slice(embedding, 1, 0), 0) as embedding")
    got = vector_search.top_k_neighbours(empty, F.col("vec_id") == 0, k=2).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0), (0, 2, 2, 0)]


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(7)
    rows = []
    for i in range(900):
        bad = i % 4 == 0
        text = words(draw, 40) + (draw.sample(["nasty", "vile", "rotten", "foul"], 2) if bad else [])
        draw.shuffle(text)
        rows.append((i, " ".join(text), "en", "s", 1, int(bad)))
    docs = spark.createDataFrame(rows, COLUMNS + ", toxic int")
    model = toxicity.train(docs.where("doc_id < 600"))
    scored = toxicity.score(docs.where("doc_id >= 600"), model).collect()
    right = Counter(r.toxic == (r.doc_id % 4 == 0) for r in scored)
    assert right[True] >= 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "xx", None, None)], COLUMNS)
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.without_toxic(odd, model).columns == odd.columns


def test_quality_on_held_out_texts(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(words(draw, 40) if i % 3 else ["junk###"] * 40), "en", f"s{i % 3 == 0}", 100) for i in range(600)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, labels)).where("doc_id >= 200").collect()
    assert sum(r.keep == (r.doc_id % 3 > 0) for r in scored) >= 0.95 * len(scored)
