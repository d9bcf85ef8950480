import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import collision_search, hard_negatives

# All vectors and labels here are made up for the tests.
NAMES = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
SCHEMA = "vec_id long, embedding array<float>, label int, side string, block string, row string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", None) for r in rows], SCHEMA)


def vectors(n, dims=12, seed=1):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(5, dims))
    return [(i, [float(x) for x in np.float32((centres[i % 5] + draw.normal(size=dims)) / 6)], int(draw.integers(4)))
            for i in range(n)]


ODD = [(None, [0.1] * 12, 1), (5000, None, 1), (5001, [None] * 12, 1), (5002, [float("nan")] * 12, 1),
       (5003, [float("inf")] * 12, 1), (5010, [0.25] * 12, None)]


def expected_negatives(rows, every=10, count=5, scale=256):
    rows = sorted({r[0]: (r[0], [int(np.floor(scale * float(x))) for x in r[1]], r[2]) for r in rows}.values())
    score = lambda a, b: sum(x * y for x, y in zip(a[1], b[1]))
    out = set()
    for a in rows:
        if a[0] % every:
            continue
        ranked = sorted((-score(a, b), b[0], b[2]) for b in rows if b[0] != a[0])
        for p, pid, _ in [r for r in ranked if r[2] == a[2]][:count]:
            near = [r for r in ranked if r[2] != a[2] and 80 * -p <= 100 * -r[0] <= 100 * -p][:count]
            out |= {(a[0], pid, i + 1, nid, -p, -n) for i, (n, nid, _) in enumerate(near)}
    return out


def test_packed_products_are_exact_for_small_and_huge_numbers():
    draw = np.random.default_rng(0)
    for size in (3, 300, 10 ** 6, 10 ** 9):
        a, c = draw.integers(-size, size, (5, 7)), draw.integers(-size, size, (11, 7))
        want = np.clip(a.astype(object) @ c.T.astype(object), -2 ** 63, 2 ** 63 - 1).astype(np.int64)
        assert (hard_negatives.packed_products(a.astype(float), c.astype(float)) == want).all()
    assert hard_negatives.packed_products(np.zeros((2, 3)), np.zeros((4, 3))).tolist() == [[0] * 4] * 2


def test_hard_negatives_equal_a_comparison_of_all_pairs(spark):
    same = [0.2] * 12
    rows = vectors(300) + [(600 + i, same, i % 3) for i in range(80)]
    got = hard_negatives.hard_negatives(table(spark, rows + ODD + rows[:20]), F.col("vec_id") % 10 == 0)
    assert got.columns == NAMES
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == expected_negatives(rows)


def test_few_vectors_give_few_or_no_negatives(spark):
    anchors = F.col("vec_id") % 10 == 0
    for rows in ([], ODD, [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 2)]):
        assert hard_negatives.hard_negatives(table(spark, rows), anchors).count() == 0
    short = [(0, [1.0, 0.5], 1), (1, [1.0], 1), (2, [0.9, 0.0], 2), (3, [-1.0], 2)]
    got = hard_negatives.hard_negatives(table(spark, short), anchors).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256, 256 * 230)]


def neighbours(rows, k, every=20):
    rows = [r for r in rows if any(r[1])]
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = (points * points[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


@pytest.mark.parametrize("stretch", [False, True])
def test_collision_search_finds_most_neighbours_with_exact_scores(spark, stretch):
    rows = vectors(3000, dims=24, seed=3)
    if stretch:
        rows = [(i, [float(np.float32(x * (1 + i % 7))) for x in v], l) for i, v, l in rows]
    want = neighbours(rows, 20)
    zero = [(7000, [0.0] * 24, 1)]
    got = {}
    for r in collision_search.near_neighbours(table(spark, rows + ODD[:5] + zero + rows[:10]), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert got.keys() == want.keys()
    scores = {(q, v): s for q, found in neighbours(rows, 3000).items() for v, s in found}
    for query, found in got.items():
        ranked = [found[i] for i in range(1, 21)]
        assert ranked == sorted(ranked, key=lambda x: (-x[1], x[0]))
        assert all(abs(scores[query, v] - s) < 1e-12 for v, s in ranked)
    hits = sum(len({v for v, _ in want[q]} & {v for v, _ in got[q].values()}) for q in want)
    assert hits >= 0.9 * 20 * len(want)


def test_equal_vectors_tie_to_the_smaller_id(spark):
    rows = [(i, [0.5, 0.5, 0.1], 0) for i in range(200)] + [(1000 + i, [-0.5, 0.2 + i / 100, 0.0], 0) for i in range(30)]
    got = collision_search.near_neighbours(table(spark, rows), F.col("vec_id") == 40, k=5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(40, i + 1, i) for i in range(5)]


def test_collision_search_of_few_vectors_returns_all(spark):
    query = F.col("vec_id") % 20 == 0
    for rows in ([], ODD[:5], [(0, [0.0, 0.0], 1)], [(0, [1.0, 0.0], 1)]):
        assert collision_search.near_neighbours(table(spark, rows), query).count() == 0
    few = [(0, [1.0, 0.0], 1), (1, [-1.0, 0.0], 1), (2, [0.0, 5.0], 1), (3, [0.5], 1)]
    got = collision_search.near_neighbours(table(spark, few), query).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(3, 0.5), (2, 0.0), (1, -1.0)]
