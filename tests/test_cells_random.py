"""Cell-table changes on seeded random tables against plain-Python versions."""

import random
import re

from clicklens.operators import cells as ops
from clicklens.operators.cells import ValueCondition

SCHEMA = "row_key string, family string, qualifier string, ts long, value string"


def random_cells(rnd, n, keys="abcde", quals=("mode", "area", "price")):
    rows = []
    for _ in range(n):
        k, q, ts = rnd.choice(keys), rnd.choice(quals), rnd.randint(1, 6)
        rows.append((k, "info", q, ts, f"{k}{q}{ts}"))
    rows += rnd.sample(rows, len(rows) // 5)  # exact copies
    return rows


def test_upsert_latest_purge_and_value_filter(spark):
    rnd = random.Random(3)
    stored = random_cells(rnd, 60)
    puts = [(k, f, q, ts, v + "-new") for k, f, q, ts, v in random_cells(rnd, 25, keys="abcxy")]
    s, p = spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(puts, SCHEMA)

    merged = {}
    for k, f, q, ts, v in stored:
        merged[(k, f, q, ts)] = v
    for k, f, q, ts, v in puts:
        merged[(k, f, q, ts)] = v
    by_col = {}
    for (k, f, q, ts), v in merged.items():
        by_col.setdefault((k, f, q), []).append((ts, v))
    want = sorted((k, f, q, ts, v) for (k, f, q), vs in by_col.items()
                  for ts, v in sorted(vs, reverse=True)[:3])
    assert sorted(tuple(r) for r in ops.cells_upsert(s, p, 3).collect()) == want

    distinct = {(k, f, q, ts): v for k, f, q, ts, v in stored}
    cols = {}
    for (k, f, q, ts), v in distinct.items():
        cols.setdefault((k, f, q), []).append((ts, v))
    want_latest = sorted((k, f, q, ts, v) for (k, f, q), vs in cols.items() for ts, v in sorted(vs, reverse=True)[:2])
    assert sorted(tuple(r) for r in ops.cells_latest(s, versions=2).collect()) == want_latest

    purged = {k for (k, f, q, ts) in distinct if 2 <= ts < 4}
    want_purge = sorted((k, f, q, ts, v) for (k, f, q, ts), v in distinct.items() if k not in purged)
    assert sorted(tuple(r) for r in ops.cells_purge(s, 2, 4).collect()) == want_purge

    def newest(k, q):
        vs = cols.get((k, "info", q))
        return max(vs)[1] if vs else None

    conds = [ValueCondition("info", "mode", "regex", "[34]$"), ValueCondition("info", "area", "regex", "[56]$")]
    for mode in ("AND", "OR"):
        keep = set()
        for k in {k for (k, f, q, ts) in distinct}:
            tests = [True if newest(k, q) is None else re.search(pat, newest(k, q)) is not None
                     for q, pat in (("mode", "[34]$"), ("area", "[56]$"))]
            if (all(tests) if mode == "AND" else any(tests)):
                keep.add(k)
        want_rows = sorted((k, f, q, ts, v) for (k, f, q, ts), v in distinct.items() if k in keep)
        assert sorted(tuple(r) for r in ops.rows_matching(s, conds, mode).collect()) == want_rows
