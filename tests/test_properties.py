"""Seeded random cases checked in one Spark job each against plain Python."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from clicklens.functions.parsing import half_up_ratio, id_list, id_list_elements


def test_half_up_ratio_matches_decimal_rounding(spark):
    rnd = random.Random(11)
    cases = [(rnd.randint(0, 5000), rnd.randint(0, 5000)) for _ in range(3000)] + [(29, 200), (1, 8), (5, 0)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = {(r.n, r.d): r.q for r in df.select("n", "d", half_up_ratio(F.col("n"), F.col("d")).alias("q")).collect()}
    for n, d in cases:
        want = None if d == 0 else float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[(n, d)] == want, (n, d)


def test_id_lists_match_python(spark):
    rnd = random.Random(5)
    parts = ["1", " 2", "3 ", "", "x", "-4", "+5", "99999999999999999999", "07", " "]
    cases = [",".join(rnd.choice(parts) for _ in range(rnd.randint(1, 6))) for _ in range(2000)] + [None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    rows = df.select("s", id_list("s").alias("ids"), id_list_elements("s").alias("el")).collect()
    for r in rows:
        if r.s is None:
            assert r.ids is None and r.el is None
            continue
        trimmed = [p.strip() for p in r.s.split(",")]
        nums = [int(p) if re.fullmatch(r"[+-]?\d+", p) and -2**63 <= int(p) < 2**63 else None for p in trimmed]
        assert r.ids == [x for x in nums if x is not None], r.s
        kept = [(i + 1, n) for i, (p, n) in enumerate((p, n) for p, n in zip(trimmed, nums) if p != "")]
        assert [(e.position, e.id) for e in r.el] == kept, r.s
