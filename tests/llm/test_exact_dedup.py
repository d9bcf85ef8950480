import hashlib
import re
from collections import defaultdict

from clicklens.llm.exact_dedup import exact_duplicates

# Made-up texts: copies that differ in white space, ties and empty texts.
ROWS = [(1, "a b\tc"), (2, "abc"), (3, "a  b  c"), (4, "a b  c "), (5, None), (6, ""), (7, " \n"), (8, "x y"), (9, "xy"),
        (10, "long " * 50_000), *((i, "copy of one text") for i in range(100, 400)), (401, "copy of onetext")]


def test_groups_equal_those_of_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in ROWS], "doc_id long, text string, run string")
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    for runs, fan_in in ((1, 2), (7, 2), (1024, 32)):
        got = exact_duplicates(docs, runs, fan_in).collect()
        assert len(got) == len(ROWS)
        assert {r[0]: tuple(r[1:]) for r in got} == want


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()) == [
        (0, None, 3), (1, None, 3), (1, None, 3)]
