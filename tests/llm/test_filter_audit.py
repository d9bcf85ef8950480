import re
from collections import defaultdict
from itertools import permutations

import pytest

from clicklens.llm.filter_audit import filter_interactions

# All documents and labels here are made up for the tests.
DOCUMENTS = "doc_id long, text string, lang string, hash string, part int, rows int, good string"
LABELS = "doc_id long, quality int, toxic int"


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    bits = ("A" if len(words) < 200 else "") + ("B" if 100 * len(set(words)) < 50 * len(words) else "")
    bits += "C" if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else ""
    return set(bits + ("D" if re.search("[#$%&*|]", text) else ""))


def expected(docs, labels):
    out = defaultdict(lambda: [0] * 7)
    for lang in {d[2] or "" for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            for step in range(1, 6):
                out[lang, order, step]
    shapley = defaultdict(int)
    for doc, text, lang in docs:
        failed = fails(text or "")
        if doc is not None and any(o[0] is not None and o[0] < doc and (o[1] or "") == (text or "") for o in docs):
            failed.add("E")
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                row = out[lang or "", order, step]
                hit = letter in failed
                row[0] += not gone and not hit
                row[1] += hit and not gone
                row[2] += hit and gone
                row[3] += failed == {letter}
                row[4] += hit and not gone and (doc, "good") in labels
                row[5] += hit and not gone and (doc, "toxic") in labels
                if hit and not gone:
                    shapley[lang or "", letter] += 1
                gone |= hit
    return {(*key, *row[:6], shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


@pytest.fixture(scope="module")
def docs():
    long = " ".join(f"w{i}" for i in range(220))
    texts = [long, long, long + " #", "A " * 300, long.upper(), "", None, " \t\n ", "short", "a b " * 250, "x|y", long + "\n",
             "\x0b" + long, "Ü" * 50, "\U0001F600" * 30 + "ABC", "a\x1cb " * 220]
    rows = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)]
    rows += [(100 + i, long, "en") for i in range(150)] + [(300, "", "fr"), (300, "", "fr"), (None, long, "en"), (None, None, None)]
    return rows


def test_filter_interactions_equal_a_run_of_every_order(spark, docs):
    frame = spark.createDataFrame([(*d, "h", 1, 2, "g") for d in docs], DOCUMENTS)
    labels = [(1, 1, 0), (1, 0, 0), (2, 1, 1), (3, None, 1), (4, 0, 1), (110, 1, None), (999, 1, 1), (None, 1, 1)]
    marks = {(d, "good") for d, q, _ in labels if q == 1 and d is not None} | {(d, "toxic") for d, _, t in labels if t == 1 and d is not None}
    got = [tuple(r) for r in filter_interactions(frame, spark.createDataFrame(labels, LABELS)).collect()]
    assert len(got) == len(set(got)) == 600 * 4
    assert set(got) == expected(docs, marks)


def test_no_documents_give_no_rows(spark):
    assert filter_interactions(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0
