"""Access-log queries against plain-Python versions over the odd tables."""

import datetime as dt
import hashlib
import re

from clicklens.plans import weblogs

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def compact_time(v):
    if v is None:
        return None
    t = v.replace('"', "").strip()
    m = re.match(r"(\d{2})/([A-Z][a-z]{2})/(\d{4}):(\d{2}):(\d{2}):(\d{2})", t)
    if not m or m.group(2) not in MONTHS:
        return ""
    d, mon, y, hh, mm, ss = m.groups()
    try:
        dt.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(hh), int(mm), int(ss))
    except ValueError:
        return ""
    return f"{y}{MONTHS.index(mon) + 1:02d}{d}{hh}{mm}{ss}"


def test_clean_access_log_matches_python(spark, odd_root, scratch_dir):
    raw = spark.read.parquet(f"{odd_root}/access_log.parquet").collect()
    want = sorted((tuple(compact_time(v) if k == "time_local" else ("" if v is None else v.replace('"', ""))
                        for k, v in r.asDict().items()) for r in raw), key=repr)
    got = sorted((tuple(r) for r in weblogs.clean_access_log(spark, odd_root, f"{scratch_dir}/c").collect()),
                 key=repr)
    assert got == want


def test_fingerprints_match_hashlib(spark, odd_root):
    for r in weblogs.fingerprint_requests(spark, odd_root).collect():
        md5 = hashlib.md5(r.request.encode()).hexdigest()
        assert r.md5_upper == md5.upper() and r.md5_short == (md5.lstrip("0") or "0")
        assert r.sha1 == hashlib.sha1(r.request.encode()).hexdigest()
