"""Range parameters of the store queries against a brute force over the documents."""

import datetime as dt
from collections import Counter

import pytest

from editpulse.plans import panels
from editpulse.sources.tables import read_table

RANGES = [
    ("2026-03-02 10:00:30", "2026-03-04 09:59:59"),  # ends off minute starts
    ("2026-03-03 00:00:00", "2026-03-03 00:00:00"),  # a single instant
    ("2026-03-05 00:00:00", "2026-03-01 00:00:00"),  # lo after hi
]


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return read_table(spark, sf001, "metric_docs").collect()


@pytest.mark.parametrize("lo,hi", RANGES)
def test_time_range(spark, sf001, docs, lo, hi):
    got = sorted(r.doc_id for r in panels.time_range(spark, sf001, lo, hi).collect())
    assert got == sorted(d.doc_id for d in docs if ts(lo) <= d.dt <= ts(hi))


@pytest.mark.parametrize("lo,hi", RANGES)
def test_most_edited_domains(spark, sf001, docs, lo, hi):
    totals = Counter()
    for d in docs:
        if ts(lo) <= d.dt <= ts(hi) and d.domainCount:
            totals.update(d.domainCount)
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r.domain, r.total) for r in panels.most_edited_domains(spark, sf001, lo, hi, k=3).orderBy("rank").collect()]
    assert got == want


@pytest.mark.parametrize("lo,hi", RANGES)
def test_missing_minutes(spark, sf001, docs, lo, hi):
    present = {d.dt for d in docs}
    start = ts(lo).replace(second=0) + (dt.timedelta(minutes=1) if ts(lo).second else dt.timedelta(0))
    want = []
    m = start
    while m <= ts(hi):
        if m not in present:
            want.append(m)
        m += dt.timedelta(minutes=1)
    got = sorted(r.time for r in panels.missing_minutes(spark, sf001, lo, hi).collect())
    assert got == want


def test_range_totals_of_an_empty_range(spark, sf001):
    r = panels.range_totals(spark, sf001, "2030-01-01 00:00:00", "2030-01-02 00:00:00").collect()
    assert [tuple(x) for x in r] == [(0, 0, 0, 0, 0)]
    assert panels.total_changes(spark, sf001, "2030-01-01 00:00:00", "2030-01-02 00:00:00").count() == 0
    assert panels.collect_ranking(spark, sf001, "2030-01-01 00:00:00", "2030-01-02 00:00:00").count() == 0
