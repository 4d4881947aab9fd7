"""Eleven invented events through window partials, minutes and every panel."""

import pytest
from pyspark.sql import functions as F

from editpulse.operators import changes as C
from editpulse.operators import metrics as MX
from tests.builders import GOLDEN, T0, topic_df, utc


@pytest.fixture(scope="module")
def topic(spark):
    return topic_df(spark, GOLDEN)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_window_partials(topic):
    w = MX.window_metrics_from_facts(C.topic_facts(topic))
    got = {r.window_start: (r.change_count, r.human_count, r.bot_count, r.bytes_changed, dict(r.domain_count)) for r in w.collect()}
    assert got == {
        utc(T0): (2, 1, 1, 130, {"en_example_org": 2}),
        utc(T0 + 10): (2, 2, 0, 40, {"en_example_org": 1, "fr_example_org": 1}),
        utc(T0 + 50): (1, 0, 1, 0, {"de_example_org": 1}),
        utc(T0 + 60): (3, 2, 1, 1007, {"a_b_c": 2, "en_example_org": 1}),
        utc(T0 + 180): (1, 1, 0, 7, {"fr_example_org": 1}),
    }
    assert {r.dt for r in w.collect()} == {utc(T0), utc(T0 + 60), utc(T0 + 180)}


def test_exact_canary_filter_keeps_case_variants(topic):
    facts = C.topic_facts(topic, keep_canaries=True)
    assert facts.count() == 11
    assert C.drop_exact_canaries(facts).count() == 10
    assert C.drop_canaries(facts).count() == 9
