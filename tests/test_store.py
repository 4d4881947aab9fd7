"""The minute store: additive merges, replay safety, incremental runs, repair."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from editpulse.plans import store as ST
from editpulse.session import Staging
from editpulse.sources.layers import LayeredTable
from editpulse.sources.tables import read_table
from tests.builders import  utc


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def table_rows(df):
    return sorted(
        (r.dt, r.change_count, r.human_count, r.bot_count, r.bytes_changed, tuple(sorted(r.domain_count.items())))
        for r in df.collect()
    )


def test_many_merges_leave_few_layers_to_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(ST, "MOST_LAYERS", 5)
    for i in range(23):
        ST.apply_partials(spark, scratch, partials_df(spark, (i, i, 1)))
    table = LayeredTable(spark, scratch)
    assert len(table.snapshot().layers) < 5 and table.snapshot().last == 23
    files = {f.rsplit("/", 1)[0] for part, schema in (("minutes", ST.MINUTES_SCHEMA), ("partials", ST.PARTIAL_KEY_SCHEMA)) for f in table.read(part, schema).inputFiles()}
    assert len(files) <= 10
    ST.apply_partials(spark, scratch, partials_df(spark, *[(i, i, 1) for i in range(25)]))  # all old ones again, two new
    assert [r.change_count for r in ST.read_minutes(spark, scratch).collect()] == [25]
    assert not ST.merge_minutes(spark, scratch, ST.read_minutes(spark, scratch), "partials@3")


def lose_last_commit(path):
    """Leave the state of a merge that wrote its layer but crashed before its commit."""
    max(Path(path, "commits").glob("0*/0*")).unlink()


def partials_df(spark, *rows):
    """Window partials of one writer: (batch_id, second, changes)."""
    at = lambda second: dt.datetime(2026, 3, 1, 0, 0, second)
    schema = f"{ST.PARTIAL_KEY_SCHEMA}, {ST.MINUTES_SCHEMA}"
    return spark.createDataFrame([("w", b, at(s), at(0), n, n, 0, n, {"a": n}) for b, s, n in rows], schema)


def test_later_partials_with_equal_counts_are_added(spark, scratch):
    ST.apply_partials(spark, scratch, partials_df(spark, (1, 0, 1)))
    ST.apply_partials(spark, scratch, partials_df(spark, (1, 0, 1), (2, 10, 1)))
    assert [r.change_count for r in ST.read_minutes(spark, scratch).collect()] == [2]


def test_partials_after_a_lost_commit_and_new_arrivals(spark, scratch):
    ST.apply_partials(spark, scratch, partials_df(spark, (1, 0, 1)))
    ST.apply_partials(spark, scratch, partials_df(spark, (1, 0, 1), (2, 10, 2)))
    lose_last_commit(scratch)
    ST.apply_partials(spark, scratch, partials_df(spark, (1, 0, 1), (2, 10, 2), (3, 20, 3)))
    assert [r.change_count for r in ST.read_minutes(spark, scratch).collect()] == [6]


def test_copies_missing_keys_and_empty_merges_of_partials(spark, scratch):
    rows = [(1, 0, 1), (1, 0, 1), (2, 10, 2), (None, 20, 4), (None, 20, 4)]
    ST.apply_partials(spark, scratch, partials_df(spark, *rows).limit(0))
    for total in (7, 11):  # without a batch a partial can't be known again in a later merge
        ST.apply_partials(spark, scratch, partials_df(spark, *rows))
        [minute] = ST.read_minutes(spark, scratch).collect()
        assert (minute.change_count, minute.domain_count) == (total, {"a": total})
    keys = LayeredTable(spark, scratch).read("partials", ST.PARTIAL_KEY_SCHEMA)
    assert sorted(str(k.batch_id) for k in keys.collect()) == ["1", "2", "None", "None"]


@pytest.fixture
def staged_shuffles(monkeypatch):
    """How many shuffles each staged table took."""
    counts, table = [], Staging.table
    monkeypatch.setattr(Staging, "table", lambda stage, df: counts.append(shuffles(df)) or table(stage, df))
    return counts


def test_partials_are_staged_without_a_shuffle(spark, scratch, staged_shuffles):
    ST.apply_partials(spark, scratch, partials_df(spark, (1, 0, 1)))
    staged_shuffles.clear()
    ST.apply_partials(spark, scratch, partials_df(spark, (1, 0, 1), (2, 10, 1)))
    assert staged_shuffles and not any(staged_shuffles)


def test_first_partials_of_a_table_are_staged_without_a_shuffle(spark, scratch, staged_shuffles):
    ST.apply_partials(spark, scratch, partials_df(spark, (1, 0, 1), (2, 10, 1)))
    assert staged_shuffles and not any(staged_shuffles)


def test_half_finished_seed_is_written_again(spark, sf001, scratch):
    docs = read_table(spark, sf001, "metric_docs")
    ST.seed_store(spark, scratch, docs.limit(3))
    lose_last_commit(scratch)
    ST.seed_store(spark, scratch, docs)
    total = lambda df, column: df.agg(F.sum(column)).first()[0]
    assert total(ST.read_minutes(spark, scratch), "change_count") == total(docs, "count")


def test_metric_upsert_is_replay_safe(spark, sf001, scratch):
    first = ST.metric_upsert(spark, sf001, state_dir=scratch)
    rows1 = sorted(map(repr, first.collect()))
    second = ST.metric_upsert(spark, sf001, state_dir=scratch)
    assert sorted(map(repr, second.collect())) == rows1


def test_archive_upsert_is_replay_safe(spark, sf001, scratch):
    rows1 = sorted(map(repr, ST.archive_upsert(spark, sf001, state_dir=scratch).collect()))
    rows2 = sorted(map(repr, ST.archive_upsert(spark, sf001, state_dir=scratch).collect()))
    assert rows1 == rows2


def test_incremental_runs_push_offsets_to_the_scan(spark, sf001, scratch):
    topic = read_table(spark, sf001, "topic_records")
    ST.run_incremental(spark, topic.where("offset <= 2000"), scratch)
    new = topic.where(ST.beyond(ST.committed_offsets(spark, scratch)))
    pushed = new._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    assert "GreaterThan(offset," in pushed
    assert new.count() == topic.where("offset > 2000").count()


def test_compact_closed_days_rerun_is_stable(spark, sf001, scratch):
    a = sorted(map(repr, ST.compact_closed_days(spark, sf001, table_path=scratch).collect()))
    b = sorted(map(repr, ST.compact_closed_days(spark, sf001, table_path=scratch).collect()))
    assert a == b and a


def test_partial_violations_finds_a_faulty_writer(spark, scratch):
    # made-up partials: one consistent, one whose histogram was doubled, one replayed copy
    t = dt.datetime(2026, 3, 1, 0, 0, 10)
    rows = [
        ("w1", 1, t, t.replace(second=0), 3, 2, 1, 9, {"a.b": 2, "c": 1}),
        ("w2", 1, t, t.replace(second=0), 2, 1, 1, 4, {"a.b": 4}),
        ("w2", 1, t, t.replace(second=0), 2, 1, 1, 4, {"a.b": 4}),
    ]
    schema = ("writer_id string, batch_id bigint, window_start timestamp, dt timestamp, change_count bigint, "
              "human_count bigint, bot_count bigint, bytes_changed bigint, domain_count map<string,bigint>")
    spark.createDataFrame(rows, schema).withColumn("date", F.to_date("dt")).write.parquet(f"{scratch}/window_partials.parquet")
    got = [(r.writer_id, r.change_count, r.human_plus_bot, r.domain_sum) for r in ST.partial_violations(spark, scratch).collect()]
    assert got == [("w2", 2, 2, 4)]
