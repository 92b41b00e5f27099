"""The day-by-day merge and the model refresh equal their from-scratch counterparts."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.operators.events import current_versions
from sojourn.plans import chains, flow, incremental
from sojourn.sources.tables import SCHEMAS
from sojourn.streaming import jobs, upsert
from sojourn.streaming.buckets import BucketTable
from sojourn.streaming.upsert import CurrentEventsTable, upsert_days

from conftest import frame, ts, write_tables


def row(i, enc, when, recorded, minutes=5, flow=1):
    t = ts(when)
    return (i, enc, t, flow, 1, 1, 1, 1, 100, t, minutes, ts(recorded))


# Made-up feed over three days: a re-send, a late row and a correction.
FEED = [
    row(1, "a", "2016-01-01 09:00:00", "2016-01-01 09:01:00"),
    row(1, "a", "2016-01-01 09:00:00", "2016-01-01 09:01:00"),
    row(2, "a", "2016-01-01 09:10:00", "2016-01-01 09:11:00", minutes=7),
    row(3, "b", "2016-01-01 10:00:00", "2016-01-03 08:00:00"),
    row(2, "a", "2016-01-01 09:10:00", "2016-01-02 12:00:00", minutes=9),
    row(4, "c", "2016-01-02 10:00:00", "2016-01-02 10:05:00", flow=None),
]


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_equals_current_versions(spark, tmp_path):
    feed = frame(spark, "flow_events", FEED)
    table = upsert_days(spark, feed, str(tmp_path / "t"), days_at_once=1)
    assert as_set(table.read()) == as_set(current_versions(feed))
    assert table.last_applied()[0] == 2


def test_upsert_reapply_and_restart(spark, tmp_path):
    feed = frame(spark, "flow_events", FEED)
    first_day = feed.where(F.to_date("recorded_at") == F.lit("2016-01-01"))
    path = str(tmp_path / "t")
    upsert_days(spark, first_day, path, days_at_once=1)
    table = upsert_days(spark, feed, path, days_at_once=1)
    expected = as_set(current_versions(feed))
    assert as_set(table.read()) == expected
    table.apply(feed.where(F.to_date("recorded_at") == F.lit("2016-01-02")), 99, dt.date(2016, 1, 2))
    assert as_set(table.read()) == expected
    assert table.rows.changes(99).count() == 0


def test_upsert_reads_as_before_a_merge(spark, tmp_path):
    feed = frame(spark, "flow_events", FEED)
    table = upsert_days(spark, feed, str(tmp_path / "t"), days_at_once=1)
    as_of = {r.id: r.minutes for r in table.read(before=1).collect()}
    assert as_of == {1: 5, 2: 7}


def test_only_ids_with_an_earlier_version_are_replaced(spark, tmp_path):
    """New ids, and rows without one, need no search among the stored rows."""
    table = upsert_days(spark, frame(spark, "flow_events", FEED), str(tmp_path / "t"), days_at_once=1)
    assert [as_set(table.rows.replaced(batch)) for batch in range(3)] == [[], [(2,)], []]
    nameless = row(None, "a", "2016-01-04 09:00:00", "2016-01-04 09:01:00")
    table.apply(frame(spark, "flow_events", [nameless, nameless]), 3, dt.date(2016, 1, 4))
    assert as_set(table.rows.replaced(3)) == []
    assert as_set(table.read()) == as_set(current_versions(frame(spark, "flow_events", FEED)))


def test_merges_do_not_read_the_feed_again(spark, tmp_path, monkeypatch):
    frame(spark, "flow_events", FEED).write.parquet(str(tmp_path / "feed"))
    read, merge = [], CurrentEventsTable.apply

    def apply(table, rows, batch, last_day):
        read.append(rows.inputFiles())
        merge(table, rows, batch, last_day)

    monkeypatch.setattr(CurrentEventsTable, "apply", apply)
    feed = spark.read.schema(SCHEMAS["flow_events"]).parquet(str(tmp_path / "feed"))
    table = upsert_days(spark, feed, str(tmp_path / "t"), days_at_once=1)
    assert len(read) == 3 and not {f for files in read for f in files} & set(feed.inputFiles())
    assert as_set(table.read()) == as_set(current_versions(feed))


def test_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    rows = [row(i, "a", "2016-01-01 09:00:00", "2016-01-01 09:01:00") for i in (1, 150_000, 950_000)]
    table = upsert_days(spark, frame(spark, "flow_events", rows), str(tmp_path / "t"))
    later = frame(spark, "flow_events", [row(150_000, "b", "2016-01-01 09:00:00", "2016-01-02 09:01:00")])
    table.apply(later, 1, dt.date(2016, 1, 2))
    assert [p.name for p in sorted((tmp_path / "t/current/rows/batch=1").glob("_bucket=*"))] == ["_bucket=1"]
    assert sorted((r.id, r.encounter_number) for r in table.read().collect()) == [(1, "a"), (150_000, "b"), (950_000, "a")]


def test_model_refresh_equals_full_fit(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    inc = incremental.run_model_refresh(spark, tables, str(tmp_path / "m"), days_at_once=400).toPandas()
    full = chains.segment_expected_state_duration(spark, tables).toPandas()
    keys = ["pred_var", "pred_val", "state"]
    merged = inc.merge(full, on=keys, how="outer", suffixes=("_inc", "_full"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["predicted_duration_inc"] - merged["predicted_duration_full"]).abs().max() < 1e-9


def test_upsert_keeps_a_second_delivery_of_the_same_day(spark, tmp_path):
    path = str(tmp_path / "t")
    morning = FEED[:3]
    evening = row(9, "d", "2016-01-01 18:00:00", "2016-01-01 18:01:00")
    upsert_days(spark, frame(spark, "flow_events", morning), path)
    feed = frame(spark, "flow_events", [*morning, evening])
    assert as_set(upsert_days(spark, feed, path).read()) == as_set(current_versions(feed))


# Made-up visits of two encounters; on the second day one event moves from the first to the second.
def visit(i, enc, hour, minute, flow, recorded="2016-01-01 20:00:00"):
    return row(i, enc, f"2016-01-01 {hour:02d}:{minute:02d}:00", recorded, flow=flow)


VISITS = [
    visit(1, "a", 9, 0, 1), visit(2, "a", 9, 10, 2), visit(3, "a", 9, 30, 3),
    visit(4, "b", 10, 0, 1), visit(5, "b", 11, 0, 3),
]
MOVED = visit(2, "b", 10, 20, 2, "2016-01-02 08:00:00")


def lookup_tables(spark, folder, events):
    period = ts("2016-01-01 09:00:00")
    return write_tables(spark, folder, {
        "flow_events": frame(spark, "flow_events", events),
        "flow_types": frame(spark, "flow_types", [(1, "Arrived"), (2, "Exam"), (3, "Check-out")]),
        "visit_types": frame(spark, "visit_types", [(1, "New")]),
        "location_pods": frame(spark, "location_pods", [(1, "N1")]),
        "doctors": frame(spark, "doctors", [(1, "Okafor")]),
        "time_periods": frame(spark, "time_periods", [(1, "January", "Friday", period)]),
    })


def predictions(df):
    return sorted((r.pred_var, r.pred_val, r.state, round(r.predicted_duration, 9)) for r in df.collect())


def test_model_refresh_after_a_stop_and_a_moved_event(spark, tmp_path):
    target = str(tmp_path / "target")
    first = lookup_tables(spark, tmp_path / "first", VISITS)
    incremental.run_model_refresh(spark, first, target, days_at_once=1)
    both = lookup_tables(spark, tmp_path / "both", [*VISITS, MOVED])
    # The merge of the second day ends, and the job stops before the models are refreshed.
    incremental.run_upsert(spark, both, f"{target}/current", days_at_once=1)
    found = predictions(incremental.run_model_refresh(spark, both, target, days_at_once=1))
    assert found == predictions(chains.segment_expected_state_duration(spark, both))
    assert ("doctor", "Okafor", "Arrived", 25.0) in found


def test_model_refresh_works_out_transitions_once_per_merge(spark, tmp_path, monkeypatch):
    """Encounters before and after a merge are worked out together, without a number or twice in the feed too."""
    calls, work_out = [], upsert.transitions
    monkeypatch.setattr(upsert, "transitions", lambda *args: calls.append(1) or work_out(*args))
    odd = [visit(6, None, 9, 0, 1), visit(7, None, 9, 5, 3), VISITS[0]]
    tables = lookup_tables(spark, tmp_path / "tables", [*VISITS, *odd, MOVED])
    found = predictions(incremental.run_model_refresh(spark, tables, str(tmp_path / "target"), days_at_once=1))
    assert len(calls) == 2
    assert found == predictions(chains.segment_expected_state_duration(spark, tables))


def test_days_around_changed_events(spark, tmp_path, monkeypatch):
    """Corrections empty two days in the middle of an encounter, so the day before leads past them."""
    def on(i, enc, day, flow, recorded="2016-01-05 09:00:00"):
        return row(i, enc, f"2016-01-{day:02d} 09:00:00", recorded, flow=flow)

    first = [on(1, "a", 1, 1), on(2, "a", 2, 2), on(3, "a", 3, 1), on(4, "a", 4, 3), on(4, "a", 4, 3),
             on(5, "b", 1, 1), on(6, "b", 4, 3), on(7, None, 2, 1)]
    later = "2016-01-06 09:00:00"
    second = [on(2, "b", 2, 2, later), on(3, "b", 2, 2, later), on(7, None, 3, 1, later)]
    folder = lookup_tables(spark, tmp_path / "tables", [*first, *second])
    lookups = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{folder}/{n}.parquet") for n in incremental.LOOKUPS}
    read, keep = [], jobs.stored

    def stored(df, name):
        if name == "days-around":
            read.extend(df.inputFiles())
        return keep(df, name)

    monkeypatch.setattr(jobs, "stored", stored)
    feed = str(tmp_path / "feed")
    for delivery in (first, second):
        frame(spark, "flow_events", delivery).coalesce(1).write.mode("append").parquet(feed)
        found = jobs.transitions_table(spark, jobs.read_feed(spark, feed), lookups, str(tmp_path / "out"))
    assert as_set(found) == as_set(flow.transitions(spark, folder))
    assert {(r.case_id, r.state, r.next_state, r.duration) for r in found.collect()} >= {("a", "Arrived", "Check-out", 3 * 1440)}
    # The changed days are listed once; their events aren't read again.
    assert read and not [f for f in read if "changed-events" in f]


def test_a_bucket_is_written_by_one_task(spark, tmp_path):
    """Otherwise the number of files grows with tasks times buckets."""
    table = BucketTable(spark, str(tmp_path), T.StructType([T.StructField("id", T.LongType())]), "floor(id / 100)")
    table.write(spark.range(300).repartition(8), [0, 1, 2], 0)
    assert len(list(tmp_path.glob("rows/batch=0/_bucket=*/*.parquet"))) == 3
    assert sorted(r.id for r in table.read([1, 2]).collect()) == list(range(100, 300))


def test_live_counts_keep_only_the_columns_they_need(spark, tmp_path):
    frame(spark, "flow_events", FEED).write.parquet(str(tmp_path / "feed"))
    types = frame(spark, "flow_types", [(1, "Arrived")])
    counts = jobs.live_state_counts(spark, jobs.read_feed(spark, str(tmp_path / "feed")), types, str(tmp_path / "out"))
    assert as_set(counts) == [(ts("2016-01-01 09:00:00"), "Arrived", 2), (ts("2016-01-01 10:00:00"), "Arrived", 1)]
    kept = spark.read.parquet(str(tmp_path / "out/events/current/rows")).columns
    assert set(kept) == {"id", "event_time", "flow_type_id", "recorded_at", "batch", "_bucket"}


def test_a_corrected_stay_moves_its_count(spark, tmp_path):
    """The second delivery corrects a stay of 12 minutes to 14 and adds another of 5."""
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    types = frame(spark, "visit_types", [(1, "New")])
    found = []
    for delivery in (FEED[:4], FEED[4:]):
        frame(spark, "flow_events", delivery).coalesce(1).write.mode("append").parquet(feed)
        found.append(as_set(jobs.length_of_stay(spark, jobs.read_feed(spark, feed), types, out)))
    assert [[r for r in rows if r[1] == "New"] for rows in found] == [[(5, "New", 1), (12, "New", 1)], [(5, "New", 2), (14, "New", 1)]]
    kept = spark.read.parquet(f"{out}/events/current/rows").columns
    assert not {"doctor_id", "location_pod_id", "date_id", "patient_id"} & set(kept)
