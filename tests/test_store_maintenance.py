"""Maintenance of corrected stores that batch jobs and streams wrote; the extra flashes are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flashgrid.plans.correction_jobs import correct_to_store
from flashgrid.plans.pipeline import PRODUCTS, utc
from flashgrid.plans.store_jobs import reprocess_day
from flashgrid.sources import store as stores
from flashgrid.sources.replay import read_in_time_order
from flashgrid.sources.store import merge_parts, read_corrected, replaced_parts, stored_partitions, write_corrected
from flashgrid.sources.tables import read_table

COLUMNS = ["product", "period", *PRODUCTS["l2lfl"].columns]


def _rows(df):
    return sorted(map(str, df.select(*COLUMNS).collect()))


def test_a_reprocessed_day_without_rows_is_emptied(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path / "store")
    rows = correct_to_store(spark, root, "l2lfl", store)
    before = _rows(rows)
    day = dt.date(2031, 1, 1)
    moved = rows.limit(3).withColumns({"period": F.lit("20310101"), "time_ns": F.lit(1_925_000_000_000_000_000)})
    write_corrected(moved.checkpoint(), store, mode="append")
    assert read_corrected(spark, store, periods=["20310101"]).count() == 3
    assert reprocess_day(spark, root, store, day).count() == 0
    assert _rows(read_corrected(spark, store)) == before


def test_hours_are_replaced_on_their_own(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path / "store")
    rows = correct_to_store(spark, root, "l2lfl", store, granularity="hour")
    before = _rows(rows)
    assert {len(r.period) for r in rows.select("period").distinct().collect()} == {10}
    correct_to_store(spark, root, "l2lfl", store, (utc(2025, 7, 15, 6), utc(2025, 7, 15, 9)), "hour")
    assert _rows(read_corrected(spark, store)) == before


def test_parts_are_merged_while_readers_go_on(spark, tmp_path, monkeypatch):
    root, store = data_dir("sf0.01"), str(tmp_path / "store")
    want = correct_to_store(spark, root, "l2lfl").select(*COLUMNS).checkpoint()
    for k, share in enumerate(want.randomSplit([1.0] * 5, 3)):
        write_corrected(share, store, part=f"stream-{k}")
    before = read_corrected(spark, store, ["l2lfl"])
    days = stored_partitions(spark, store).select("period").distinct().count()
    assert stored_partitions(spark, store).count() > days

    # A merge that stops before its log entry leaves a part that nobody reads.
    monkeypatch.setattr(stores, "_MERGE_LOG", "no schema")
    with pytest.raises(Exception):
        merge_parts(spark, store, "l2lfl")
    monkeypatch.undo()
    write_corrected(want.limit(50), store, "append", part=stores.MERGED + "stopped")
    assert _rows(read_corrected(spark, store)) == _rows(want)

    merge_parts(spark, store, "l2lfl", unfinished="stream-4")
    assert {p.part for p in stored_partitions(spark, store).collect()} > {"stream-4"}
    merge_parts(spark, store, "l2lfl")
    parts = stored_partitions(spark, store).collect()
    assert len(parts) == days and replaced_parts(spark, store).count() > days
    for rows in (before, read_corrected(spark, store), read_in_time_order(spark, store, ["l2lfl"])):
        assert _rows(rows) == _rows(want)
    merge_parts(spark, store, "l2lfl")
    assert stored_partitions(spark, store).collect() == parts

    reprocess_day(spark, root, store, dt.date(2025, 7, 15))
    assert _rows(read_corrected(spark, store)) == _rows(want)
