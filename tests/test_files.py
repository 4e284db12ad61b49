"""Scans that open only the files they need, and stores in time order."""

import datetime as dt
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from flashgrid.functions import date_of_ns
from flashgrid.operators.lut import months_for_dates
from flashgrid.plans.correction_jobs import SPAN, correct_to_store
from flashgrid.plans.lut_jobs import shifts_for_dates
from flashgrid.plans.pipeline import correction_model, load_raw_events, utc
from flashgrid.sources.catalog import granule_catalog
from flashgrid.sources.granules import GranuleSource, granule_times, scan_granules
from flashgrid.sources.tables import read_table, write_luts

NAME = "SATA+LI-2-LFL--FD-BODY_{0}_{0}_{1}_0001_0001.nc"


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def granules(spark, tmp_path_factory):
    """A folder with the flashes' granules as files, and one damaged file of another day."""
    folder = tmp_path_factory.mktemp("granules")
    table = pq.read_table(f"{data_dir('sf0.01')}/flashes.parquet")
    for name in table["granule_name"].unique().to_pylist():
        pq.write_table(table.filter(pa.compute.equal(table["granule_name"], name)), folder / name)
    (folder / NAME.format("20240101000000", "20240101000006")).write_bytes(b"damaged")
    (folder / "notes.txt").write_bytes(b"not a granule")
    return str(folder)


def test_granule_names_are_read_like_the_catalog(spark):
    for scale in ("sf0.1", "odd"):
        found = granule_catalog(read_table(spark, data_dir(scale), "li_files")).selectExpr(
            "file_name", "valid AND kind = 'BODY' AS data", "date_format(start, 'yyyyMMddHHmmss') AS first", "date_format(end, 'yyyyMMddHHmmss') AS last").collect()
        assert all(granule_times(r.file_name) == ((r.first, r.last) if r.data else None) for r in found) and len(found) > 50


def test_only_granules_of_the_period_are_opened(spark, granules):
    start, end = utc(2025, 7, 15, 12), utc(2025, 7, 18)
    got = scan_granules(spark, granules, "LI-2-LFL-", start, end)
    picked = [n for n in os.listdir(granules) if (t := granule_times(n)) and t[0] <= "20250718000000" and t[1] >= "20250715120000"]
    table = read_table(spark, data_dir("sf0.01"), "flashes")
    assert got.columns == table.columns and rows_of(got) == rows_of(table.where(table.granule_name.isin(picked))) != []
    with pytest.raises(Exception, match="no granule of LI-2-LFL-"):
        scan_granules(spark, granules, "LI-2-LFL-", utc(1999, 1, 1), utc(1999, 1, 2))
    with pytest.raises(Exception, match="(?i)parquet"):
        scan_granules(spark, granules, "LI-2-LFL-", utc(2024, 1, 1), utc(2024, 1, 2))


def test_granules_with_other_variables_or_of_another_format(spark, tmp_path):
    pq.write_table(pa.table({"flash_id": [1], "flash_time": pa.array([5], pa.int64())}), tmp_path / NAME.format("20250101000000", "20250101000006"))
    pq.write_table(pa.table({"flash_id": [2], "radiance": [[1.5, None]]}), tmp_path / NAME.format("20250101001000", "20250101001006"))
    (tmp_path / NAME.format("20250101002000", "20250101002006")).write_bytes(b"")
    scan = partial(scan_granules, spark, str(tmp_path), "LFL", utc(2025, 1, 1), utc(2025, 1, 2))
    assert scan().schema.simpleString() == "struct<flash_id:bigint,radiance:array<double>>"
    assert rows_of(scan()) == ["Row(flash_id=1, radiance=None)", "Row(flash_id=2, radiance=[1.5, None])"]
    assert rows_of(scan(schema="flash_time long")) == ["Row(flash_time=5)", "Row(flash_time=None)"]

    class Sizes(GranuleSource):
        """Granules as their number of bytes."""

        @classmethod
        def name(cls):
            return "sizes"

        def variables(self, file):
            return pa.schema([("bytes", pa.int32())])

        def batches(self, file, columns):
            yield pa.RecordBatch.from_pydict({"bytes": pa.array([file.size()], pa.int32())})

    assert {r.bytes for r in scan(source=Sizes).collect()} == {os.path.getsize(p) for p in tmp_path.iterdir()} - {0}


def test_stores_from_granule_files_and_from_the_table_agree(spark, granules):
    root = data_dir("sf0.01")
    from_files = correct_to_store(spark, root, "l2lfl", granules=granules)
    assert rows_of(from_files) == rows_of(correct_to_store(spark, root, "l2lfl")) != []


@pytest.fixture(scope="module")
def luts(spark, tmp_path_factory):
    """A store of monthly look-up tables in which only July and August can be read."""
    store = tmp_path_factory.mktemp("luts") / "store"
    write_luts(read_table(spark, data_dir("sf0.01"), "lut_points"), str(store))
    for part in store.glob("month=*/*.parquet"):
        if part.parent.name not in ("month=7", "month=8"):
            part.write_bytes(b"damaged")
            (part.parent / f".{part.name}.crc").unlink(missing_ok=True)
    return str(store)


def test_only_needed_months_are_read(spark, luts):
    assert months_for_dates([dt.date(2025, 7, 18), dt.date(2025, 7, 15), dt.date(2025, 1, 3), dt.date(2025, 12, 31)]) == [1, 7, 8, 12]
    dates = spark.createDataFrame([(dt.date(2025, 7, 15),), (dt.date(2025, 7, 20),), (None,)], "date date")
    got = shifts_for_dates(spark, luts, dates)
    lut = read_table(spark, data_dir("sf0.01"), "lut_points").where("month IN (7, 8)").toPandas()
    want = {(r.month, r.source_id): (r.lat, r.lon, r.new_lat_ice - r.lat, r.new_lon_ice - r.lon, r.temporal_shift) for r in lut.itertuples()}
    found = {(r.month, r.source_id): tuple(np.nan if v is None else v for v in r[2:]) for r in got.collect()}
    assert found.keys() == want.keys()
    np.testing.assert_array_equal([found[k] for k in want], list(want.values()))
    with pytest.raises(Exception, match="(?i)parquet"):
        shifts_for_dates(spark, luts, dates.limit(1).select(date_of_ns(dates.date.isNull().cast("long")))).collect()


def test_raw_events_need_two_months_only(spark, luts):
    root, start, end = data_dir("sf0.001"), utc(2025, 7, 16), utc(2025, 7, 18)
    got = load_raw_events(spark, root, start, end, lut_date=start.date(), luts=luts)
    months = correction_model(spark, root, dates=[start.date()], luts=luts).sources.where("lat IS NOT NULL").first().dtime_ms_by_month
    assert [k + 1 for k, v in enumerate(months) if v is not None] == [7, 8]
    correction_model(spark, root)
    assert rows_of(got) == rows_of(load_raw_events(spark, root, start, end, lut_date=start.date())) != []


def test_files_of_a_stored_period_follow_each_other(spark, tmp_path):
    store = tmp_path / "store"
    correct_to_store(spark, data_dir("sf0.01"), "l2lef", str(store), SPAN, "hour")
    correct_to_store(spark, data_dir("sf0.1"), "l0le", str(store), SPAN)
    for part in store.glob("*/*/*"):
        times = [pq.read_table(file, columns=["time_ns"], partitioning=None)["time_ns"].to_pylist() for file in sorted(part.glob("*.parquet"))]
        joined = [t for own in times for t in own]
        assert joined == sorted(joined) != []
