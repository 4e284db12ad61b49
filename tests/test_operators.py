"""Operators against brute force and hand-built inputs, plus plan and property checks."""

import io
import math
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flashgrid.operators.correction import SOURCE_BYTES, build_correction_model, correct, lookup_shifts
from flashgrid.operators.lut import interpolate_lut, lut_shifts, shared_geometry
from flashgrid.operators.products import explode_event_chunks
from flashgrid.operators.regrid import GridSpec, nearest_source_map, regrid_average
from flashgrid.sources.archives import archive_members, unpack_archives
from flashgrid.sources.catalog import granule_catalog, missing_granules
from flashgrid.sources.tables import read_table

R_EARTH = 6_370_997.0


def _points(spark, n=400):
    """Irregular points over 40-50 N, 0-10 E with a few missing values (made up for the test)."""
    rows = []
    for s in range(n):
        lat = 40 + ((s * 7919) % 1021) / 128
        lon = ((s * s * 31 + s * 613) % 1019) / 128
        missing = s % 37 == 0
        rows.append((s, lat, lon, None if missing else lat - lat * 23 / 8192, None if missing else lon - lon * 23 / 8192,
                     119 + lat / 8))
    return spark.createDataFrame(rows, "source_id LONG, lat DOUBLE, lon DOUBLE, new_lat_ice DOUBLE, "
                                       "new_lon_ice DOUBLE, temporal_shift DOUBLE")


def _xyz(lat, lon):
    p, l = np.radians(lat), np.radians(lon)
    return np.stack([R_EARTH * np.cos(p) * np.cos(l), R_EARTH * np.cos(p) * np.sin(l), R_EARTH * np.sin(p)], -1)


def test_nearest_source_map_equals_brute_force(spark):
    pts = _points(spark)
    spec = GridSpec(res=0.25, ny=40, nx=40, north=50.0, west=0.0)
    got = {(r.iy, r.ix): r.source_id for r in nearest_source_map(pts, spec, 50_000.0).collect()}
    p = pts.toPandas()
    src = _xyz(p.lat.values, p.lon.values)
    iy, ix = np.meshgrid(np.arange(40), np.arange(40), indexing="ij")
    clat = 50 - 0.25 * iy - 0.125
    clon = 0 + 0.25 * ix + 0.125
    cells = _xyz(clat.ravel(), clon.ravel())
    d2 = ((cells[:, None, :] - src[None, :, :]) ** 2).sum(-1)
    order = np.lexsort((np.broadcast_to(p.source_id.values, d2.shape), d2), axis=1)[:, 0]
    best = d2[np.arange(len(cells)), order]
    want = {}
    for k, (a, b) in enumerate(zip(iy.ravel(), ix.ravel())):
        if best[k] <= 50_000.0 ** 2:
            want[(int(a), int(b))] = int(p.source_id.values[order[k]])
    assert len(want) == 1093
    borderline = [k for k in set(got) ^ set(want)
                  if abs(math.sqrt(best[k[0] * 40 + k[1]]) - 50_000.0) < 1.0]
    assert set(got) ^ set(want) == set(borderline)
    assert all(got[k] == want[k] for k in set(got) & set(want))


def test_regrid_average_equals_pandas(spark):
    pts = lut_shifts(_points(spark).withColumn("month", F.lit(7)))
    spec = GridSpec(res=0.25, ny=40, nx=40, north=50.0, west=0.0)
    got = regrid_average(pts, ["dlat", "dtime_ms"], spec).where("n_points > 0").toPandas()
    p = pts.toPandas()
    p["iy"] = np.floor((50 - p.lat) / 0.25).astype(int)
    p["ix"] = np.floor((p.lon - 0) / 0.25).astype(int)
    p = p[(p.iy.between(0, 39)) & (p.ix.between(0, 39))]
    want = p.groupby(["iy", "ix"]).agg(n=("lat", "size"), dlat=("dlat", "mean"), dtime_ms=("dtime_ms", "mean"))
    got = got.set_index(["iy", "ix"]).sort_index()
    assert len(got) == len(want)
    assert (got.n_points.values == want.n.values).all()
    assert np.allclose(got.dtime_ms.values, want.dtime_ms.values)
    assert np.allclose(got.dlat.values.astype(float), want.dlat.values.astype(float), equal_nan=True)


def _lut(spark, zero=False):
    """Twelve months of the test points; ``zero`` gives a table that shifts nothing."""
    lut = _points(spark).withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    if zero:
        lut = lut.withColumns({"new_lat_ice": F.col("lat"), "new_lon_ice": F.col("lon"),
                               "temporal_shift": F.lit(0.0)})
    else:
        lut = lut.withColumn("temporal_shift", F.col("temporal_shift") + F.col("month") / 64)
    return lut


def _obs(spark):
    rows = [(i, 1752710400000000000 + i * 7_000_000_000, 40 + (i % 50) / 5, (i * 7 % 60) / 6) for i in range(300)]
    rows += [(1000, 1752710400000000000, None, 5.0), (1001, 1752710400000000000, float("nan"), 5.0),
             (1002, 1752710400000000000, 0.0, 0.0)]
    return spark.createDataFrame(rows, "flash_id LONG, flash_time LONG, latitude DOUBLE, longitude DOUBLE")


def test_zero_lut_changes_nothing(spark):
    spec = GridSpec(res=0.25, ny=40, nx=40, north=50.0, west=0.0)
    model = build_correction_model(_lut(spark, zero=True), spec)
    out = correct(_obs(spark), model, "flash_time").toPandas().set_index("flash_id")
    raw = _obs(spark).toPandas().set_index("flash_id")
    ok = raw.latitude.notna()
    assert (out.time_ns[ok] == raw.flash_time[ok]).all()
    assert np.allclose(out.latitude[ok], raw.latitude[ok]) and np.allclose(out.longitude[ok], raw.longitude[ok])
    assert out.loc[[1000, 1001]].time_ns.isna().all()


def test_correction_keeps_rows_and_ignores_partitioning(spark):
    spec = GridSpec(res=0.25, ny=40, nx=40, north=50.0, west=0.0)
    model = build_correction_model(_lut(spark), spec)
    obs = _obs(spark)
    a = correct(obs.repartition(1), model, "flash_time")
    b = correct(obs.repartition(7), model, "flash_time")
    assert a.count() == obs.count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_interpolation_on_the_15th_uses_one_month(spark):
    import datetime as dt

    lut = _lut(spark).withColumn(
        "temporal_shift", F.when(F.col("month") == 4, F.lit(None)).otherwise(F.col("temporal_shift")))
    march = interpolate_lut(lut, dt.date(2025, 3, 15)).where("source_id = 1").first()
    assert march.dtime_ms == pytest.approx(119 + (40 + ((7919) % 1021) / 128) / 8 + 3 / 64)


def test_correction_plan_stays_in_the_jvm_without_shuffling_observations(spark):
    spec = GridSpec(res=0.25, ny=40, nx=40, north=50.0, west=0.0)
    model = build_correction_model(_lut(spark), spec)
    plan = correct(_obs(spark), model, "flash_time")._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "hashpartitioning"):
        assert bad not in plan, bad
    assert plan.count("BroadcastHashJoin") == 2


def test_lut_geometry(spark):
    assert shared_geometry(_lut(spark))
    moved = _lut(spark).withColumn("lat", F.when((F.col("source_id") == 3) & (F.col("month") == 5), F.lit(1.0))
                                   .otherwise(F.col("lat")))
    assert not shared_geometry(moved)
    with pytest.raises(ValueError):
        build_correction_model(moved, GridSpec(res=0.25, ny=40, nx=40, north=50.0, west=0.0))


def test_catalog_parsing_flags_malformed_names(spark):
    names = [  # made-up listing names for the test
        ("SATA+LI-2-LFL--FD-BODY_20250714000122_20250714000000_20250714000006_0001_0002.nc", "local"),
        ("SATA+LI-2-LFL--FD-TRAIL_20250714000122_20250714000000_20250714000006_0001_0002.nc", "local"),
        ("SATA+LI-2-LFL--FD-ARC_20250714000122_20250714000000_20250714001000_0001_0000", "remote"),
        ("SATA+LI-2-LFL--FD-BODY_2025071400012_20250714000000_20250714000006_0001_0002.nc", "local"),
        ("SATA+LI-2-LFL-FD-BODY_20250714000122_20250714000000_20250714000006_0001_0002.nc", "local"),
        ("SATA+LI-2-LFL--FD-BODY_20250714000122_20250714000000_20250714000006_0001_0002 (1).nc", "local"),
        (" sata+li-2-lfl--fd-body_20250714000122_20250714000000_20250714000006_0001_0002.nc", "local"),
        ("SATA+LI-2-LFL--FD-BODY_20250714000122_20250230000000_20250714000006_0001_0002.nc", "local"),
        ("notes.txt", "local"),
    ]
    df = spark.createDataFrame(names, "file_name STRING, store STRING")
    rows = granule_catalog(df).collect()
    assert [r.valid for r in rows] == [True, True, True, False, False, False, False, False, False]
    assert (rows[0].prefix, rows[0].kind, rows[0].counter, rows[0].chunk) == ("SATA+LI-2-LFL--", "BODY", 1, 2)
    assert rows[1].kind == "TRAIL" and rows[2].kind == "ARC" and rows[2].chunk == 0
    assert rows[3].end is None and rows[4].prefix is None and rows[5].counter is None
    assert rows[6].kind is None and rows[7].start is None


def test_missing_granules_matches_date_in_any_stamp(spark):
    rows = [  # made-up listing for the test
        ("SATA+LI-2-LFL--FD-BODY_20250325000112_20250324235000_20250325000000_0144_0001.nc", "local"),
        ("SATA+LI-2-LFL--FD-ARC_20250326000112_20250325235000_20250326000000_0144_0000", "remote"),
        ("SATA+LI-2-LFL--FD-ARC_20250326000112_20250325235000_20250326000000_0144_0000", "remote"),
        ("SATA+LI-2-LFL--FD-ARC_20250325001000_20250325000000_20250325001000_0001_0000", "remote"),
        ("SATA+LI-2-LFL--FD-BODY_20250325001100_20250325000000_20250325000006_0001_0001.nc", "local"),
        ("SATA+LI-2-LGR--FD-ARC_20250325001000_20250325000000_20250325001000_0001_0000", "remote"),
        ("SATA+LI-2-LGR--FD-ARC_2025032500100_20250325000000_0001_0000", "remote"),
    ]
    df = spark.createDataFrame(rows, "file_name STRING, store STRING")
    got = sorted(r.file_name for r in missing_granules(df).collect())
    assert got == ["SATA+LI-2-LGR--FD-ARC_20250325001000_20250325000000_20250325001000_0001_0000"]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_archives_inventory_and_unpack(spark):
    good = _zip([("A-BODY_1.nc", b"x" * 10), ("A-TRAIL_1.nc", b"t"), ("manifest.xml", b"<m/>"),
                 ("sub/A-BODY_2.nc", b"yy")])
    rows = [("good.zip", good), ("bad.zip", good[:-30]), ("empty.zip", b"")]
    df = spark.createDataFrame(rows, "path STRING, content BINARY")
    inv = {(r.path, r.member): r for r in archive_members(df).collect()}
    assert inv[("good.zip", "A-BODY_1.nc")].size == 10 and inv[("good.zip", "A-BODY_1.nc")].is_body
    assert inv[("good.zip", "sub/A-BODY_2.nc")].top_level is False
    assert not inv[("bad.zip", None)].readable and inv[("empty.zip", None)].top_level is None
    kept, bad = unpack_archives(df)
    assert [(r.member, r.content) for r in kept.collect()] == [("A-BODY_1.nc", b"x" * 10)]
    assert sorted(r.path for r in bad.collect()) == ["bad.zip", "empty.zip"]


def test_explode_event_chunks_alignment(spark):
    schema = ("granule_name STRING, latitude_west_sector ARRAY<DOUBLE>, radiance_west_sector ARRAY<DOUBLE>, "
              "frame_start_time_west_sector ARRAY<LONG>, latitude_east_sector ARRAY<DOUBLE>, "
              "radiance_east_sector ARRAY<DOUBLE>, frame_start_time_east_sector ARRAY<LONG>")
    rows = [("g1", [1.0, float("nan"), 3.0], [10.0, None, 30.0], [1, 2, 3, 4], None, None, None),
            ("g2", [], [], [1], None, [5.0], [1, 2])]
    df = spark.createDataFrame(rows, schema)
    ev = explode_event_chunks(df, ("west", "east")).collect()
    got = [(r.granule_name, r.sector, r.position, r.latitude, r.radiance) for r in ev]
    assert got[0] == ("g1", "west", 0, 1.0, 10.0)
    assert math.isnan(got[1][3]) and got[1][4] is None
    assert got[2] == ("g1", "west", 2, 3.0, 30.0)
    assert got[3] == ("g2", "east", 0, None, 5.0)
    assert len(got) == 4


def test_lut_points_table_is_shared_geometry(spark):
    assert shared_geometry(read_table(spark, data_dir("sf0.001"), "lut_points"))


def test_multi_pass_nearest_search_is_exact(spark):
    pts = _points(spark)
    spec = GridSpec(res=0.25, ny=40, nx=40, north=50.0, west=0.0)
    one = {(r.iy, r.ix): r.source_id for r in nearest_source_map(pts, spec, 50_000.0, radii=(50_000.0,)).collect()}
    many = {(r.iy, r.ix): r.source_id
            for r in nearest_source_map(pts, spec, 50_000.0, radii=(8_000.0, 20_000.0)).collect()}
    assert one == many
    full = nearest_source_map(pts, spec, 50_000.0, include_uncovered=True, radii=(10_000.0,)).collect()
    assert len(full) == 1600 and sum(r.source_id is not None for r in full) == len(one)


def test_search_radii_follow_point_density():
    from flashgrid.operators.regrid import search_radii

    assert search_radii(16_500, 50_000.0) == (50_000.0,)
    dense = search_radii(5_000_000, 50_000.0)
    assert len(dense) == 2 and dense[0] < 20_000.0 and dense[1] == 50_000.0


def test_a_large_lut_is_looked_up_in_tiles_without_shuffling_observations(spark):
    spec = GridSpec(res=0.25, ny=40, nx=40, north=50.0, west=0.0)
    lut = _lut(spark).where("month IN (6, 7, 8)")
    # The limit is below the size of all points and above that of the grid's tiles.
    points = lut.where("month = 7").count()
    limit = spec.cells * 8 * 10 + 1
    assert points * SOURCE_BYTES > limit
    model = build_correction_model(lut, spec, months=(6, 7, 8), broadcast_limit_bytes=limit)
    assert model.tiles is not None
    obs = _obs(spark).withColumn("flash_time", F.col("flash_time") + F.pmod("flash_id", F.lit(9)) * 86_400_000_000_000)
    got = lookup_shifts(obs, model, time_ns="flash_time")
    want = lookup_shifts(obs, build_correction_model(_lut(spark), spec), time_ns="flash_time")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert plan.count("BroadcastHashJoin") == 1 and "hashpartitioning" not in plan
