"""Reference SQL (DuckDB dialect) stating what several jobs return, used by the tests.

Each constant is a self-contained query over the input tables registered as views
under their table names.  The correction is restated independently of the Spark
plan: the nearest look-up point of every needed grid cell is found by brute
force (every cell against every point), not by the cube join the jobs use.
"""

from __future__ import annotations

def _f(x: str) -> str:
    """Finite value or NULL.

    The test goes through text because DuckDB may fold ``isnan`` to false using
    Parquet column statistics, which do not record NaN.
    """
    return f"(CASE WHEN CAST({x} AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE {x} END)"


def _corrected_ctes(obs: str) -> str:
    """CTEs ending in ``corr``: the rows of ``obs`` (with ``raw``, ``la``, ``lo``) looked up and corrected."""
    return f"""
obs AS ({obs}),
lut_pos AS (SELECT source_id, min(lat) AS lat, min(lon) AS lon FROM lut_points GROUP BY source_id),
lut_val AS (
  SELECT DISTINCT month, source_id,
    {_f('new_lat_ice')} - lat AS dlat, {_f('new_lon_ice')} - lon AS dlon, {_f('temporal_shift')} AS dtime_ms
  FROM lut_points
),
keyed AS (
  SELECT o.*,
    CASE WHEN la IS NULL OR lo IS NULL THEN NULL
         ELSE CAST(least(greatest(ceil((90 - la) / 0.125 - 0.5), 0), 1439) AS INTEGER) END AS iy,
    CASE WHEN la IS NULL OR lo IS NULL THEN NULL
         ELSE CAST(least(greatest(floor((lo + 90) / 0.125 + 0.5), 0), 1439) AS INTEGER) END AS ix,
    CAST(DATE '1970-01-01' + CAST(raw // 86400000000000 AS INTEGER) AS DATE) AS d
  FROM obs o
),
need AS (SELECT DISTINCT iy, ix FROM keyed WHERE iy IS NOT NULL),
centre AS (
  SELECT iy, ix, radians(90 - 0.125 * iy - 0.0625) AS phi, radians(-90 + 0.125 * ix + 0.0625) AS lam FROM need
),
src AS (SELECT source_id, radians(lat) AS phi, radians(lon) AS lam FROM lut_pos),
cand AS (
  SELECT c.iy, c.ix, s.source_id,
    power(6370997 * cos(c.phi) * cos(c.lam) - 6370997 * cos(s.phi) * cos(s.lam), 2)
    + power(6370997 * cos(c.phi) * sin(c.lam) - 6370997 * cos(s.phi) * sin(s.lam), 2)
    + power(6370997 * sin(c.phi) - 6370997 * sin(s.phi), 2) AS d2
  FROM centre c CROSS JOIN src s
),
nearest AS (
  SELECT iy, ix, source_id FROM (
    SELECT iy, ix, source_id, row_number() OVER (PARTITION BY iy, ix ORDER BY d2, source_id) AS rn
    FROM cand WHERE d2 <= 2500000000.0
  ) WHERE rn = 1
),
br AS (
  SELECT k.*,
    CASE WHEN day(d) < 15 THEN CAST(make_date(year(d), month(d), 15) - INTERVAL 1 MONTH AS DATE)
         ELSE make_date(year(d), month(d), 15) END AS a1,
    CASE WHEN day(d) > 15 THEN CAST(make_date(year(d), month(d), 15) + INTERVAL 1 MONTH AS DATE)
         ELSE make_date(year(d), month(d), 15) END AS a2
  FROM keyed k
),
br2 AS (
  SELECT *, month(a1) AS m1, month(a2) AS m2, date_diff('day', a1, d) AS el, date_diff('day', a1, a2) AS sp FROM br
),
shifted AS (
  SELECT b.*, n.source_id IS NOT NULL AS cov_raw,
    v1.dlat AS dlat1, v2.dlat AS dlat2, v1.dlon AS dlon1, v2.dlon AS dlon2, v1.dtime_ms AS dt1, v2.dtime_ms AS dt2
  FROM br2 b
  LEFT JOIN nearest n ON n.iy = b.iy AND n.ix = b.ix
  LEFT JOIN lut_val v1 ON v1.source_id = n.source_id AND v1.month = b.m1
  LEFT JOIN lut_val v2 ON v2.source_id = n.source_id AND v2.month = b.m2
),
looked AS (
  SELECT *,
    CASE WHEN iy IS NULL THEN NULL ELSE cov_raw END AS covered,
    CASE WHEN iy IS NULL THEN NULL WHEN NOT cov_raw THEN 0.0
         WHEN sp = 0 THEN dlat1 ELSE dlat1 + (dlat2 - dlat1) * el / sp END AS dlat,
    CASE WHEN iy IS NULL THEN NULL WHEN NOT cov_raw THEN 0.0
         WHEN sp = 0 THEN dlon1 ELSE dlon1 + (dlon2 - dlon1) * el / sp END AS dlon,
    CASE WHEN iy IS NULL THEN NULL WHEN NOT cov_raw THEN 0.0
         WHEN sp = 0 THEN dt1 ELSE dt1 + (dt2 - dt1) * el / sp END AS dtime_ms
  FROM shifted
),
corr AS (
  SELECT *, la + dlat AS clat, lo + dlon AS clon,
    raw - CAST(trunc(dtime_ms * 1000000.0) AS BIGINT) AS time_ns
  FROM looked
)"""


_FLASH_OBS = f"""
  SELECT *, flash_time AS raw, {_f('latitude')} AS la, {_f('longitude')} AS lo FROM flashes
  WHERE granule_name IN (
    SELECT file_name FROM li_files
    WHERE store = 'local' AND file_name LIKE '%BODY%' AND file_name LIKE '%LI-2-LFL-%')"""

_SPAN = "time_ns >= 1752451200000000000 AND time_ns < 1753056000000000000"
_DAY = "CAST(DATE '1970-01-01' + CAST({t} // 86400000000000 AS INTEGER) AS DATE)"

# Corrected flashes of the seven-day campaign, as the corrected store holds them.
CORRECTED_FLASH_ROWS = "WITH " + _corrected_ctes(_FLASH_OBS) + f""",
store AS (
  SELECT 'l2lfl' AS product, strftime({_DAY.format(t='time_ns')}, '%Y%m%d') AS period,
    flash_id, granule_name, time_ns, make_timestamp(time_ns // 1000) AS time,
    clat AS latitude, clon AS longitude, radiance, flash_duration, flash_footprint,
    number_of_groups, number_of_events, flash_filter_confidence
  FROM corr WHERE {_SPAN}
)
"""

CORRECT_FLASHES_TO_STORE_SQL = CORRECTED_FLASH_ROWS + "SELECT * FROM store"

def _bin(x: str, lo: float = -85.0, hi: float = 85.0, reso: float = 1.0) -> str:
    """Bin index over [lo, hi] with the last bin closed; NULL outside or missing."""
    n = int(round((hi - lo) / reso))
    return (f"(CASE WHEN {x} IS NULL OR {x} < {lo} OR {x} > {hi} THEN NULL "
            f"WHEN {x} = {hi} THEN {n - 1} ELSE CAST(floor(({x} - ({lo})) / {reso}) AS INTEGER) END)")


ACCUMULATION_MAP_TOTALS_SQL = CORRECTED_FLASH_ROWS + f""",
binned AS (SELECT {_bin('latitude')} AS ky, {_bin('longitude')} AS kx FROM store),
counts AS (SELECT ky, kx, count(*) AS total FROM binned WHERE ky IS NOT NULL AND kx IS NOT NULL GROUP BY ky, kx),
cells AS (SELECT a.k AS ky, b.k AS kx FROM range(170) a(k) CROSS JOIN range(170) b(k))
SELECT -85 + c.ky + 0.5 AS latitude, -85 + c.kx + 0.5 AS longitude, CAST(coalesce(total, 0) AS BIGINT) AS total
FROM cells c LEFT JOIN counts USING (ky, kx)
"""

DAILY_FLASH_TOTALS_GRID_SQL = CORRECTED_FLASH_ROWS + f""",
binned AS (SELECT {_DAY.format(t='time_ns')} AS day, {_bin('latitude')} AS ky, {_bin('longitude')} AS kx FROM store)
SELECT day, -85 + ky + 0.5 AS latitude, -85 + kx + 0.5 AS longitude, CAST(count(*) AS BIGINT) AS total
FROM binned WHERE ky IS NOT NULL AND kx IS NOT NULL GROUP BY day, ky, kx
"""

DIURNAL_CYCLE_BY_CELL_SQL = CORRECTED_FLASH_ROWS + f""",
binned AS (
  SELECT {_bin('latitude', reso=5.0)} AS ky, {_bin('longitude', reso=5.0)} AS kx,
    CAST((time_ns % 86400000000000) // 3600000000000 AS INTEGER) AS hour
  FROM store)
SELECT -85 + 5 * ky + 2.5 AS latitude, -85 + 5 * kx + 2.5 AS longitude, hour, CAST(count(*) AS BIGINT) AS total
FROM binned WHERE ky IS NOT NULL AND kx IS NOT NULL GROUP BY ky, kx, hour
"""

FLASH_DENSITY_PER_KM2_SQL = CORRECTED_FLASH_ROWS + f""",
binned AS (SELECT {_bin('latitude')} AS ky, {_bin('longitude')} AS kx FROM store),
t AS (
  SELECT -85 + ky + 0.5 AS latitude, -85 + kx + 0.5 AS longitude, CAST(count(*) AS BIGINT) AS total
  FROM binned WHERE ky IS NOT NULL AND kx IS NOT NULL GROUP BY ky, kx)
SELECT latitude, longitude, total,
  6371.0 * 6371.0 * pi() / 180.0 * abs(sin(radians(latitude + 0.5)) - sin(radians(latitude - 0.5))) AS area_km2,
  total / (6371.0 * 6371.0 * pi() / 180.0 * abs(sin(radians(latitude + 0.5)) - sin(radians(latitude - 0.5)))) / 7.0
    AS density
FROM t
"""

HOURLY_LOCATION_MAP_SQL = CORRECTED_FLASH_ROWS + """
SELECT flash_id, time_ns, latitude, longitude,
  CAST((time_ns % 86400000000000) // 3600000000000 AS INTEGER) AS hour
FROM store
"""

FILTER_LATLON_BOX_SQL = CORRECTED_FLASH_ROWS + """
SELECT * FROM store WHERE latitude BETWEEN 5 AND 20 AND longitude BETWEEN 0 AND 15
"""

TOP_FLASH_CELLS_SQL = CORRECTED_FLASH_ROWS + """,
cells AS (
  SELECT CAST(floor(latitude / 0.25) AS BIGINT) AS cy, CAST(floor(longitude / 0.25) AS BIGINT) AS cx,
    count(*) AS total
  FROM store WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (ORDER BY total DESC, cy, cx) AS rank FROM cells)
SELECT CAST(rank AS INTEGER) AS rank, cy * 0.25 AS south, cx * 0.25 AS west, CAST(total AS BIGINT) AS total
FROM ranked WHERE rank <= 20
"""

LIGHTNING_JUMP_CELLS_SQL = CORRECTED_FLASH_ROWS + """,
counts AS (
  SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
    time_ns // 600000000000 AS cycle, count(*) AS flashes
  FROM store WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3),
prev AS (
  SELECT c.*, coalesce((SELECT sum(p.flashes) FROM counts p WHERE p.lat_cell = c.lat_cell
    AND p.lon_cell = c.lon_cell AND p.cycle BETWEEN c.cycle - 3 AND c.cycle - 1), 0) / 3.0 AS previous_mean
  FROM counts c)
SELECT lat_cell, lon_cell, make_timestamp(cycle * 600000000) AS cycle_start, CAST(flashes AS BIGINT) AS flashes,
  previous_mean
FROM prev WHERE flashes >= 10 AND flashes >= 3 * previous_mean
"""

# Every flashes row looked up, without selection or period filter.
_ALL_FLASHES = "WITH " + _corrected_ctes(
    f"SELECT *, flash_time AS raw, {_f('latitude')} AS la, {_f('longitude')} AS lo FROM flashes"
)

LOOKUP_SHIFTS_SQL = _ALL_FLASHES + """
SELECT flash_id, flash_time, la AS latitude, lo AS longitude, iy, ix, covered, dlat, dlon, dtime_ms FROM corr
"""

DAY_BOUNDARY_SHIFTED_ROWS_SQL = _ALL_FLASHES + f"""
SELECT flash_id, granule_name, raw AS raw_time_ns, time_ns, {_DAY.format(t='raw')} AS raw_day,
  {_DAY.format(t='time_ns')} AS day
FROM corr WHERE time_ns IS NOT NULL AND {_DAY.format(t='time_ns')} < {_DAY.format(t='raw')}
"""

RAW_VS_CORRECTED_CELL_MIGRATION_SQL = _ALL_FLASHES + """
SELECT CAST(floor(la) AS INTEGER) AS lat_cell, CAST(floor(lo) AS INTEGER) AS lon_cell, count(*) AS n_rows,
  CAST(sum(CASE WHEN floor(la) <> floor(clat) OR floor(lo) <> floor(clon) THEN 1 ELSE 0 END) AS BIGINT) AS moved
FROM corr WHERE la IS NOT NULL AND lo IS NOT NULL AND clat IS NOT NULL AND clon IS NOT NULL
GROUP BY 1, 2
"""

PARALLAX_DISPLACEMENT_STATS_SQL = _ALL_FLASHES + """,
d AS (
  SELECT CAST(10 * floor(la / 10) AS INTEGER) AS band,
    2 * 6371.0 * asin(least(1.0, sqrt(power(sin((radians(clat) - radians(la)) / 2), 2)
      + cos(radians(la)) * cos(radians(clat)) * power(sin((radians(clon) - radians(lo)) / 2), 2)))) AS km
  FROM corr WHERE la IS NOT NULL AND lo IS NOT NULL AND dlat IS NOT NULL AND dlon IS NOT NULL)
SELECT band, count(*) AS n_rows, avg(km) AS mean_km, max(km) AS max_km FROM d GROUP BY band
"""

_EVENTS_ALL = "WITH " + _corrected_ctes(
    f"SELECT *, epoch_time + time_offset AS raw, {_f('latitude')} AS la, {_f('longitude')} AS lo FROM flash_events"
)

TRAVEL_TIME_STATS_BY_SECTOR_SQL = _EVENTS_ALL + """
SELECT sector, count(*) AS n_rows, min(dtime_ms) AS min_ms, avg(dtime_ms) AS mean_ms, max(dtime_ms) AS max_ms
FROM corr WHERE covered AND dtime_ms IS NOT NULL GROUP BY sector
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH x AS (
  SELECT 'flashes' AS source_table, granule_name, sum(c) AS n_rows, count(*) AS distinct_rows FROM
    (SELECT *, count(*) AS c FROM flashes GROUP BY ALL) GROUP BY granule_name
  UNION ALL
  SELECT 'lightning_groups', granule_name, sum(c), count(*) FROM
    (SELECT *, count(*) AS c FROM lightning_groups GROUP BY ALL) GROUP BY granule_name
  UNION ALL
  SELECT 'flash_events', granule_name, sum(c), count(*) FROM
    (SELECT *, count(*) AS c FROM flash_events GROUP BY ALL) GROUP BY granule_name)
SELECT source_table, granule_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  CAST(n_rows - distinct_rows AS BIGINT) AS extra_copies
FROM x WHERE n_rows > distinct_rows
"""

_START_NS = ("(epoch_us(strptime(list_filter(regexp_extract_all(granule_name, '[0-9]+'), "
             "lambda x: length(x) = 14)[2], '%Y%m%d%H%M%S')) * 1000)")

LATE_ROWS_REPORT_SQL = f"""
WITH t AS (
  SELECT 'flashes' AS source_table, granule_name, flash_time AS t, {_START_NS} AS s FROM flashes
  UNION ALL SELECT 'lightning_groups', granule_name, group_time, {_START_NS} FROM lightning_groups
  UNION ALL SELECT 'flash_events', granule_name, epoch_time + time_offset, {_START_NS} FROM flash_events)
SELECT source_table, granule_name, count(*) AS late_rows, max(s - t) AS max_lead_ns
FROM t WHERE t < s GROUP BY source_table, granule_name
"""

EVENTS_PER_FLASH_DISTRIBUTION_SQL = """
SELECT events, count(*) AS flashes FROM
  (SELECT flash_id, count(DISTINCT event_id) AS events FROM flash_events GROUP BY flash_id)
GROUP BY events
"""

EVENTS_SEEN_BY_TWO_CAMERAS_SQL = """
SELECT group_id, CAST(count(DISTINCT sector) AS INTEGER) AS sectors, count(DISTINCT event_id) AS events
FROM flash_events GROUP BY group_id HAVING count(DISTINCT sector) > 1
"""

FLASH_DURATION_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN flash_duration >= 1000 THEN 1000 ELSE 50 * (flash_duration // 50) END AS INTEGER) AS bucket_ms,
  count(*) AS flashes
FROM (SELECT flash_id, min(flash_duration) AS flash_duration FROM flashes GROUP BY flash_id)
GROUP BY 1
"""

FLASH_EXTENT_FROM_GROUPS_SQL = f"""
SELECT flash_id, count(DISTINCT group_id) AS groups, min(group_time) AS first_time_ns, max(group_time) AS last_time_ns,
  min({_f('latitude')}) AS min_lat, max({_f('latitude')}) AS max_lat,
  min({_f('longitude')}) AS min_lon, max({_f('longitude')}) AS max_lon
FROM lightning_groups GROUP BY flash_id
"""

FLASH_GROUP_CONSISTENCY_SQL = """
WITH d AS (SELECT flash_id, min(number_of_groups) AS declared FROM flashes GROUP BY flash_id),
f AS (SELECT flash_id, count(DISTINCT group_id) AS found FROM lightning_groups GROUP BY flash_id)
SELECT d.flash_id, declared, CAST(coalesce(found, 0) AS BIGINT) AS found
FROM d LEFT JOIN f USING (flash_id) WHERE declared IS DISTINCT FROM coalesce(found, 0)
"""

GROUP_EVENT_CONSISTENCY_SQL = """
WITH d AS (SELECT group_id, min(number_of_events) AS declared FROM lightning_groups GROUP BY group_id),
f AS (SELECT group_id, count(DISTINCT event_id) AS found FROM flash_events GROUP BY group_id)
SELECT d.group_id, declared, CAST(coalesce(found, 0) AS BIGINT) AS found
FROM d LEFT JOIN f USING (group_id) WHERE declared IS DISTINCT FROM coalesce(found, 0)
"""

FLASH_GROUP_TIME_ALIGNMENT_SQL = """
WITH f AS (SELECT flash_id, min(flash_time) AS flash_time FROM flashes GROUP BY flash_id),
g AS (SELECT flash_id, min(group_time) AS first_group_time FROM lightning_groups GROUP BY flash_id)
SELECT flash_id, flash_time, first_group_time, flash_time - first_group_time AS difference_ns
FROM f JOIN g USING (flash_id) WHERE flash_time <> first_group_time
"""

FLASH_RADIANCE_CHECK_SQL = """
WITH f AS (SELECT flash_id, min(radiance) AS radiance FROM flashes WHERE radiance IS NOT NULL GROUP BY flash_id),
g AS (SELECT flash_id, sum(radiance) AS group_sum, count(*) AS groups_found FROM
  (SELECT group_id, min(flash_id) AS flash_id, min(radiance) AS radiance FROM lightning_groups GROUP BY group_id)
  GROUP BY flash_id)
SELECT flash_id, radiance, group_sum, groups_found FROM f JOIN g USING (flash_id)
WHERE abs(radiance - group_sum) > 0.001 * greatest(abs(group_sum), 1.0)
"""

ORPHAN_GROUPS_SQL = """
SELECT group_id, min(flash_id) AS flash_id, min(granule_name) AS granule_name FROM lightning_groups
WHERE flash_id NOT IN (SELECT flash_id FROM flashes) GROUP BY group_id
"""

ORPHAN_EVENTS_SQL = """
SELECT event_id, min(group_id) AS group_id, min(flash_id) AS flash_id,
  bool_or(group_id NOT IN (SELECT group_id FROM lightning_groups)) AS missing_group,
  bool_or(flash_id NOT IN (SELECT flash_id FROM flashes)) AS missing_flash
FROM flash_events
WHERE group_id NOT IN (SELECT group_id FROM lightning_groups) OR flash_id NOT IN (SELECT flash_id FROM flashes)
GROUP BY event_id
"""

SECTOR_EVENT_SUMMARY_SQL = """
SELECT sector, count(*) AS n_rows, count(DISTINCT event_id) AS events, min(epoch_time + time_offset) AS first_time_ns,
  max(epoch_time + time_offset) AS last_time_ns,
  count(DISTINCT (central_pixel_detector_row, central_pixel_detector_column)) AS pixels
FROM flash_events GROUP BY sector
"""

MONTH_BRACKET_SQL = f"""
WITH d AS (SELECT DISTINCT {_DAY.format(t='flash_time')} AS date FROM flashes),
a AS (
  SELECT date,
    CASE WHEN day(date) < 15 THEN CAST(make_date(year(date), month(date), 15) - INTERVAL 1 MONTH AS DATE)
         ELSE make_date(year(date), month(date), 15) END AS a1,
    CASE WHEN day(date) > 15 THEN CAST(make_date(year(date), month(date), 15) + INTERVAL 1 MONTH AS DATE)
         ELSE make_date(year(date), month(date), 15) END AS a2
  FROM d)
SELECT date, CAST(month(a1) AS INTEGER) AS month1, CAST(month(a2) AS INTEGER) AS month2,
  CAST(date_diff('day', a1, date) AS INTEGER) AS elapsed_days, CAST(date_diff('day', a1, a2) AS INTEGER) AS span_days,
  CASE WHEN date_diff('day', a1, a2) = 0 THEN 0.0
       ELSE date_diff('day', a1, date) / date_diff('day', a1, a2) END AS weight
FROM a
"""

LUT_MONTH_GEOMETRY_CHECK_SQL = f"""
SELECT source_id, CAST(count(DISTINCT month) AS INTEGER) AS months, count(*) AS n_rows,
  CAST(count(DISTINCT (coalesce(CAST({_f('lat')} AS VARCHAR), 'NaN'),
                       coalesce(CAST({_f('lon')} AS VARCHAR), 'NaN'))) AS INTEGER) AS position_variants,
  count(DISTINCT month) = 12 AND count(*) = 12 AND count(DISTINCT (lat, lon)) = 1 AS same
FROM lut_points GROUP BY source_id
"""

INTERPOLATE_LUT_FOR_DATE_SQL = f"""
WITH v AS (
  SELECT month, source_id, lat, lon, {_f('new_lat_ice')} - lat AS dlat, {_f('new_lon_ice')} - lon AS dlon,
    {_f('temporal_shift')} AS dtime_ms FROM lut_points)
SELECT a.source_id, a.lat, a.lon, a.dlat + (b.dlat - a.dlat) * 3 / 31 AS dlat,
  a.dlon + (b.dlon - a.dlon) * 3 / 31 AS dlon, a.dtime_ms + (b.dtime_ms - a.dtime_ms) * 3 / 31 AS dtime_ms
FROM v a LEFT JOIN v b ON b.source_id = a.source_id AND b.month = 8
WHERE a.month = 7
"""

def _events_sql() -> str:
    """Raw event chunks flattened per camera (DuckDB unnests the per-event lists in step)."""
    parts = []
    for s in ("west", "north", "east", "south"):
        def v(n: str, s: str = s) -> str:
            return f"unnest({n}_{s}_sector)"
        parts.append(f"""
  SELECT granule_name, '{s}' AS sector, {v('integration_start_time')} AS integration_start_time,
    {v('integration_frame_index')} AS integration_frame_index, {v('central_pixel_detector_row')} AS r,
    {v('central_pixel_detector_column')} AS c,
    {v('preprocessing_filter_probability')} AS p1, {v('rts_noise_filter_probability')} AS p2,
    {v('ghost_noise_filter_probability')} AS p3, {v('hybrid_filter_probability')} AS p4,
    {v('jitter_noise_filter_probability')} AS p5, {v('stc_filter_probability')} AS p6
  FROM le_chunks""")
    return "WITH ev AS (" + "\n  UNION ALL".join(parts) + """),
evt AS (SELECT *, integration_start_time + (integration_frame_index + 1) * 1000000 AS time_ns,
  coalesce(p1 = 0 AND p2 = 0 AND p3 = 0 AND p4 = 0 AND p5 = 0 AND p6 = 0, false) AS ok FROM ev)
"""


DETECTOR_BLOCK_COUNTS_SQL = _events_sql() + """
SELECT sector, CAST(r // 100 AS INTEGER) AS block_row, CAST(c // 100 AS INTEGER) AS block_col, count(*) AS events
FROM evt WHERE ok GROUP BY 1, 2, 3
"""

L1B_PASS_RATE_BY_HOUR_SQL = _events_sql() + """
SELECT sector, CAST((time_ns % 86400000000000) // 3600000000000 AS INTEGER) AS hour, count(*) AS events,
  CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS passed,
  sum(CASE WHEN ok THEN 1 ELSE 0 END) / count(*) AS pass_rate
FROM evt GROUP BY 1, 2
"""

_EVENT_OBS = f"""
  SELECT * EXCLUDE (epoch_time, time_offset), epoch_time + time_offset AS raw,
    {_f('latitude')} AS la, {_f('longitude')} AS lo FROM flash_events
  WHERE granule_name IN (
    SELECT file_name FROM li_files
    WHERE store = 'local' AND file_name LIKE '%BODY%' AND file_name LIKE '%LI-2-LEF-%')"""

_GROUP_OBS = f"""
  SELECT *, group_time AS raw, {_f('latitude')} AS la, {_f('longitude')} AS lo FROM lightning_groups
  WHERE granule_name IN (
    SELECT file_name FROM li_files
    WHERE store = 'local' AND file_name LIKE '%BODY%' AND file_name LIKE '%LI-2-LGR-%')"""

# Corrected events in flashes of the campaign, as the corrected store holds them.
CORRECTED_EVENT_ROWS = "WITH " + _corrected_ctes(_EVENT_OBS) + f""",
store AS (
  SELECT 'l2lef' AS product, strftime({_DAY.format(t='time_ns')}, '%Y%m%d') AS period,
    event_id, granule_name, sector, time_ns, make_timestamp(time_ns // 1000) AS time,
    clat AS latitude, clon AS longitude, radiance, central_pixel_detector_row, central_pixel_detector_column,
    group_id, flash_id
  FROM corr WHERE {_SPAN}
)
"""

CORRECT_FLASH_EVENTS_TO_STORE_SQL = CORRECTED_EVENT_ROWS + "SELECT * FROM store"

FILTER_DETECTOR_BOX_SQL = CORRECTED_EVENT_ROWS + """
SELECT * FROM store
WHERE central_pixel_detector_row BETWEEN 600 AND 620 AND central_pixel_detector_column BETWEEN 400 AND 430
"""


def _store_times(product: str, obs: str) -> str:
    return (f"(WITH {_corrected_ctes(obs)} SELECT '{product}' AS product, time_ns FROM corr WHERE {_SPAN})")


OBSERVATION_SUMMARY_BY_HOUR_SQL = f"""
WITH t AS (
  SELECT * FROM {_store_times('l2lfl', _FLASH_OBS)}
  UNION ALL SELECT * FROM {_store_times('l2lgr', _GROUP_OBS)}
  UNION ALL SELECT * FROM {_store_times('l2lef', _EVENT_OBS)})
SELECT product, CAST((time_ns % 86400000000000) // 3600000000000 AS INTEGER) AS hour, count(*) AS n_rows,
  min(time_ns) AS first_time_ns, max(time_ns) AS last_time_ns
FROM t GROUP BY 1, 2
"""


def _coverage(product: str, table: str, raw: str) -> str:
    obs = f"SELECT {raw} AS raw, {_f('latitude')} AS la, {_f('longitude')} AS lo FROM {table}"
    return f"""(WITH {_corrected_ctes(obs)}
  SELECT '{product}' AS product, count(*) AS n_rows,
    CAST(sum(CASE WHEN iy IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_position,
    CAST(sum(CASE WHEN covered = false THEN 1 ELSE 0 END) AS BIGINT) AS uncovered,
    CAST(sum(CASE WHEN covered AND (dlat IS NULL OR dlon IS NULL OR dtime_ms IS NULL) THEN 1 ELSE 0 END) AS BIGINT)
      AS missing_shift
  FROM corr)"""


CORRECTION_COVERAGE_REPORT_SQL = f"""
WITH c AS (
  SELECT * FROM {_coverage('l2lfl', 'flashes', 'flash_time')}
  UNION ALL SELECT * FROM {_coverage('l2lgr', 'lightning_groups', 'group_time')}
  UNION ALL SELECT * FROM {_coverage('l2lef', 'flash_events', 'epoch_time + time_offset')})
SELECT product, n_rows, no_position, uncovered, missing_shift,
  n_rows - no_position - uncovered - missing_shift AS corrected
FROM c
"""

_FILTERS = ("preprocessing", "rts_noise", "ghost_noise", "hybrid", "jitter_noise", "stc")

NOISE_FILTER_RATES_SQL = _events_sql() + ",\nlong AS (" + "\n  UNION ALL".join(
    f"\n  SELECT sector, '{name}' AS filter, p{i + 1} AS p FROM evt" for i, name in enumerate(_FILTERS)
) + f""")
SELECT sector, filter, count(*) AS events,
  CAST(sum(CASE WHEN {_f('p')} > 0 THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
  CAST(sum(CASE WHEN {_f('p')} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing,
  sum(CASE WHEN {_f('p')} > 0 THEN 1 ELSE 0 END) / count(*) AS share
FROM long GROUP BY 1, 2
"""

RECORD_LENGTH_AMBIGUITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT granule_name, '{s}' AS sector, CAST(len(latitude_{s}_sector) AS INTEGER) AS events FROM le_chunks
WHERE latitude_{s}_sector IS NOT NULL AND frame_start_time_{s}_sector IS NOT NULL
  AND len(latitude_{s}_sector) = len(frame_start_time_{s}_sector)"""
    for s in ("west", "north", "east", "south")
)


_STAMPS = "list_filter(regexp_extract_all(file_name, '[0-9]+'), lambda x: length(x) = 14)"

_LOCAL_BODIES = rf"""
parsed AS (
  SELECT file_name,
    regexp_extract(file_name, '^[^+]*\+(.*?)--', 1) AS product,
    try_strptime({_STAMPS}[1], '%Y%m%d%H%M%S') AS created,
    try_strptime({_STAMPS}[2], '%Y%m%d%H%M%S') AS start,
    try_strptime({_STAMPS}[3], '%Y%m%d%H%M%S') AS "end",
    CASE WHEN regexp_matches(file_name, '_([0-9]{{4}})_([0-9]{{4}})(\.nc)?$')
         THEN CAST(regexp_extract(file_name, '_([0-9]{{4}})_([0-9]{{4}})(\.nc)?$', 1) AS INTEGER) END AS counter
  FROM li_files
  WHERE store = 'local' AND contains(file_name, 'BODY') AND contains(file_name, '--')),
bodies AS (
  SELECT * FROM parsed
  WHERE created IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL AND counter IS NOT NULL)"""

SELECT_GRANULES_SQL = "WITH " + _LOCAL_BODIES + """
SELECT DISTINCT file_name, start, "end" FROM bodies
WHERE contains(file_name, 'LI-2-LFL-')
  AND start <= TIMESTAMP '2025-07-15 00:00:00' AND "end" >= TIMESTAMP '2025-07-14 00:00:00'
"""

GRANULE_COMPLETENESS_SQL = "WITH " + _LOCAL_BODIES + """,
valid AS (SELECT * FROM bodies WHERE product IN ('LI-2-LFL', 'LI-2-LGR', 'LI-2-LEF', 'LI-1B-LE')),
found AS (
  SELECT product, CAST(start AS DATE) AS day, count(DISTINCT counter) AS present, count(DISTINCT file_name) AS files
  FROM valid GROUP BY 1, 2),
grid AS (
  SELECT p.product, CAST(DATE '2025-07-14' + CAST(d.i AS INTEGER) AS DATE) AS day
  FROM (VALUES ('LI-2-LFL'), ('LI-2-LGR'), ('LI-2-LEF'), ('LI-1B-LE')) p(product), range(7) d(i))
SELECT g.product, g.day, CAST(coalesce(present, 0) AS INTEGER) AS cycles_present,
  CAST(144 - coalesce(present, 0) AS INTEGER) AS cycles_missing, CAST(coalesce(files, 0) AS BIGINT) AS files
FROM grid g LEFT JOIN found f ON f.product = g.product AND f.day = g.day
"""


REFERENCE_SQL = {
    "accumulation_map_totals": ACCUMULATION_MAP_TOTALS_SQL,
    "correct_flash_events_to_store": CORRECT_FLASH_EVENTS_TO_STORE_SQL,
    "correct_flashes_to_store": CORRECT_FLASHES_TO_STORE_SQL,
    "correction_coverage_report": CORRECTION_COVERAGE_REPORT_SQL,
    "daily_flash_totals_grid": DAILY_FLASH_TOTALS_GRID_SQL,
    "day_boundary_shifted_rows": DAY_BOUNDARY_SHIFTED_ROWS_SQL,
    "diurnal_cycle_by_cell": DIURNAL_CYCLE_BY_CELL_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "events_per_flash_distribution": EVENTS_PER_FLASH_DISTRIBUTION_SQL,
    "events_seen_by_two_cameras": EVENTS_SEEN_BY_TWO_CAMERAS_SQL,
    "filter_detector_box": FILTER_DETECTOR_BOX_SQL,
    "filter_latlon_box": FILTER_LATLON_BOX_SQL,
    "flash_density_per_km2": FLASH_DENSITY_PER_KM2_SQL,
    "flash_duration_histogram": FLASH_DURATION_HISTOGRAM_SQL,
    "flash_extent_from_groups": FLASH_EXTENT_FROM_GROUPS_SQL,
    "flash_group_consistency": FLASH_GROUP_CONSISTENCY_SQL,
    "flash_group_time_alignment": FLASH_GROUP_TIME_ALIGNMENT_SQL,
    "flash_radiance_check": FLASH_RADIANCE_CHECK_SQL,
    "group_event_consistency": GROUP_EVENT_CONSISTENCY_SQL,
    "hourly_location_map": HOURLY_LOCATION_MAP_SQL,
    "interpolate_lut_for_date": INTERPOLATE_LUT_FOR_DATE_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "lightning_jump_cells": LIGHTNING_JUMP_CELLS_SQL,
    "lookup_shifts": LOOKUP_SHIFTS_SQL,
    "lut_month_geometry_check": LUT_MONTH_GEOMETRY_CHECK_SQL,
    "month_bracket": MONTH_BRACKET_SQL,
    "observation_summary_by_hour": OBSERVATION_SUMMARY_BY_HOUR_SQL,
    "orphan_events": ORPHAN_EVENTS_SQL,
    "orphan_groups": ORPHAN_GROUPS_SQL,
    "parallax_displacement_stats": PARALLAX_DISPLACEMENT_STATS_SQL,
    "raw_vs_corrected_cell_migration": RAW_VS_CORRECTED_CELL_MIGRATION_SQL,
    "sector_event_summary": SECTOR_EVENT_SUMMARY_SQL,
    "top_flash_cells": TOP_FLASH_CELLS_SQL,
    "travel_time_stats_by_sector": TRAVEL_TIME_STATS_BY_SECTOR_SQL,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return dict(REFERENCE_SQL)
