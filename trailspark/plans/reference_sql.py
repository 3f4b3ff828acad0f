"""Reference SQL for the point pipeline and its reports, written for DuckDB.

These statements restate, in plain SQL over the dataset tables
(``track_points``, ``activity_types``, ``gpx_files`` registered as views),
what the Spark queries compute.  They are an independent check used by the
tests: whole-series windows instead of bucketed ones, joins instead of plan
literals, and no shared code with the Spark implementation.
"""

# Loading: path and type rules, stray-text filter, sensors out of the struct.
_LOADED = r"""
loaded AS (
  SELECT tp.file_path,
         regexp_extract(tp.file_path, '^gpx/([A-Za-z0-9_-]+)/([^/]+)$', 1) AS athlete,
         t.activity_type,
         tp.time, tp.lat, tp.lon, tp.ele,
         tp.extensions.track_point_extension.atemp AS atemp,
         tp.extensions.track_point_extension.cad AS cad,
         tp.extensions.track_point_extension.hr AS hr,
         t.rest_speed_kmh
  FROM track_points tp
  JOIN activity_types t
    ON t.loaded_by_default
   AND regexp_full_match(tp.file_path, '^gpx/[A-Za-z0-9_-]+/[^/]+$')
   AND suffix(tp.file_path, t.activity_type || '.gpx')
  WHERE tp.extensions.track_point_extension.value IS NULL
)"""

# Time text to whole epoch seconds (NULL when unusable).
_EPOCH = r"""
CASE WHEN regexp_full_match(regexp_replace({t}, '^\s+|\s+$', '', 'g'),
                            '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})')
     THEN CAST(epoch(try_strptime(substr(regexp_replace({t}, '^\s+|\s+$', '', 'g'), 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT)
          - CASE WHEN right(regexp_replace({t}, '^\s+|\s+$', '', 'g'), 1) = 'Z' THEN 0
                 ELSE (CASE WHEN substr(right(regexp_replace({t}, '^\s+|\s+$', '', 'g'), 6), 1, 1) = '+' THEN 1 ELSE -1 END)
                      * (CAST(substr(right(regexp_replace({t}, '^\s+|\s+$', '', 'g'), 5), 1, 2) AS BIGINT) * 3600
                         + CAST(right(regexp_replace({t}, '^\s+|\s+$', '', 'g'), 2) AS BIGINT) * 60)
            END
END"""

_ORDER = (
    "epoch_s ASC NULLS FIRST, file_path ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST, "
    "ele ASC NULLS FIRST, atemp ASC NULLS FIRST, cad ASC NULLS FIRST, hr ASC NULLS FIRST, time ASC NULLS FIRST"
)

_HAVERSINE = r"""
coalesce(6371000.0 * 2 * atan2(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END),
                               sqrt(1 - CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)), 0.0)"""

_A = (
    "(sin(coalesce(radians(lat) - radians({plat}), 0.0) / 2) * sin(coalesce(radians(lat) - radians({plat}), 0.0) / 2)"
    " + cos(radians(lat)) * cos(radians({plat}))"
    " * sin(coalesce(radians(lon) - radians({plon}), 0.0) / 2) * sin(coalesce(radians(lon) - radians({plon}), 0.0) / 2))"
)


def _dist(plat: str, plon: str) -> str:
    return _HAVERSINE.format(a=_A.format(plat=plat, plon=plon))


_PIPELINE_CTES = (
    "WITH "
    + _LOADED
    + f""",
timed AS (
  SELECT *, {_EPOCH.format(t='time')} AS epoch_s FROM loaded
),
timed_ok AS (SELECT * FROM timed WHERE epoch_s IS NOT NULL),
prev1 AS (
  SELECT *,
         lag(epoch_s) OVER w AS pe1, lag(lat) OVER w AS plat1, lag(lon) OVER w AS plon1
  FROM timed_ok
  WINDOW w AS (PARTITION BY athlete, activity_type ORDER BY {_ORDER})
),
pass1 AS (
  SELECT *, epoch_s - pe1 AS dt1, radians(plat1) AS prev_lat_rad, radians(plon1) AS prev_lon_rad,
         coalesce(radians(lat) - radians(plat1), 0.0) AS dlat_rad,
         coalesce(radians(lon) - radians(plon1), 0.0) AS dlon_rad,
         {_dist('plat1', 'plon1')} AS d1
  FROM prev1
),
speed1 AS (
  SELECT *, coalesce(3.6 * d1 / nullif(dt1, 0), 0.0) AS v1 FROM pass1
),
kept AS (
  SELECT * EXCLUDE (pe1, plat1, plon1) FROM speed1 WHERE rest_speed_kmh IS NULL OR v1 >= rest_speed_kmh
),
prev2 AS (
  SELECT *, epoch_s - lag(epoch_s) OVER w AS gap FROM kept
  WINDOW w AS (PARTITION BY athlete, activity_type ORDER BY {_ORDER})
),
flagged AS (
  SELECT *, CASE WHEN gap >= 600 THEN 1 ELSE 0 END AS new_block FROM prev2
),
numbered AS (
  SELECT *, CAST(sum(new_block) OVER (PARTITION BY athlete, activity_type ORDER BY epoch_s
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS seq
  FROM flagged
),
ids AS (
  SELECT *, athlete || '_' || lower(activity_type) || '_' || CAST(seq AS VARCHAR) AS block_id FROM numbered
),
prev3 AS (
  SELECT *, lag(epoch_s) OVER w AS pe3, lag(lat) OVER w AS plat3, lag(lon) OVER w AS plon3,
         lag(hr) OVER w AS phr3, lag(ele) OVER w AS pele3
  FROM ids
  WINDOW w AS (PARTITION BY athlete, activity_type, seq ORDER BY {_ORDER})
),
legs AS (
  SELECT *, epoch_s - pe3 AS dt, {_dist('plat3', 'plon3')} AS d_m, 0.5 * (hr + phr3) AS mid_hr FROM prev3
),
enriched AS (
  SELECT *, coalesce(3.6 * d_m / nullif(dt, 0), 0.0) AS speed_kmh,
         sum(d_m) OVER (PARTITION BY athlete, activity_type, seq ORDER BY epoch_s
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1000.0 AS cum_km,
         epoch_s - min(epoch_s) OVER (PARTITION BY athlete, activity_type, seq) AS elapsed_s
  FROM legs
),
point AS (
  SELECT athlete, activity_type, block_id, time AS p_timestamp, lat AS p_latitude, lon AS p_longditude,
         ele AS p_elevation, speed_kmh AS p_speed_kmh, atemp AS p_temperature, cad AS p_cadence,
         hr AS p_heart_rate, d_m AS p_diff_distance_meters, dt AS p_diff_time_seconds,
         cum_km AS c_cumlative_distance_km, elapsed_s AS c_elapsed_seconds
  FROM enriched
),
block AS (
  SELECT block_id, athlete, activity_type, min(time) AS block_start_time,
         max(cum_km) AS block_total_distance_km,
         max(elapsed_s) / 60.0 AS block_duration_minutes,
         max(cum_km) / nullif(max(elapsed_s) / 3600.0, 0) AS block_avg_speed_kmh,
         sum(dt * mid_hr) / nullif(CAST(sum(dt) AS DOUBLE), 0) AS block_avg_heart_rate,
         min(epoch_s) AS start_epoch
  FROM enriched
  GROUP BY block_id, athlete, activity_type
)
"""
)

_STAGE = "athlete, activity_type, file_path, epoch_s, lat, lon"
_BLOCK_STAGE = "athlete, activity_type, block_id, file_path, epoch_s, lat, lon"
_BLOCK_COLUMNS = (
    "block_id, athlete, activity_type, block_start_time, block_total_distance_km, "
    "block_duration_minutes, block_avg_speed_kmh, block_avg_heart_rate"
)

LOAD_DATASET_SQL = (
    "WITH " + _LOADED + "\nSELECT file_path, athlete, activity_type, time, lat, lon, ele, atemp, cad, hr FROM loaded"
)
PARSE_TIME_SQL = f"SELECT file_path, time, {_EPOCH.format(t='time')} AS epoch_s FROM track_points"
TIME_GAP_SQL = _PIPELINE_CTES + f"SELECT {_STAGE}, dt1 AS dt FROM pass1"
COORDINATE_DELTAS_SQL = (
    _PIPELINE_CTES + f"SELECT {_STAGE}, prev_lat_rad, prev_lon_rad, dlat_rad, dlon_rad FROM pass1"
)
LEG_DISTANCE_SQL = _PIPELINE_CTES + f"SELECT {_STAGE}, d1 AS d_m FROM pass1"
POINT_SPEED_SQL = _PIPELINE_CTES + f"SELECT {_STAGE}, dt1 AS dt, d1 AS d_m, v1 AS speed_kmh FROM speed1"
REST_FILTER_SQL = _PIPELINE_CTES + f"SELECT {_STAGE}, dt1 AS dt, d1 AS d_m, v1 AS speed_kmh FROM kept"
PAUSE_GAP_SQL = _PIPELINE_CTES + f"SELECT {_STAGE}, gap FROM prev2"
BLOCK_STARTS_SQL = _PIPELINE_CTES + f"SELECT {_STAGE}, new_block FROM flagged"
BLOCK_SEQUENCE_SQL = _PIPELINE_CTES + f"SELECT {_STAGE}, seq FROM numbered"
BLOCK_ID_SQL = _PIPELINE_CTES + f"SELECT {_STAGE}, block_id FROM ids"
BLOCK_SPEED_SQL = _PIPELINE_CTES + f"SELECT {_BLOCK_STAGE}, dt, d_m, speed_kmh FROM enriched"
CUMULATIVE_DISTANCE_SQL = _PIPELINE_CTES + f"SELECT {_BLOCK_STAGE}, cum_km FROM enriched"
ELAPSED_TIME_SQL = _PIPELINE_CTES + f"SELECT {_BLOCK_STAGE}, elapsed_s FROM enriched"
MIDPOINT_HEART_RATE_SQL = _PIPELINE_CTES + f"SELECT {_BLOCK_STAGE}, hr, mid_hr FROM enriched"
POINT_TABLE_SQL = _PIPELINE_CTES + "SELECT * FROM point"
BLOCK_TABLE_SQL = _PIPELINE_CTES + f"SELECT {_BLOCK_COLUMNS} FROM block"
BLOCK_AVG_SPEED_SQL = _PIPELINE_CTES + "SELECT block_id, block_avg_speed_kmh AS avg_speed_kmh FROM block"
TIME_WEIGHTED_HEART_RATE_SQL = _PIPELINE_CTES + "SELECT block_id, block_avg_heart_rate AS avg_hr FROM block"

SPEED_BAND_SQL = (
    _PIPELINE_CTES + "SELECT * FROM point WHERE activity_type = 'Ride' AND p_speed_kmh >= 5 AND p_speed_kmh < 35"
)
SPEED_DISTRIBUTION_SQL = _PIPELINE_CTES + """
SELECT round(p_speed_kmh) AS speed, athlete, CAST(sum(p_diff_time_seconds) AS BIGINT) AS seconds,
       avg(p_heart_rate) AS mean_heart_rate
FROM point WHERE activity_type = 'Ride' AND p_speed_kmh >= 5 AND p_speed_kmh < 35
GROUP BY 1, 2 ORDER BY 1, 2
"""
ACTIVITY_TOTALS_SQL = _PIPELINE_CTES + """
SELECT athlete, activity_type, count(*) AS blocks FROM block GROUP BY 1, 2
"""
COMPLETE_RIDE_BLOCKS_SQL = _PIPELINE_CTES + f"""
SELECT {_BLOCK_COLUMNS} FROM block
WHERE activity_type = 'Ride' AND block_avg_speed_kmh IS NOT NULL AND block_avg_heart_rate IS NOT NULL
"""
SPEED_VS_HEART_RATE_SQL = _PIPELINE_CTES + """
SELECT block_id, athlete, block_avg_speed_kmh, block_avg_heart_rate FROM block
WHERE activity_type = 'Ride' AND block_avg_speed_kmh IS NOT NULL AND block_avg_heart_rate IS NOT NULL
"""
DISTANCE_VS_SPEED_SQL = _PIPELINE_CTES + """
SELECT block_id, athlete, block_total_distance_km, block_avg_speed_kmh FROM block WHERE activity_type = 'Ride'
"""
ATHLETE_YEAR_TOTALS_SQL = _PIPELINE_CTES + """
SELECT athlete, activity_type, CAST(year(make_timestamp(start_epoch * 1000000)) AS INTEGER) AS year,
       count(*) AS blocks, sum(block_total_distance_km) AS total_km,
       sum(block_duration_minutes / 60.0) AS total_hours,
       sum(block_total_distance_km) / nullif(sum(block_duration_minutes / 60.0), 0) AS avg_speed_kmh
FROM block GROUP BY 1, 2, 3
"""
WEEKLY_DISTANCE_SQL = _PIPELINE_CTES + """
SELECT athlete, activity_type, CAST(date_trunc('week', make_timestamp(start_epoch * 1000000)) AS DATE) AS week_start,
       count(*) AS blocks, sum(block_total_distance_km) AS total_km
FROM block GROUP BY 1, 2, 3
"""
HEART_RATE_BANDS_SQL = _PIPELINE_CTES + """
SELECT athlete, activity_type, CAST(10 * floor(p_heart_rate / 10) AS BIGINT) AS band,
       CAST(sum(p_diff_time_seconds) AS BIGINT) AS seconds, count(*) AS points
FROM point WHERE p_heart_rate IS NOT NULL AND p_diff_time_seconds IS NOT NULL
GROUP BY 1, 2, 3
"""
GRID_HEATMAP_SQL = _PIPELINE_CTES + """
SELECT activity_type, CAST(floor(100 * p_latitude) AS BIGINT) AS cell_lat,
       CAST(floor(100 * p_longditude) AS BIGINT) AS cell_lon,
       count(*) AS points, count(DISTINCT athlete) AS athletes,
       CAST(coalesce(sum(p_diff_time_seconds), 0) AS BIGINT) AS seconds
FROM point WHERE p_latitude IS NOT NULL AND p_longditude IS NOT NULL
GROUP BY 1, 2, 3
"""
GAP_HISTOGRAM_SQL = _PIPELINE_CTES + """
SELECT activity_type, CAST(CASE WHEN dt1 > 3600 THEN 3601 ELSE dt1 END AS BIGINT) AS gap_seconds, count(*) AS gaps
FROM pass1 WHERE dt1 IS NOT NULL GROUP BY 1, 2
"""
PAUSE_THRESHOLD_SWEEP_SQL = _PIPELINE_CTES + """
SELECT athlete, activity_type, m AS threshold_minutes,
       CAST(1 + sum(CASE WHEN gap >= 60 * m THEN 1 ELSE 0 END) AS BIGINT) AS blocks
FROM prev2 CROSS JOIN (SELECT unnest([5, 10, 15, 30]) AS m) ms
GROUP BY 1, 2, 3
"""
BLOCK_ELEVATION_GAIN_SQL = _PIPELINE_CTES + """
SELECT block_id,
       sum(CASE WHEN ele IS NOT NULL AND pele3 IS NOT NULL THEN greatest(ele - pele3, 0) END) AS gain_m,
       sum(CASE WHEN ele IS NOT NULL AND pele3 IS NOT NULL THEN greatest(pele3 - ele, 0) END) AS loss_m
FROM enriched GROUP BY block_id
"""
LONGEST_BLOCKS_SQL = _PIPELINE_CTES + """
SELECT athlete, activity_type, CAST(rank AS INTEGER) AS rank, block_id, block_total_distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete, activity_type
                               ORDER BY block_total_distance_km DESC, block_id ASC) AS rank
  FROM block) WHERE rank <= 3
"""
SENSOR_COVERAGE_SQL = (
    "WITH " + _LOADED + """
SELECT athlete, activity_type, count(*) AS points,
       avg(CASE WHEN hr IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hr_share,
       avg(CASE WHEN cad IS NOT NULL THEN 1.0 ELSE 0.0 END) AS cad_share,
       avg(CASE WHEN atemp IS NOT NULL THEN 1.0 ELSE 0.0 END) AS temp_share,
       avg(CASE WHEN ele IS NOT NULL THEN 1.0 ELSE 0.0 END) AS ele_share
FROM loaded GROUP BY 1, 2
"""
)

POINT_COUNT_SQL = "SELECT count(*) AS n FROM track_points"
ELEVATION_COUNTS_SQL = "SELECT ele, count(*) AS n FROM track_points GROUP BY ele"
TOP_ELEVATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, ele ASC NULLS FIRST) AS INTEGER) AS rank, ele, n
FROM (SELECT ele, count(*) AS n FROM track_points GROUP BY ele)
ORDER BY n DESC, ele ASC NULLS FIRST LIMIT 20
"""
HEART_RATE_READINGS_SQL = "SELECT time, extensions.track_point_extension.hr AS hr FROM track_points"
DROP_STRAY_TEXT_SQL = "SELECT * FROM track_points WHERE extensions.track_point_extension.value IS NULL"
PROVENANCE_TAGS_SQL = r"""
SELECT file_path, time, lat, lon, received_at,
  CASE WHEN regexp_full_match(file_path, '^gpx/[A-Za-z0-9_-]+/[A-Za-z0-9_-]+-[A-Za-z0-9_]+\.gpx$')
       THEN regexp_extract(file_path, '^gpx/([A-Za-z0-9_-]+)/', 1) END AS athlete,
  CASE WHEN regexp_full_match(file_path, '^gpx/[A-Za-z0-9_-]+/[A-Za-z0-9_-]+-[A-Za-z0-9_]+\.gpx$')
       THEN regexp_extract(file_path, '-([A-Za-z0-9_]+)\.gpx$', 1) END AS activity_type
FROM track_points
"""
TIME_PARSE_FAILURES_SQL = f"""
SELECT file_path, count(*) AS bad_rows FROM track_points
WHERE ({_EPOCH.format(t='time')}) IS NULL GROUP BY file_path
"""
EXACT_DUPLICATE_POINTS_SQL = """
SELECT file_path, time, lat, lon, ele, received_at, count(*) AS copies
FROM track_points GROUP BY file_path, time, lat, lon, ele, extensions, received_at HAVING count(*) > 1
"""
ACTIVITY_CATALOG_SQL = r"""
SELECT DISTINCT regexp_extract(file_path, '^gpx/([A-Za-z0-9_-]+)/', 1) AS athlete,
       regexp_extract(file_path, '-([A-Za-z0-9_]+)\.gpx$', 1) AS activity_type
FROM gpx_files
WHERE regexp_full_match(file_path, '^gpx/[A-Za-z0-9_-]+/[A-Za-z0-9_-]+-[A-Za-z0-9_]+\.gpx$')
"""
ATHLETE_DISCOVERY_SQL = r"""
SELECT DISTINCT split_part(file_path, '/', 2) AS athlete FROM gpx_files
WHERE len(string_split(file_path, '/')) >= 3 AND split_part(file_path, '/', 1) = 'gpx'
  AND regexp_full_match(split_part(file_path, '/', 2), '[A-Za-z0-9_-]+')
"""
OVERLAPPING_RECORDINGS_SQL = _PIPELINE_CTES + """,
spans AS (SELECT athlete, activity_type, file_path, min(epoch_s) AS s, max(epoch_s) AS e
          FROM timed_ok GROUP BY 1, 2, 3)
SELECT a.athlete, a.activity_type, a.file_path AS file_a, b.file_path AS file_b,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) AS BIGINT) AS overlap_seconds
FROM spans a JOIN spans b
  ON a.athlete = b.athlete AND a.activity_type = b.activity_type AND a.file_path < b.file_path
 AND a.s < b.e AND b.s < a.e
"""

ATHLETE_FITNESS_TREND_SQL = _PIPELINE_CTES + """
SELECT athlete, CAST(date_trunc('month', make_timestamp(epoch_s * 1000000)) AS DATE) AS month,
       CAST(sum(dt) AS BIGINT) AS seconds,
       sum(CASE WHEN hr IS NOT NULL THEN dt * hr END)
         / nullif(CAST(sum(CASE WHEN hr IS NOT NULL THEN dt END) AS DOUBLE), 0) AS avg_hr
FROM enriched
WHERE activity_type = 'Ride' AND speed_kmh >= 20 AND speed_kmh < 30 AND dt > 0
GROUP BY 1, 2
"""
ATHLETE_SUMMARY_SQL = _PIPELINE_CTES + """
SELECT athlete, count(*) AS blocks, count(DISTINCT activity_type) AS activity_types,
       sum(block_total_distance_km) AS total_km, sum(block_duration_minutes / 60.0) AS total_hours,
       CAST(min(make_timestamp(start_epoch * 1000000)) AS DATE) AS first_day,
       CAST(max(make_timestamp(start_epoch * 1000000)) AS DATE) AS last_day
FROM block GROUP BY athlete
"""
