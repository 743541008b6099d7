"""Reference SQL for the analyses, in DuckDB's dialect.

Each constant states, over the project tables registered as views under
their own names, what one analysis returns.  The test suite runs them in
DuckDB and compares with the Spark results; they are specifications, never
used to compute anything in the library.  Analyses that parse JSON bodies,
fit models or approximate have no entry here and are tested against
brute-force Python instead.
"""

from __future__ import annotations

_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "ozone",
)
_SILVER_COLUMNS = (
    "time",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "city_name",
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "ozone",
)

# Current rows of each feed (latest fetch per run date and city, copies once),
# joined on run date, city and time string, time then read as a timestamp.
_SILVER_CTE = """
w_pick AS (
  SELECT run_date, city_name, fetch_id FROM (
    SELECT run_date, city_name, fetch_id,
           row_number() OVER (PARTITION BY run_date, city_name ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM weather_rows) WHERE rn = 1
), a_pick AS (
  SELECT run_date, city_name, fetch_id FROM (
    SELECT run_date, city_name, fetch_id,
           row_number() OVER (PARTITION BY run_date, city_name ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM air_rows) WHERE rn = 1
), w_cur AS (
  SELECT DISTINCT w.run_date, w.city_name, w.fetch_id, w.time, temperature_2m, relative_humidity_2m,
         precipitation, wind_speed_10m, wind_direction_10m
  FROM weather_rows w JOIN w_pick USING (run_date, city_name, fetch_id)
), a_cur AS (
  SELECT DISTINCT a.run_date, a.city_name, a.fetch_id, a.time, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone
  FROM air_rows a JOIN a_pick USING (run_date, city_name, fetch_id)
), silver AS (
  SELECT w.run_date,
         coalesce(try_strptime(w.time, '%Y-%m-%dT%H:%M:%S'), try_strptime(w.time, '%Y-%m-%dT%H:%M')) AS time,
         temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, wind_direction_10m, w.city_name,
         pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone
  FROM w_cur w JOIN a_cur a ON w.run_date = a.run_date AND w.city_name = a.city_name AND w.time = a.time
)
"""


def _with_silver(body: str) -> str:
    return "WITH " + _SILVER_CTE.strip() + "\n" + body.strip()


SILVER_ROWS_SQL = _with_silver("SELECT * FROM silver")

_WIND = """CASE WHEN wind_speed_10m <= 3 THEN 'Light (0-3 km/h)'
     WHEN wind_speed_10m <= 7 THEN 'Gentle (3-7 km/h)'
     WHEN wind_speed_10m <= 12 THEN 'Moderate (7-12 km/h)'
     ELSE 'Strong (>12 km/h)' END"""
_TEMP = """CASE WHEN temperature_2m < 0 THEN 'Below 0°C'
     WHEN temperature_2m < 10 THEN '0-10°C'
     WHEN temperature_2m < 20 THEN '10-20°C'
     WHEN temperature_2m < 30 THEN '20-30°C'
     ELSE 'Above 30°C' END"""


def _precipitation(by: str) -> str:
    return _with_silver(f"""
SELECT {by}, precipitation > 0 AS has_precipitation, avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10,
       avg(ozone) AS avg_ozone, avg(carbon_monoxide) AS avg_carbon_monoxide, count(*) AS count
FROM silver GROUP BY ALL""")


def _wind(by: str) -> str:
    return _with_silver(f"""
SELECT {by}, {_WIND} AS wind_category, avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10,
       avg(ozone) AS avg_ozone, avg(wind_speed_10m) AS avg_wind_speed, count(*) AS count
FROM silver GROUP BY ALL""")


def _hourly(by: str) -> str:
    return _with_silver(f"""
SELECT {by}, CAST(hour(time) AS INTEGER) AS hour, avg(pm2_5) AS avg_pm2_5,
       avg(temperature_2m) AS avg_temperature_2m, avg(wind_speed_10m) AS avg_wind_speed_10m,
       avg(relative_humidity_2m) AS avg_relative_humidity_2m, count(*) AS count
FROM silver GROUP BY ALL""")


def _temperature(by: str) -> str:
    return _with_silver(f"""
SELECT {by}, {_TEMP} AS temp_category, avg(pm2_5) AS avg_pm2_5, avg(ozone) AS avg_ozone,
       avg(temperature_2m) AS avg_temperature, count(*) AS count
FROM silver GROUP BY ALL""")


def _rain(by: str) -> str:
    return _with_silver(f"""
SELECT {by}, no_rain_pm25, with_rain_pm25,
       CASE WHEN no_rain_pm25 <> 0 THEN (no_rain_pm25 - with_rain_pm25) / no_rain_pm25 * 100 END AS pm25_improvement
FROM (
  SELECT {by}, avg(pm2_5) FILTER (WHERE NOT (precipitation > 0)) AS no_rain_pm25,
         avg(pm2_5) FILTER (WHERE precipitation > 0) AS with_rain_pm25,
         count(*) FILTER (WHERE NOT (precipitation > 0)) AS dry, count(*) FILTER (WHERE precipitation > 0) AS wet
  FROM silver GROUP BY ALL)
WHERE dry > 0 AND wet > 0""")


def _corr(x: str, y: str) -> str:
    c = f"corr({y}, {x})"
    return f"CASE WHEN regr_count({y}, {x}) >= 2 AND NOT isnan({c}) AND NOT isinf({c}) THEN {c} END"


_WIND_PAIRS = (("wind_pm25_correlation", "wind_speed_10m", "pm2_5"), ("wind_pm10_correlation", "wind_speed_10m", "pm10"))
_TEMP_PAIRS = (
    ("temp_pm25_corr", "temperature_2m", "pm2_5"),
    ("temp_ozone_corr", "temperature_2m", "ozone"),
    ("humidity_pm25_corr", "relative_humidity_2m", "pm2_5"),
    ("humidity_ozone_corr", "relative_humidity_2m", "ozone"),
)


def _correlations(by: str, pairs) -> str:
    cols = ", ".join(f"{_corr(x, y)} AS {name}" for name, x, y in pairs)
    return _with_silver(f"SELECT {by}, {cols} FROM silver GROUP BY ALL")


def _extreme(by: str, fn: str) -> str:
    return _with_silver(f"""
, hp AS (SELECT {by}, CAST(hour(time) AS INTEGER) AS hour, avg(pm2_5) AS avg_pm2_5 FROM silver GROUP BY ALL)
SELECT {by}, hour, avg_pm2_5 FROM (
  SELECT *, {fn}(avg_pm2_5) OVER (PARTITION BY {by}) AS best FROM hp WHERE avg_pm2_5 IS NOT NULL)
WHERE abs(avg_pm2_5 - best) <= abs(best) * 1e-12""")


PRECIPITATION_EFFECT_SQL = _precipitation("run_date")
PRECIPITATION_EFFECT_BY_CITY_SQL = _precipitation("run_date, city_name")
WIND_EFFECT_SQL = _wind("run_date")
WIND_EFFECT_BY_CITY_SQL = _wind("run_date, city_name")
HOURLY_PATTERNS_SQL = _hourly("run_date")
HOURLY_PATTERNS_BY_CITY_SQL = _hourly("run_date, city_name")
TEMPERATURE_EFFECT_SQL = _temperature("run_date")
TEMPERATURE_EFFECT_BY_CITY_SQL = _temperature("run_date, city_name")
RAIN_IMPROVEMENT_SQL = _rain("run_date")
RAIN_IMPROVEMENT_BY_CITY_SQL = _rain("run_date, city_name")
WIND_CORRELATIONS_SQL = _correlations("run_date", _WIND_PAIRS)
TEMP_HUMIDITY_CORRELATIONS_SQL = _correlations("run_date", _TEMP_PAIRS)
CORRELATIONS_BY_CITY_SQL = _correlations("run_date, city_name", _WIND_PAIRS + _TEMP_PAIRS)
PEAK_HOUR_SQL = _extreme("run_date", "max")
LOWEST_HOUR_SQL = _extreme("run_date", "min")
PEAK_HOURS_BY_CITY_SQL = _with_silver("""
, hp AS (SELECT run_date, city_name, CAST(hour(time) AS INTEGER) AS hour, avg(pm2_5) AS avg_pm2_5 FROM silver GROUP BY ALL)
, scored AS (
  SELECT *, max(avg_pm2_5) OVER (PARTITION BY run_date, city_name) AS hi,
            min(avg_pm2_5) OVER (PARTITION BY run_date, city_name) AS lo
  FROM hp WHERE avg_pm2_5 IS NOT NULL)
SELECT run_date, city_name, 'peak' AS extreme, hour, avg_pm2_5 FROM scored WHERE abs(avg_pm2_5 - hi) <= abs(hi) * 1e-12
UNION ALL
SELECT run_date, city_name, 'lowest' AS extreme, hour, avg_pm2_5 FROM scored WHERE abs(avg_pm2_5 - lo) <= abs(lo) * 1e-12""")

TABLE_SHAPE_SQL = _with_silver("SELECT run_date, count(*) AS records, 12 AS columns FROM silver GROUP BY run_date")

DATE_RANGE_DAYS_SQL = _with_silver("""
SELECT run_date, min(time) AS first_time, max(time) AS last_time,
       CAST(floor(epoch(max(time) - min(time)) / 86400) AS BIGINT) AS days
FROM silver GROUP BY run_date""")

_NULLS_UNION = "\nUNION ALL\n".join(
    f"SELECT run_date, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM silver GROUP BY run_date"
    for c in _SILVER_COLUMNS
)
NULL_COUNTS_SQL = _with_silver(_NULLS_UNION)

_TOTAL_NULLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _SILVER_COLUMNS)
COMPLETENESS_SQL = _with_silver(f"""
SELECT run_date, total_nulls, records * 12 AS cells, (1 - total_nulls / (records * 12.0)) * 100 AS completeness_pct
FROM (SELECT run_date, count(*) AS records, {_TOTAL_NULLS} AS total_nulls FROM silver GROUP BY run_date)""")
COMPLETENESS_BY_CITY_SQL = _with_silver(f"""
SELECT run_date, city_name, records, total_nulls, (1 - total_nulls / (records * 12.0)) * 100 AS completeness_pct
FROM (SELECT run_date, city_name, count(*) AS records, {_TOTAL_NULLS} AS total_nulls FROM silver GROUP BY ALL)""")
DATA_PROFILE_SQL = _with_silver(f"""
SELECT run_date, records, 12 AS columns, CAST(floor(epoch(last_time - first_time) / 86400) AS BIGINT) AS days,
       total_nulls, (1 - total_nulls / (records * 12.0)) * 100 AS completeness_pct
FROM (SELECT run_date, count(*) AS records, min(time) AS first_time, max(time) AS last_time,
             {_TOTAL_NULLS} AS total_nulls FROM silver GROUP BY run_date)""")


def _profile(by: str) -> str:
    long = "\nUNION ALL\n".join(
        f"SELECT {by}, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM silver" for m in _MEASURES
    )
    return _with_silver(f"""
, long AS ({long})
, ranked AS (
  SELECT {by}, measure, value,
         row_number() OVER (PARTITION BY {by}, measure ORDER BY value) - 1 AS idx,
         count(value) OVER (PARTITION BY {by}, measure) AS n
  FROM long WHERE value IS NOT NULL)
, quart AS (
  SELECT {by}, measure,
         min(value) FILTER (WHERE idx = floor((n - 1) * 0.25 + 0.5)) AS q25,
         min(value) FILTER (WHERE idx = floor((n - 1) * 0.5 + 0.5)) AS q50,
         min(value) FILTER (WHERE idx = floor((n - 1) * 0.75 + 0.5)) AS q75
  FROM ranked GROUP BY ALL)
, mom AS (
  SELECT {by}, measure, count(value) AS count, count(*) FILTER (WHERE value IS NULL) AS null_count,
         avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
         min(value) AS min, max(value) AS max
  FROM long GROUP BY ALL)
SELECT {by}, measure, count, null_count, mean, std, min, q25, q50, q75, max
FROM mom LEFT JOIN quart USING ({by}, measure)""")


SUMMARY_STATISTICS_SQL = _profile("run_date")
CITY_PROFILE_SQL = _profile("run_date, city_name")

_PAIRS = [(a, b) for i, a in enumerate(_MEASURES) for b in _MEASURES[i + 1 :]]
MEASURE_CORRELATION_MATRIX_SQL = _with_silver(
    "\nUNION ALL\n".join(
        f"SELECT run_date, '{a}' AS measure_a, '{b}' AS measure_b, regr_count({b}, {a}) AS pairs, "
        f"{_corr(a, b)} AS correlation FROM silver GROUP BY run_date"
        for a, b in _PAIRS
    )
)

LATEST_FORECAST_SERIES_SQL = _with_silver("""
SELECT city_name, time, run_date, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
       wind_direction_10m, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone
FROM (SELECT *, row_number() OVER (PARTITION BY city_name, time ORDER BY run_date DESC) AS rn FROM silver)
WHERE rn = 1""")

_SERIES = "(SELECT *, row_number() OVER (PARTITION BY city_name, time ORDER BY run_date DESC) AS rn FROM silver)"

POLLUTION_EPISODES_SQL = _with_silver(f"""
SELECT city_name, min(time) AS start_time, max(time) AS end_time, count(*) AS hours, max(mean_24h) AS peak_mean
FROM (SELECT *, time - to_hours(row_number() OVER (PARTITION BY city_name ORDER BY time)) AS stretch
      FROM (SELECT city_name, time, CASE WHEN count(pm2_5) OVER day >= 18 THEN avg(pm2_5) OVER day END AS mean_24h
            FROM {_SERIES} WHERE rn = 1 AND time = date_trunc('hour', time)
            WINDOW day AS (PARTITION BY city_name ORDER BY time RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW))
      WHERE mean_24h > 15 * (1 + 1e-9))
GROUP BY city_name, stretch""")

LOCAL_DAILY_SUMMARY_SQL = _with_silver(f"""
SELECT s.city_name, CAST(time + to_minutes(minutes) AS DATE) AS local_date, count(*) AS hours,
       min(temperature_2m) AS temperature_min, max(temperature_2m) AS temperature_max, avg(temperature_2m) AS temperature_mean,
       sum(precipitation) AS precipitation_sum, count(*) FILTER (temperature_2m < 0) AS freezing_hours, avg(pm2_5) AS pm2_5_mean
FROM {_SERIES} s
JOIN (SELECT city_name, CAST(substr(zone, 4, 1) || '1' AS INTEGER) * (60 * CAST(substr(zone, 5, 2) AS INTEGER) + CAST(substr(zone, 8, 2) AS INTEGER)) AS minutes
      FROM (SELECT city_name, arg_min(timezone, location_id) AS zone FROM locations GROUP BY city_name)
      WHERE regexp_full_match(zone, 'UTC[+-][0-9][0-9]:[0-9][0-9]')) z ON z.city_name = s.city_name
WHERE rn = 1 GROUP BY ALL""")

FORECAST_REVISION_SPREAD_SQL = _with_silver("""
SELECT city_name, time, count(DISTINCT run_date) AS runs, min(run_date) AS first_run_date,
       max(run_date) AS last_run_date, min(temperature_2m) AS temperature_min, max(temperature_2m) AS temperature_max,
       min(pm2_5) AS pm2_5_min, max(pm2_5) AS pm2_5_max
FROM silver GROUP BY city_name, time HAVING count(DISTINCT run_date) >= 2""")

UNMATCHED_JOIN_ROWS_SQL = "WITH " + _SILVER_CTE.strip() + """
SELECT 'weather_data' AS side, run_date, city_name, time, fetch_id FROM w_cur w
WHERE NOT EXISTS (SELECT 1 FROM a_cur a WHERE a.run_date = w.run_date AND a.city_name = w.city_name AND a.time = w.time)
UNION ALL
SELECT 'air_quality_data' AS side, run_date, city_name, time, fetch_id FROM a_cur a
WHERE NOT EXISTS (SELECT 1 FROM w_cur w WHERE a.run_date = w.run_date AND a.city_name = w.city_name AND a.time = w.time)"""

LATE_RERUNS_SQL = """
SELECT feed, fetch_id, run_date, city_name, fetched_at,
       CAST(date_diff('day', run_date, CAST(fetched_at AS DATE)) AS INTEGER) AS days_late,
       count(DISTINCT time) AS hours, min(time) AS first_time
FROM (SELECT 'weather_data' AS feed, fetch_id, run_date, city_name, fetched_at, time FROM weather_rows
      UNION ALL
      SELECT 'air_quality_data' AS feed, fetch_id, run_date, city_name, fetched_at, time FROM air_rows)
WHERE CAST(fetched_at AS DATE) > run_date
GROUP BY feed, fetch_id, run_date, city_name, fetched_at"""

_WELL_FORMED = (
    "coalesce(regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?') "
    "AND coalesce(try_strptime(time, '%Y-%m-%dT%H:%M:%S'), try_strptime(time, '%Y-%m-%dT%H:%M')) IS NOT NULL "
    "AND substr(time, 1, 4) <> '0000', false)"
)
TIME_FORMAT_CHECK_SQL = f"""
SELECT source, time, count(*) AS rows, count(DISTINCT fetch_id) AS fetches
FROM (SELECT 'weather_rows' AS source, time, fetch_id FROM weather_rows
      UNION ALL SELECT 'air_rows' AS source, time, fetch_id FROM air_rows)
WHERE NOT {_WELL_FORMED}
GROUP BY source, time"""

LANDING_STATUS_COUNTS_SQL = """
SELECT run_date, feed, status_code, count(DISTINCT fetch_id) AS responses, count(DISTINCT city_name) AS places
FROM fetches GROUP BY run_date, feed, status_code"""

LOCATION_REQUESTS_SQL = """
SELECT l.location_id, l.city_name, l.latitude, l.longitude, f.feed, f.endpoint, f.indicators
FROM locations l, feeds f WHERE l.active"""

LANDED_RESPONSES_SQL = """
SELECT DISTINCT fetch_id, feed, run_date, location_id, city_name, fetched_at, body
FROM fetches WHERE status_code = 200"""

_LATEST = """
SELECT run_date, feed, city_name, fetch_id, location_id, fetched_at, body, fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, feed, city_name ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(DISTINCT fetch_id) OVER (PARTITION BY run_date, feed, city_name) AS fetches
  FROM (SELECT DISTINCT * FROM fetches WHERE status_code = 200))
WHERE rn = 1"""
LATEST_SNAPSHOT_SQL = _LATEST
STREAMING_LATEST_SNAPSHOT_SQL = (
    "SELECT run_date, feed, city_name, fetch_id, location_id, fetched_at, body FROM (" + _LATEST + ")"
)

STREAMING_FETCH_FAILURES_SQL = """
SELECT feed, date_trunc('hour', fetched_at) AS hour,
       count(DISTINCT fetch_id) FILTER (WHERE status_code <> 200) AS failures, count(DISTINCT fetch_id) AS responses
FROM fetches GROUP BY ALL HAVING count(DISTINCT fetch_id) FILTER (WHERE status_code <> 200) > 0"""

GOLD_REPORT_ROWS_SQL = _with_silver(f"""
SELECT run_date, 'precipitation' AS report, count(DISTINCT coalesce(CAST(precipitation > 0 AS VARCHAR), 'null')) AS rows FROM silver GROUP BY run_date
UNION ALL SELECT run_date, 'wind', count(DISTINCT {_WIND}) FROM silver GROUP BY run_date
UNION ALL SELECT run_date, 'hourly_patterns', count(DISTINCT hour(time)) FROM silver GROUP BY run_date
UNION ALL SELECT run_date, 'humidity_df', count(DISTINCT {_TEMP}) FROM silver GROUP BY run_date""")

POLL_LATENCY_SQL = """
SELECT run_date, feed, count(*) AS responses,
       avg(epoch(fetched_at - scheduled_at)) AS mean_fetch_delay_s, max(epoch(fetched_at - scheduled_at)) AS max_fetch_delay_s,
       avg(epoch(landed_at - fetched_at)) AS mean_landing_delay_s, max(epoch(landed_at - fetched_at)) AS max_landing_delay_s,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) > CAST(fetched_at AS DATE)) AS landed_next_day
FROM (SELECT DISTINCT fetch_id, run_date, feed, scheduled_at, fetched_at, landed_at FROM fetches)
GROUP BY run_date, feed"""

FETCH_FREQUENCY_SQL = """
SELECT run_date, feed, city_name, responses, succeeded, first_fetched_at, last_fetched_at,
       responses / sum(responses) OVER (PARTITION BY run_date, feed) AS share
FROM (SELECT run_date, feed, city_name, count(*) AS responses, count(*) FILTER (WHERE status_code = 200) AS succeeded,
             min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
      FROM (SELECT DISTINCT fetch_id, run_date, feed, city_name, fetched_at, status_code FROM fetches)
      GROUP BY run_date, feed, city_name)"""

FORECAST_LEAD_ERROR_SQL = _with_silver("""
, newest AS (
  SELECT city_name, time, run_date AS newest_run, temperature_2m AS ref_t, pm2_5 AS ref_p
  FROM (SELECT *, row_number() OVER (PARTITION BY city_name, time ORDER BY run_date DESC) AS rn FROM silver) WHERE rn = 1)
, older AS (
  SELECT CAST(date_diff('day', s.run_date, CAST(s.time AS DATE)) AS INTEGER) AS lead_days,
         abs(s.temperature_2m - n.ref_t) AS dt, abs(s.pm2_5 - n.ref_p) AS dp
  FROM silver s JOIN newest n USING (city_name, time) WHERE s.run_date < n.newest_run)
SELECT 'temperature_2m' AS measure, lead_days, count(dt) AS pairs, avg(dt) AS mean_abs_revision, max(dt) AS max_abs_revision
FROM older GROUP BY lead_days
UNION ALL
SELECT 'pm2_5' AS measure, lead_days, count(dp) AS pairs, avg(dp) AS mean_abs_revision, max(dp) AS max_abs_revision
FROM older GROUP BY lead_days""")

EXCEEDANCE_HOURS_SQL = _with_silver("""
SELECT run_date, city_name, count(*) AS hours,
       count(*) FILTER (WHERE pm2_5 > 15.0) AS pm2_5_hours,
       count(*) FILTER (WHERE pm10 > 45.0) AS pm10_hours,
       CASE WHEN count(pm2_5) > 0 THEN count(*) FILTER (WHERE pm2_5 > 15.0) / count(pm2_5) END AS pm2_5_share
FROM silver GROUP BY run_date, city_name""")

_GATED = ("relative_humidity_2m", "wind_direction_10m", "precipitation", "wind_speed_10m", "temperature_2m")
_AIR = ("pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone")
_EMPTY = " + ".join(f"(count({m}) = 0)::INTEGER" for m in _GATED + _AIR)
_IMPOSSIBLE = " + ".join(
    [
        "count(*) FILTER (WHERE relative_humidity_2m NOT BETWEEN 0 AND 100)",
        "count(*) FILTER (WHERE wind_direction_10m NOT BETWEEN 0 AND 360)",
        "count(*) FILTER (WHERE isnan(temperature_2m))",
        *[f"count(*) FILTER (WHERE {m} < 0 OR isnan({m}))" for m in ("precipitation", "wind_speed_10m", *_AIR)],
    ]
)
QUALITY_GATE_SQL = _with_silver(f"""
SELECT *, run_day_hours = 24 AND empty_measures = 0 AND impossible_values = 0 AS passed FROM (
  SELECT run_date, city_name,
         CAST(count(DISTINCT hour(time)) FILTER (WHERE CAST(time AS DATE) = run_date) AS INTEGER) AS run_day_hours,
         {_EMPTY} AS empty_measures, {_IMPOSSIBLE} AS impossible_values
  FROM silver GROUP BY run_date, city_name)
""")


def _restated(report: str, column: str, category: str) -> str:
    def version(name: str, label: str) -> str:
        return f"""(SELECT run_date, {label} AS category, count(*) AS {name}_count, avg(pm2_5) AS {name}_avg_pm2_5
   FROM silver GROUP BY ALL)"""

    unknown = f"CASE WHEN {column} IS NULL THEN 'Unknown' ELSE {category} END"
    return f"""
SELECT run_date, '{report}' AS report, category, old_count, new_count, old_avg_pm2_5, new_avg_pm2_5
FROM {version("old", category)} FULL JOIN {version("new", unknown)} USING (run_date, category)
WHERE old_count IS DISTINCT FROM new_count"""


REPORT_RESTATEMENT_SQL = _with_silver(
    _restated("wind", "wind_speed_10m", _WIND) + "\nUNION ALL" + _restated("humidity_df", "temperature_2m", _TEMP)
)
