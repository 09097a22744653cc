"""Reference DuckDB SQL for the air-quality queries, written against views named after the input tables."""

from gridlark.plans import sql_parts

_HAS_LOCATION = "isfinite(x_coord) AND isfinite(y_coord)"
_VALID_READINGS = f"air_readings WHERE {_HAS_LOCATION} AND isfinite(pm25)"
_RISK_AGGREGATES = """avg(pm25) AS mean_pm25, avg((pm25 > 50)::INTEGER) AS exceed_share,
       0.7e0 * avg(pm25) + 0.3e0 * avg((pm25 > 50)::INTEGER) AS risk"""

CSV_LOAD = sql_parts.csv_load(
    "air_csv_lines",
    {"ts": ("timestamp", "TIMESTAMP")}
    | {
        name: (name, "DOUBLE")
        for name in (
            "x_coord",
            "y_coord",
            "pm25",
            "temperature",
            "humidity",
            "wind_speed",
        )
    },
    by_header=True,
)

REVISED_READINGS = """
SELECT * FROM (FROM air_revisions UNION ALL BY NAME SELECT *, 0 AS revision FROM air_readings)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY revision DESC) = 1"""

BLANK_READINGS = """
SELECT reading_id, ts, x_coord, y_coord FROM air_readings
WHERE (isfinite(pm25) OR isfinite(temperature) OR isfinite(humidity) OR isfinite(wind_speed)) IS NOT TRUE"""

LOCATION_RISK = f"""
SELECT x_coord, y_coord, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts, {_RISK_AGGREGATES}
FROM {_VALID_READINGS} GROUP BY x_coord, y_coord"""

DAILY_RISK = f"""
SELECT x_coord, y_coord, ts::DATE AS reading_date, count(*) AS readings, {_RISK_AGGREGATES}
FROM {_VALID_READINGS} AND ts IS NOT NULL GROUP BY x_coord, y_coord, reading_date"""

WEATHER_INDEX = """
SELECT *, 0.3e0 * temperature_norm + 0.4e0 * humidity_norm + 0.3e0 * wind_norm AS weather_index
FROM (SELECT reading_id, (t - min(t) OVER ()) / nullif(max(t) OVER () - min(t) OVER (), 0) AS temperature_norm,
             h / 100 AS humidity_norm, 1 - w / nullif(max(w) OVER (), 0) AS wind_norm
      FROM (SELECT reading_id, CASE WHEN isfinite(temperature) THEN temperature END AS t,
                   CASE WHEN isfinite(humidity) THEN humidity END AS h,
                   CASE WHEN isfinite(wind_speed) THEN wind_speed END AS w
            FROM air_readings))"""


def _zscore_sql(column: str) -> str:
    return f"""CASE WHEN min({column}) OVER () = max({column}) OVER () THEN 0
        ELSE ({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER () END"""


STANDARDIZED_POINTS = f"""
SELECT reading_id, {_zscore_sql("x_coord")} AS x_z, {_zscore_sql("y_coord")} AS y_z,
       {_zscore_sql("pm25")} AS pm25_z
FROM {_VALID_READINGS}"""


def _trends_sql(readings: str) -> str:
    return f"""
SELECT * EXCLUDE (slope), CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS trend
FROM (SELECT x_coord, y_coord, count(*) AS readings, min_by(reading_id, age) AS last_id, max(ts) AS last_ts,
             CASE WHEN count(*) FILTER (age <= 24 AND isfinite(pm25)) = 24
                  THEN regr_slope(pm25, 24 - age) FILTER (age <= 24 AND isfinite(pm25)) END AS slope
      FROM (SELECT *, row_number() OVER (PARTITION BY x_coord, y_coord ORDER BY ts DESC, reading_id DESC) AS age
            FROM {readings} WHERE {_HAS_LOCATION} AND ts IS NOT NULL)
      GROUP BY x_coord, y_coord)"""


TRENDS_WITH_LAST_READING = _trends_sql("air_readings")

LOCATION_TREND = f"SELECT * EXCLUDE (last_id) FROM ({TRENDS_WITH_LAST_READING})"

REVISED_TRENDS = f"""
SELECT x_coord, y_coord, revised.readings, original.trend AS old_trend, revised.trend
FROM ({_trends_sql(f"({REVISED_READINGS})")}) revised LEFT JOIN ({LOCATION_TREND}) original USING (x_coord, y_coord)"""

ENRICHED_READINGS = f"""
SELECT reading_id, row_number() OVER (ORDER BY ts NULLS LAST, reading_id) AS row_no, weather_index, trend
FROM air_readings JOIN ({WEATHER_INDEX}) USING (reading_id) LEFT JOIN ({LOCATION_TREND}) USING (x_coord, y_coord)"""


def _samples_cte(partition_clause: str, condition: str) -> str:
    return f"""
WITH runs AS (
    SELECT reading_id AS start_id, x_coord, y_coord, ts AS start_ts, list(pm25) OVER following_30 AS run
    FROM air_readings WHERE ts IS NOT NULL AND {condition}
    WINDOW following_30 AS ({partition_clause} ORDER BY ts, reading_id ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)
    QUALIFY sum(isfinite(pm25)::INTEGER) OVER following_30 = 30),
samples AS (
    SELECT *, run[1:24] AS inputs, run[25:30] AS targets,
           CASE WHEN sample_no <= k * 9 // 10 THEN 'train' WHEN sample_no <= k THEN 'validation' ELSE 'test' END
               AS split_name
    FROM (SELECT *, row_number() OVER ({partition_clause} ORDER BY start_ts, start_id) AS sample_no,
                 count(*) OVER ({partition_clause}) * 4 // 5 AS k
          FROM runs))"""


_LOCATION_SAMPLES_CTE = _samples_cte("PARTITION BY x_coord, y_coord", _HAS_LOCATION)

SEQUENCE_SAMPLES = f"""{_samples_cte("", "true")}
SELECT start_id, sample_no, split_name, inputs, targets FROM samples"""

LOCATION_SAMPLES = f"{_LOCATION_SAMPLES_CTE} SELECT start_id, x_coord, y_coord, start_ts, inputs, targets FROM samples"

LOCATION_SPLIT = f"{_LOCATION_SAMPLES_CTE} SELECT start_id, x_coord, y_coord, sample_no, split_name FROM samples"

PERSISTENCE_ERRORS = f"""{_LOCATION_SAMPLES_CTE},
errors AS (
    SELECT unnest(range(1, 7)) AS step, unnest(targets) - inputs[24] AS miss FROM samples WHERE split_name = 'test')
SELECT horizon::INTEGER AS horizon, count(miss) AS pairs, sqrt(avg(miss * miss)) AS rmse
FROM range(7) horizons(horizon) LEFT JOIN errors ON horizon IN (0, step) GROUP BY ALL"""
