"""Reference DuckDB SQL for the traffic queries, run against views named after the input tables."""

from gridlark.plans import sql_parts

_IS_CLEAN = """vehicle_type IN ('Car', 'Motorcycle', 'Bus') AND traffic_density IN ('Low', 'Medium', 'High')
    AND ts IS NOT NULL AND isfinite(x_coord) AND isfinite(y_coord) AND isfinite(speed)"""


def _clean_rows_cte(source: str) -> str:
    return f"""
WITH clean AS (
    SELECT *, hour(ts)::INTEGER AS hour_of_day, (isodow(ts) - 1)::INTEGER AS day_of_week,
           (hour(ts) IN (7, 8, 9, 16, 17, 18))::INTEGER AS rush_hour,
           round_even(x_coord * 10, 0)::BIGINT AS cell_x, round_even(y_coord * 10, 0)::BIGINT AS cell_y,
           (vehicle_type IN ('Car', 'Bus'))::INTEGER AS is_large, (traffic_density = 'High')::INTEGER AS is_high,
           CASE traffic_density WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END AS density_code
    FROM {source} WHERE {_IS_CLEAN}),
scored AS (
    SELECT *, round_even(unrounded * 100, 0) / 100 AS severity
    FROM (SELECT *, 100 * (0.6e0 * density_code / 2 + 0.4e0 * (1 - speed / nullif(max(speed) OVER (), 0))) AS unrounded
          FROM clean))"""


_CLEAN_CTE = _clean_rows_cte("traffic_observations")
_CELL_AGGREGATES = """cell_x, cell_y, count(*) AS observations, sum(is_high)::BIGINT AS high_count,
    avg(is_high) AS congestion_share"""

CSV_LOAD = sql_parts.csv_load(
    "traffic_csv_lines",
    {
        "ts": ("timestamp", "TIMESTAMP"),
        "x_coord": ("x_coord", "DOUBLE"),
        "y_coord": ("y_coord", "DOUBLE"),
        "vehicle_type": ("vehicle_type", "VARCHAR"),
        "speed": ("speed", "DOUBLE"),
        "traffic_density": ("traffic_density", "VARCHAR"),
    },
    by_header=False,
)

PREVIEW = "SELECT * FROM traffic_observations ORDER BY obs_id LIMIT 5"

RAW_COLUMNS = sql_parts.column_profile(
    "traffic_observations",
    {
        "obs_id": "bigint",
        "ts": "timestamp_ntz",
        "x_coord": "double",
        "y_coord": "double",
        "vehicle_type": "string",
        "speed": "double",
        "traffic_density": "string",
    },
)

RAW_STATISTICS = sql_parts.summary_statistics(
    "traffic_observations",
    ["x_coord", "y_coord", "speed"],
    {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9},
)

MISSING_AUDIT = """
WITH cells AS (
    SELECT obs_id,
           unnest(['ts', 'x_coord', 'y_coord', 'vehicle_type', 'speed', 'traffic_density']) AS scope,
           unnest([ts IS NULL, isfinite(x_coord) IS NOT TRUE, isfinite(y_coord) IS NOT TRUE,
                   vehicle_type IS NULL, isfinite(speed) IS NOT TRUE, traffic_density IS NULL]) AS is_missing,
           unnest([false, false, false, vehicle_type NOT IN ('Car', 'Motorcycle', 'Bus'),
                   false, traffic_density NOT IN ('Low', 'Medium', 'High')]) AS is_unlisted
    FROM traffic_observations),
flags AS (
    SELECT scope, is_missing, is_unlisted FROM cells
    UNION ALL SELECT 'all_cells', is_missing, is_unlisted FROM cells
    UNION ALL SELECT 'all_rows', bool_or(is_missing), bool_or(is_unlisted) FROM cells GROUP BY obs_id
    UNION ALL SELECT unnest(['ts', 'x_coord', 'y_coord', 'vehicle_type', 'speed', 'traffic_density',
                             'all_cells', 'all_rows']), false, false)
SELECT scope, count(*) FILTER (is_missing) AS missing, count(*) FILTER (is_unlisted) AS unlisted,
       count(*) FILTER (is_missing OR is_unlisted) AS unusable
FROM flags GROUP BY scope"""

CLEAN_TABLE = f"""{_CLEAN_CTE}
SELECT obs_id, ts AS observed_at, x_coord, y_coord,
       CASE vehicle_type WHEN 'Car' THEN 'o_to' WHEN 'Motorcycle' THEN 'xe_may' ELSE 'xe_buyt' END AS vehicle,
       speed, ['thap', 'trung_binh', 'cao'][density_code + 1] AS density, density_code
FROM clean"""

OBSERVATION_FEATURES = f"""{_CLEAN_CTE}
SELECT obs_id, hour_of_day, day_of_week, rush_hour, cell_x, cell_y,
       avg(is_large) OVER (PARTITION BY cell_x, cell_y, hour_of_day) AS large_vehicle_ratio
FROM clean"""

LARGE_VEHICLE_RATIO = f"""{_CLEAN_CTE}
SELECT cell_x, cell_y, hour_of_day, count(*) AS observations, sum(is_large)::BIGINT AS large_vehicles,
       avg(is_large) AS large_vehicle_ratio
FROM clean GROUP BY ALL"""

SEVERITY = f"{_CLEAN_CTE} SELECT obs_id, density_code, severity FROM scored"

TOP_SEVERE = f"""{_CLEAN_CTE}
SELECT row_number() OVER (ORDER BY severity DESC NULLS LAST, obs_id)::INTEGER AS rank_no,
       obs_id, ts, x_coord, y_coord, traffic_density, speed, severity
FROM scored ORDER BY rank_no LIMIT 5"""

HOURLY_SEVERITY = f"""{_CLEAN_CTE}
SELECT hour_of_day, count(*) AS observations, avg(severity) AS mean_severity FROM scored GROUP BY ALL"""


def _axis_bins_sql(axis: str) -> str:
    return f"""(
    SELECT i::INTEGER AS {axis}_bin,
           CASE WHEN i = 0 THEN low - 0.001e0 * spread ELSE low + i * ((high - low) / 20) END AS {axis}_lo,
           CASE WHEN i = 19 THEN high ELSE low + (i + 1) * ((high - low) / 20) END AS {axis}_hi
    FROM (SELECT unnest(range(20)) AS i, spread, least_value - margin AS low, greatest_value + margin AS high
          FROM (SELECT min({axis}_coord) AS least_value, max({axis}_coord) AS greatest_value,
                       greatest_value - least_value AS spread,
                       CASE WHEN spread > 0 THEN 0 WHEN least_value = 0 THEN 0.001e0
                            ELSE 0.001e0 * abs(least_value) END AS margin
                FROM clean HAVING count(*) > 0)))"""


SEVERITY_HEAT_MAP = f"""{_CLEAN_CTE},
grid AS (SELECT * FROM {_axis_bins_sql("y")}, {_axis_bins_sql("x")})
SELECT y_bin, x_bin, y_lo, y_hi, x_lo, x_hi, count(obs_id) AS observations, avg(severity) AS mean_severity
FROM grid LEFT JOIN scored ON x_coord > x_lo AND x_coord <= x_hi AND y_coord > y_lo AND y_coord <= y_hi
GROUP BY ALL"""

SEVERITY_MATRIX = f"""
SELECT y_bin, {", ".join(f"max(mean_severity) FILTER (x_bin = {index}) AS x_bin_{index}" for index in range(20))}
FROM ({SEVERITY_HEAT_MAP}) GROUP BY y_bin"""

CONGESTION_FREQUENCY = f"{_CLEAN_CTE} SELECT {_CELL_AGGREGATES} FROM clean GROUP BY ALL"

CONGESTED_CELLS = f"SELECT * FROM ({CONGESTION_FREQUENCY}) WHERE congestion_share > 0.5"

CONGESTION_MAP = (
    f"SELECT *, congestion_share > 0.5 AS congested FROM ({CONGESTION_FREQUENCY})"
)

CELL_PROFILE = f"""{_CLEAN_CTE}
SELECT cell_x, cell_y, count(*) AS observations, avg(speed) AS mean_speed, avg(hour_of_day) AS mean_hour,
       avg(rush_hour) AS rush_share, first(traffic_density ORDER BY alike DESC, traffic_density) AS modal_density,
       avg(severity) AS mean_severity, min(severity) AS min_severity, max(severity) AS max_severity,
       stddev_samp(severity) AS std_severity
FROM (SELECT *, count(*) OVER (PARTITION BY cell_x, cell_y, traffic_density) AS alike FROM scored)
GROUP BY ALL"""

VEHICLE_SEVERITY_CURVES = f"""{_CLEAN_CTE},
curves AS (
    SELECT vehicle_type, count(*) AS n, stddev_samp(severity) * pow(n, -0.2) AS bandwidth,
           min(severity) - 3 * bandwidth AS low, max(severity) + 3 * bandwidth AS high
    FROM scored GROUP BY vehicle_type HAVING min(severity) < max(severity)),
points AS (
    SELECT *, low + point_no * (high - low) / 199 AS point
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM curves))
SELECT vehicle_type, point_no, n, bandwidth, point AS severity,
       avg(exp(-0.5 * pow((point - scored.severity) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN scored USING (vehicle_type) GROUP BY vehicle_type, point_no, n, bandwidth, point"""

SUMMARY_REPORT = f"""{_CLEAN_CTE}
SELECT 'row_count' AS metric, 'all' AS category, count(*)::DOUBLE AS metric_value FROM clean
UNION ALL SELECT 'mean_speed', 'all', avg(speed) FROM clean
UNION ALL SELECT 'mean_severity', 'all', avg(severity) FROM scored
UNION ALL SELECT 'vehicle_share', vehicle_type, count(*) / sum(count(*)) OVER () FROM clean GROUP BY 2
UNION ALL SELECT 'density_share', traffic_density, count(*) / sum(count(*)) OVER () FROM clean GROUP BY 2"""

_BASELINE_CTE = f"""{_CLEAN_CTE},
guesses AS (
    SELECT traffic_density AS actual,
           first(traffic_density) OVER (PARTITION BY cell_x, cell_y, rush_hour ORDER BY alike DESC, traffic_density)
               AS predicted
    FROM (SELECT *, count(*) OVER (PARTITION BY cell_x, cell_y, rush_hour, traffic_density) AS alike FROM clean)),
densities AS (SELECT unnest(['Low', 'Medium', 'High']) AS label)"""

BASELINE_CONFUSION = f"""{_BASELINE_CTE}
SELECT a.label AS actual, p.label AS predicted,
       (SELECT count(*) FROM guesses g WHERE g.actual = a.label AND g.predicted = p.label) AS observations
FROM densities a, densities p"""

BASELINE_REPORT = f"""{_BASELINE_CTE},
classes AS (
    SELECT label, coalesce(hits / nullif(guessed, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score, 2 * hits / (guessed + support) AS f1_score, support
    FROM (SELECT label, count(*) FILTER (actual = predicted) AS hits, count(*) FILTER (predicted = label) AS guessed,
                 count(*) FILTER (actual = label) AS support
          FROM densities JOIN guesses ON label IN (actual, predicted) GROUP BY label))
SELECT * FROM classes
UNION ALL SELECT 'macro_avg', coalesce(avg(COLUMNS('_score')), 0), (SELECT count(*) FROM guesses) FROM classes
UNION ALL SELECT 'weighted_avg', coalesce(sum(COLUMNS('_score') * support) / sum(support), 0),
                 (SELECT count(*) FROM guesses) FROM classes
UNION ALL SELECT 'accuracy', hit_rate, hit_rate, hit_rate, total
          FROM (SELECT coalesce(avg((actual = predicted)::INTEGER), 0) AS hit_rate, count(*) AS total FROM guesses)"""

REFRESHED_CELLS = f"""{_clean_rows_cte(f"(FROM traffic_observations UNION ALL BY NAME FROM ({CSV_LOAD}))")}
SELECT {_CELL_AGGREGATES}, avg(unrounded) AS mean_severity FROM scored GROUP BY ALL"""

INGESTED_LINES = f"""{_clean_rows_cte(f"({CSV_LOAD})")}
SELECT line_id, ts, x_coord, y_coord, vehicle_type, speed, traffic_density, day_of_week, rush_hour, cell_x, cell_y
FROM clean"""

HOURLY_REPORT = f"""{_CLEAN_CTE}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS observations, avg(speed) AS mean_speed,
       avg(is_large) AS large_vehicle_ratio, avg(is_high) AS high_share
FROM clean GROUP BY ALL"""
