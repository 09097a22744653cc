"""Shared SQL fragments for the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Mapping

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def csv_fields(lines_table: str) -> str:
    """Common table expressions ``headers`` and ``records`` over a lines table; broken quoting gives null."""
    return f"""
split AS (
    SELECT line_id, file_id, line_no,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
               regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)
           END AS fields
    FROM {lines_table} WHERE line_text <> ''),
headers AS (SELECT file_id, fields AS names FROM split WHERE line_no = 1),
records AS (
    SELECT line_id, file_id,
           list_transform(fields, lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN f END) AS fields
    FROM split WHERE line_no <> 1)"""


def strict_cast(expr: str, sql_type: str) -> str:
    """Build an expression that strictly casts the string ``expr`` to ``sql_type``, yielding null on failure."""
    if sql_type == "VARCHAR":
        return expr
    if sql_type == "TIMESTAMP":
        return rf"""CASE
            WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:[0-5]\d')
            THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
            THEN try_strptime({expr}, '%m/%d/%Y %H:%M') END"""
    cast_expr = f"TRY_CAST(trim({expr}) AS {sql_type})"
    number_pattern = (
        r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?" if sql_type == "DOUBLE" else r"\d+"
    )
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?{number_pattern} *') AND isfinite({cast_expr}) THEN {cast_expr} END"


def csv_load(
    lines_table: str, columns: Mapping[str, tuple[str, str]], by_header: bool
) -> str:
    """Build a query for each record's parse status and typed values; ``columns`` maps name to (header, SQL type)."""
    text_exprs = ", ".join(
        (
            f"fields[list_position(names, '{header}')] AS {name}_text"
            if by_header
            else f"fields[{position}] AS {name}_text"
        )
        for position, (name, (header, _)) in enumerate(columns.items(), 1)
    )
    cast_exprs = ", ".join(
        f"{strict_cast(name + '_text', sql_type)} AS {name}"
        for name, (_, sql_type) in columns.items()
    )
    cast_failed = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in columns
    )
    output_exprs = ", ".join(
        f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in columns
    )
    expected_field_count = "len(names)" if by_header else len(columns)
    return f"""
WITH {csv_fields(lines_table)},
texts AS (SELECT line_id, len(fields) = {expected_field_count} AS fits, {text_exprs} FROM records LEFT JOIN headers USING (file_id)),
typed AS (SELECT *, {cast_exprs} FROM texts),
judged AS (
    SELECT *, CASE WHEN fits IS NOT TRUE THEN 'bad_fields' WHEN {cast_failed} THEN 'bad_value' ELSE 'ok' END AS status
    FROM typed)
SELECT line_id, status, {output_exprs} FROM judged"""


def column_profile(table: str, column_types: Mapping[str, str]) -> str:
    """Build a query that counts present and missing values for each column in ``column_types``."""

    def build_select(name: str, data_type: str) -> str:
        present_count = (
            f"count(*) FILTER (isfinite({name}))"
            if data_type == "double"
            else f"count({name})"
        )
        return f"""
        SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count, {present_count} AS present,
               count(*) - {present_count} AS missing, count(*) > {present_count} AS any_missing FROM {table}"""

    return " UNION ALL ".join(build_select(*column) for column in column_types.items())


def summary_statistics(
    table: str, columns: list[str], quantiles: Mapping[str, float]
) -> str:
    """Build a query for the count, mean, standard deviation, min, max and quantiles of each column's finite values."""
    quantile_exprs = ", ".join(
        f"quantile_cont(v, {probability}::DOUBLE) AS {name}"
        for name, probability in quantiles.items()
    )
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value,
               min(v) AS min_value, {quantile_exprs}, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM {table}) WHERE isfinite(v)"""
        for name in columns
    )
