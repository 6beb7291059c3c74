"""Shared DuckDB SQL fragments. The ``*_CTE`` constants are CTE definitions for use in a ``WITH`` clause."""

from flatcast.schemas import FORECAST_FEATURES, SALE_SCHEMA
from flatcast.sources.tables import EXTRACT_TABLES

SALE_COLUMNS = ", ".join(SALE_SCHEMA)


def is_missing_sql(column: str) -> str:
    """Build a predicate that checks whether a raw string is null, empty or a missing-value marker."""
    return f"coalesce({column} IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan'), true)"


def parse_column_sql(column: str) -> str:
    """Build an expression that parses a raw sale column into its schema type."""
    trimmed_expr = f"trim({column}, ' ')"
    number_expr = f"""CASE WHEN regexp_full_match({trimmed_expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({trimmed_expr} AS DOUBLE)) THEN TRY_CAST({trimmed_expr} AS DOUBLE) END"""
    return {
        "string": f"CASE WHEN NOT {is_missing_sql(column)} THEN {column} END",
        "date": f"coalesce({parse_date_sql(trimmed_expr)}, {parse_date_sql(f'''({trimmed_expr} || '-01')''')})",
        "double": number_expr,
        "int": f"TRY_CAST(trunc({number_expr}) AS INT)",
    }[SALE_SCHEMA[column]]


def parse_date_sql(expr: str) -> str:
    """Build an expression that parses a strict yyyy-MM-dd date, yielding null for invalid input."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST({expr} AS DATE) END"""


def cleaned(raw_table: str, passthrough_column: str) -> str:
    """Build a query that parses raw sales, drops rows missing required fields and passes through one extra column."""
    select_list = ", ".join(
        f"{parse_column_sql(name)} AS {name}" for name in SALE_SCHEMA
    )
    return f"""SELECT * FROM (SELECT {passthrough_column}, {select_list} FROM {raw_table})
    WHERE month IS NOT NULL AND resale_price IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL"""


def with_features_sql(sales_table: str) -> str:
    """Build a query that adds the eight derived feature columns to a sales table."""
    return f"""SELECT *,
        CASE WHEN storey_high <> 0 THEN (storey_low::DOUBLE + storey_high) / 2 ELSE storey_low END AS storey_median,
        CASE WHEN floor_area_sqm < 70 THEN 'small' WHEN floor_area_sqm < 100 THEN 'medium' ELSE 'large' END
            AS area_category,
        resale_price / nullif(floor_area_sqm, 0) AS price_per_sqm
    FROM (
        SELECT *, year(month)::INT AS year, month(month)::INT AS month_num,
            TRY_CAST(2025 - lease_commence_date::BIGINT AS INT) AS flat_age,
            TRY_CAST(regexp_extract(storey_range, '([0-9]+)[^0-9]+([0-9]+)', 1) AS INT) AS storey_low,
            TRY_CAST(regexp_extract(storey_range, '([0-9]+)[^0-9]+([0-9]+)', 2) AS INT) AS storey_high
        FROM {sales_table})"""


def monthly_panel_sql(features_table: str) -> str:
    """Build a query that aggregates a feature table into the monthly town panel."""
    return f"""SELECT town, date_trunc('month', month)::DATE AS year_month, count(*) AS n_sales,
        avg(resale_price) AS resale_price, avg(floor_area_sqm) AS floor_area_sqm, avg(flat_age) AS flat_age,
        avg(storey_median) AS storey_median, avg(price_per_sqm) AS psm
    FROM {features_table} GROUP BY ALL"""


def latest_lags_sql(panel_table: str) -> str:
    """Build a query that selects each town's latest lag snapshot from a panel."""
    return f"""SELECT town, year_month AS last_month, resale_price AS lag_1, lead(resale_price, 1) OVER w AS lag_2,
        lead(resale_price, 2) OVER w AS lag_3, floor_area_sqm, flat_age, storey_median, psm
    FROM {panel_table} WINDOW w AS (PARTITION BY town ORDER BY year_month DESC)
    QUALIFY row_number() OVER w = 1 AND lag_3 IS NOT NULL"""


def unpivot_labels_sql(
    table: str, columns: tuple[str, ...] = ("town", "flat_type", "flat_model")
) -> str:
    """Build a query that unpivots categorical columns into ``(column_name, label)`` rows."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name} AS label FROM {table}"
        for name in columns
    )


def error_metrics_sql(
    actual_column: str, prediction_column: str, *metric_names: str
) -> str:
    """Build a select list that computes the requested error metrics."""
    error_expr = f"({prediction_column} - {actual_column})"
    metric_exprs = {
        "rmse": f"sqrt(avg({error_expr} * {error_expr}))",
        "mae": f"avg(abs({error_expr}))",
        "r2": f"1 - avg({error_expr} * {error_expr}) / nullif(var_pop({actual_column}), 0)",
        "mape": f"100 * avg(abs({error_expr} / nullif({actual_column}, 0)))",
    }
    return ", ".join(f"{metric_exprs[name]} AS {name}" for name in metric_names)


def _json_string_sql(key: str) -> str:
    return f"CASE WHEN json_type(body, '$.{key}') = 'VARCHAR' THEN body ->> '$.{key}' END AS \"{key}\""


def _json_number_sql(key: str) -> str:
    number_expr = f"TRY_CAST(body ->> '$.{key}' AS DOUBLE)"
    return f"""CASE WHEN json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({number_expr})
        THEN {number_expr} END AS "{key}" """


RAW_EXTRACTS_CTE = "raw AS ({})".format(
    " UNION ALL ".join(
        f"SELECT '{name}' AS source_table, {SALE_COLUMNS} FROM {name}"
        for name in EXTRACT_TABLES
    )
)

_CSV_FIELDS_EXPR = """[nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    FOR f IN regexp_extract_all({} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""

DELIVERED_CTE = f"""headers AS (
    SELECT file_id,
        [replace(lower(trim(name, ' ')), ' ', '_') FOR name IN {_CSV_FIELDS_EXPR.format("header_line")}] AS names
    FROM delivery_files),
records AS (SELECT file_id, {_CSV_FIELDS_EXPR.format("line_text")} AS fields FROM delivery_lines WHERE line_text <> ''),
delivered AS (
    SELECT file_id, {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in SALE_SCHEMA)}
    FROM records JOIN headers USING (file_id))"""

FEATURES_CTE = f"features AS ({with_features_sql('resales')})"

ALL_SALES_CTE = f"""added AS (
    SELECT DISTINCT row_id, {SALE_COLUMNS} FROM new_resales WHERE row_id NOT IN (SELECT row_id FROM resales)),
all_sales AS (SELECT row_id, {SALE_COLUMNS} FROM resales UNION ALL SELECT * FROM added),
all_features AS ({with_features_sql("all_sales")})"""

TOWN_CODES_CTE = """codes AS (
    SELECT town, (row_number() OVER (ORDER BY town) - 1)::INT AS town_index FROM (SELECT DISTINCT town FROM resales))"""

PANEL_CTE = f"{FEATURES_CTE}, panel AS ({monthly_panel_sql('features')})"

LAGGED_PANEL_CTE = f"""{PANEL_CTE}, lagged AS (
    SELECT *, lag(resale_price, 1) OVER w AS lag_1, lag(resale_price, 2) OVER w AS lag_2,
        lag(resale_price, 3) OVER w AS lag_3
    FROM panel WINDOW w AS (PARTITION BY town ORDER BY year_month))"""

TRAINING_ROWS_CTE = f"""{LAGGED_PANEL_CTE}, {TOWN_CODES_CTE}, training AS (
    SELECT town, year_month, resale_price, floor_area_sqm, flat_age, storey_median, psm, lag_1, lag_2, lag_3,
        month(year_month)::INT AS month_num, year(year_month)::INT AS year, town_index
    FROM lagged JOIN codes USING (town)
    WHERE lag_3 + floor_area_sqm + flat_age + storey_median + psm IS NOT NULL)"""

SNAPSHOT_CTE = (
    f"{PANEL_CTE}, {TOWN_CODES_CTE}, snapshot AS ({latest_lags_sql('panel')})"
)

_MISSING_FIELD_CASES = " ".join(
    f"WHEN \"{key}\" IS NULL THEN '{key}'"
    for key in ("timestamp", "town", *FORECAST_FEATURES)
)

REQUESTS_CTE = f"""bodies AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body
    FROM request_messages),
decoded AS (
    SELECT *, {_json_string_sql("timestamp")}, {_json_string_sql("town")},
        {", ".join(map(_json_number_sql, (*FORECAST_FEATURES, "resale_price")))}
    FROM bodies),
checked AS (
    SELECT *, CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN body IS NULL THEN 'malformed' {_MISSING_FIELD_CASES} END
        AS reason
    FROM decoded),
requests AS (SELECT * EXCLUDE (payload, body, reason) FROM checked WHERE reason IS NULL)"""
