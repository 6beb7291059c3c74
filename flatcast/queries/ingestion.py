"""Queries that load, clean, update and export sales."""

from pyspark.sql import DataFrame, SparkSession

from flatcast import schemas
from flatcast.operators import cleaning, deliveries
from flatcast.operators.features import normalize_types
from flatcast.plans import ingestion as jobs
from flatcast.queries import inputs
from flatcast.queries import sql_parts as sql
from flatcast.sources.exports import read_exports
from flatcast.sources.extracts import read_extracts
from flatcast.sources.tables import EXTRACT_TABLES, read_parquet, read_table, table_path
from flatcast.sources.workspace import new_workspace

_FEATURE_TABLE = schemas.KEYED_SALE_SCHEMA | schemas.SALE_FEATURES_SCHEMA


def ingest_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge raw CSV extracts with differing schemas into one typed, cleaned table."""
    workspace = new_workspace(spark)
    extract_paths = inputs.write_extracts_as_csv(spark, sf_dir, workspace)
    jobs.ingest_extracts(
        spark, extract_paths, f"{workspace}/cleaned", f"{workspace}/cleaned_csv"
    )
    return read_parquet(spark, f"{workspace}/cleaned", schemas.SALE_SCHEMA)


INGEST_EXTRACTS_SQL = f"WITH {sql.RAW_EXTRACTS_CTE} SELECT {sql.SALE_COLUMNS} FROM ({sql.cleaned('raw', 'source_table')})"


def quarantine_bad_extract_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unmodified extract rows rejected during cleaning, with the rejection reason for each."""
    return jobs.quarantine_extract_rows(
        spark, inputs.extract_paths(sf_dir), new_workspace(spark)
    )


QUARANTINE_BAD_EXTRACT_ROWS_SQL = f"""
WITH {sql.RAW_EXTRACTS_CTE}
SELECT source_table,
    CASE WHEN {sql.parse_column_sql("month")} IS NULL THEN 'month'
        WHEN {sql.parse_column_sql("resale_price")} IS NULL THEN 'resale_price'
        WHEN {sql.is_missing_sql("town")} THEN 'town'
        WHEN {sql.is_missing_sql("flat_type")} THEN 'flat_type' END AS reason,
    {sql.SALE_COLUMNS}
FROM raw WHERE reason IS NOT NULL"""


def extract_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing and unparseable values per extract and column."""
    return cleaning.quality_report(read_extracts(spark, inputs.extract_paths(sf_dir)))


EXTRACT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{col_name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({sql.is_missing_sql(col_name)}) AS n_missing,
        count(*) FILTER (NOT {sql.is_missing_sql(col_name)} AND {sql.parse_column_sql(col_name)} IS NULL) AS n_unreadable
    FROM {table}"""
    for table in EXTRACT_TABLES
    for col_name in schemas.SALE_SCHEMA
)


def repeated_extract_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate sales within a single extract or across overlapping extracts."""
    return cleaning.find_duplicate_sales(
        read_extracts(spark, inputs.extract_paths(sf_dir))
    )


REPEATED_EXTRACT_SALES_SQL = f"""
WITH {sql.RAW_EXTRACTS_CTE}
SELECT {sql.SALE_COLUMNS}, count(*) AS n_copies, count(DISTINCT source_table)::INT AS n_extracts
FROM ({sql.cleaned("raw", "source_table")}) GROUP BY ALL HAVING count(*) > 1"""


def read_headed_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all delivery lines into string columns, matched by name using each file's header."""
    files_df = read_table(spark, sf_dir, "delivery_files")
    lines_df = read_table(spark, sf_dir, "delivery_lines")
    return deliveries.parse_deliveries(files_df, lines_df).drop("delivered_at")


READ_HEADED_DELIVERIES_SQL = f"WITH {sql.DELIVERED_CTE} SELECT * FROM delivered"


def reconcile_reissued_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count added and withdrawn sales per month and delivery, relative to the previous delivery."""
    files_path = table_path(sf_dir, "delivery_files")
    lines_path = table_path(sf_dir, "delivery_lines")
    return jobs.reconcile_reissued_months(
        spark, files_path, lines_path, new_workspace(spark)
    )


RECONCILE_REISSUED_MONTHS_SQL = f"""
WITH {sql.DELIVERED_CTE},
clean AS (SELECT *, date_trunc('month', month)::DATE AS year_month FROM ({sql.cleaned("delivered", "file_id")})),
issues AS (
    SELECT year_month, file_id,
        lag(file_id) OVER (PARTITION BY year_month ORDER BY delivered_at, file_id) AS previous_file_id, n_sales
    FROM (SELECT year_month, file_id, count(*) AS n_sales FROM clean GROUP BY ALL) JOIN delivery_files USING (file_id)),
stated AS (SELECT year_month, file_id, {sql.SALE_COLUMNS} FROM clean),
before AS (
    SELECT i.year_month, i.file_id, {sql.SALE_COLUMNS}
    FROM issues i JOIN clean c ON c.year_month = i.year_month AND c.file_id = i.previous_file_id),
added AS (SELECT year_month, file_id, count(*) AS n FROM (FROM stated EXCEPT ALL FROM before) GROUP BY ALL),
withdrawn AS (SELECT year_month, file_id, count(*) AS n FROM (FROM before EXCEPT ALL FROM stated) GROUP BY ALL)
SELECT issues.*, coalesce(added.n, 0) AS n_added, coalesce(withdrawn.n, 0) AS n_withdrawn
FROM issues LEFT JOIN added USING (year_month, file_id) LEFT JOIN withdrawn USING (year_month, file_id)"""


def replace_reissued_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned table with each reissued month overwritten by its latest delivery, identified by ``file_id``."""
    output_path = new_workspace(spark)
    jobs.store_sales_by_month(spark, table_path(sf_dir, "resales"), output_path)
    files_path = table_path(sf_dir, "delivery_files")
    lines_path = table_path(sf_dir, "delivery_lines")
    jobs.replace_reissued_months(spark, files_path, lines_path, output_path)
    return read_parquet(
        spark, output_path, {**schemas.SALE_SCHEMA, "file_id": "bigint"}
    )


REPLACE_REISSUED_MONTHS_SQL = f"""
WITH {sql.DELIVERED_CTE},
clean AS ({sql.cleaned("delivered", "file_id")}),
winning AS (
    SELECT {sql.SALE_COLUMNS}, file_id FROM clean JOIN delivery_files USING (file_id)
    QUALIFY rank() OVER (PARTITION BY date_trunc('month', month) ORDER BY delivered_at DESC, file_id DESC) = 1)
SELECT * FROM winning
UNION ALL
SELECT {sql.SALE_COLUMNS}, NULL FROM resales
WHERE date_trunc('month', month) NOT IN (SELECT date_trunc('month', month) FROM winning)"""


def build_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table: every cleaned sale with its calendar, age, storey, size and unit-price features."""
    return read_parquet(
        spark,
        inputs.write_feature_table(spark, sf_dir, new_workspace(spark)),
        _FEATURE_TABLE,
    )


BUILD_FEATURE_TABLE_SQL = sql.with_features_sql("resales")


def merge_new_sale_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge newly registered sales into the feature table on ``row_id`` and return the updated table."""
    features_path = new_workspace(spark)
    jobs.build_feature_table(
        spark, table_path(sf_dir, "resales"), features_path, by_year=True
    )
    jobs.merge_new_sales(spark, table_path(sf_dir, "new_resales"), features_path)
    return read_parquet(spark, features_path, _FEATURE_TABLE)


MERGE_NEW_SALE_FEATURES_SQL = f"WITH {sql.ALL_SALES_CTE} SELECT * FROM all_features"


def normalize_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new sales feed with boolean and nested columns cast to strings."""
    return normalize_types(spark.read.parquet(table_path(sf_dir, "new_resales")))


NORMALIZE_COLUMN_TYPES_SQL = f"""
SELECT row_id, {sql.SALE_COLUMNS}, registered_at, first_resale::VARCHAR AS first_resale,
    CASE WHEN len(remarks) = 0 THEN '[]'
        ELSE '[' || array_to_string([coalesce(remark, 'null') FOR remark IN remarks], ', ') || ']' END AS remarks,
    CASE WHEN origin::VARCHAR IS NOT NULL THEN
        '{{' || coalesce(origin.office, 'null') || ', ' || coalesce(origin.counter_no::VARCHAR, 'null') || '}}'
        END AS origin
FROM new_resales"""


def export_three_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the candidate flats as Parquet, CSV and JSON Lines, and read all three exports back."""
    export_path = new_workspace(spark)
    jobs.export_table(spark, table_path(sf_dir, "candidate_flats"), export_path)
    return read_exports(spark, export_path, schemas.CANDIDATE_FLAT_SCHEMA)


EXPORT_THREE_FORMATS_SQL = """
SELECT 'parquet' AS export_format, * FROM candidate_flats
UNION ALL SELECT 'json', * FROM candidate_flats
UNION ALL SELECT 'csv', nullif(month, ''), year, month_num, nullif(town, ''), nullif(flat_type, ''),
    nullif(flat_model, ''), floor_area_sqm, storey_median, flat_age FROM candidate_flats"""
