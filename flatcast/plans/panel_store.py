"""Storage and incremental updates for the monthly panel and the town code lookup table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from flatcast import schemas
from flatcast.functions.dates import month_start
from flatcast.operators import towns
from flatcast.operators.features import with_features
from flatcast.operators.panel import MEAN_COLUMNS
from flatcast.plans.ingestion import read_features
from flatcast.sources import tables
from flatcast.sources.id_sets import IdSet
from flatcast.sources.state import (
    PARTITION_COLUMN,
    StateStore,
    collect_partition_values,
)
from flatcast.sources.workspace import materialize

_TOWN_MONTH_SCHEMA = {"year": "int", "town": "string", "year_month": "date"}
_AGGREGATES_SCHEMA = {
    "n_sales": "bigint",
    "n_added": "bigint",
    **{f"{col_name}_sum": "double" for col_name in MEAN_COLUMNS},
    **{f"{col_name}_count": "bigint" for col_name in MEAN_COLUMNS},
}
_TOTALS_SCHEMA = _TOWN_MONTH_SCHEMA | _AGGREGATES_SCHEMA


@dataclass(frozen=True)
class PanelStore:
    """Stores sums and counts per town and month, partitioned by year, along with the IDs of processed sales.

    Each update commits the affected years' totals and the new IDs atomically, so retrying or resuming
    it never double-counts a sale. Historical sales are never rescanned.
    """

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, features: DataFrame, path: str) -> Self:
        """Create the store from historical sales, overwriting any existing panel."""
        state = StateStore(features.sparkSession, path)
        panel_inputs = _select_panel_inputs(features)
        totals = _totals(panel_inputs, is_added=False).withColumn(
            PARTITION_COLUMN, col("year")
        )
        state.replace(
            {"totals": totals} | IdSet(state, "ids").adding(panel_inputs, afresh=True),
            afresh=True,
        )
        return cls(features.sparkSession, path)

    def upsert(self, sales: DataFrame) -> None:
        """Merge new sales, including late arrivals, into the totals for their sale month, ignoring duplicates."""
        state = self._open()
        processed_ids = IdSet(state, "ids")
        new_sales = materialize(
            processed_ids.unseen(_select_panel_inputs(with_features(sales)))
        )
        existing_totals = state.read(
            "totals", _TOTALS_SCHEMA, collect_partition_values(new_sales, col("year"))
        )
        by_town_month = existing_totals.unionByName(
            _totals(new_sales, is_added=True)
        ).groupBy(*_TOWN_MONTH_SCHEMA)
        totals = by_town_month.agg(
            *(F.sum(col_name).alias(col_name) for col_name in _AGGREGATES_SCHEMA)
        ).withColumn(PARTITION_COLUMN, col("year"))
        state.replace({"totals": totals} | processed_ids.adding(new_sales))

    def read(self) -> DataFrame:
        """Return the monthly town panel. ``n_added`` counts the sales added since the store was created."""
        means = (
            try_divide(f"{col_name}_sum", f"{col_name}_count").alias(col_name)
            for col_name in MEAN_COLUMNS
        )
        return (
            self._open()
            .read("totals", _TOTALS_SCHEMA)
            .select("town", "year_month", "n_sales", *means, "n_added")
        )

    def _open(self) -> StateStore:
        state = StateStore(self.spark, self.path)
        if state.version < 0:
            raise FileNotFoundError(f"There is no stored panel at {self.path}.")
        return state


def store_town_panel(spark: SparkSession, features_path: str, panel_path: str) -> None:
    """Build and store the monthly town panel from a feature table with row IDs."""
    PanelStore.create(read_features(spark, features_path), panel_path)


def upsert_town_panel(
    spark: SparkSession, new_sales_path: str, panel_path: str
) -> DataFrame:
    """Upsert new and late-arriving sales into the stored panel."""
    store = PanelStore(spark, panel_path)
    store.upsert(tables.read_parquet(spark, new_sales_path, schemas.KEYED_SALE_SCHEMA))
    return store.read()


def store_town_codes(
    spark: SparkSession, sales_path: str, codes_path: str
) -> DataFrame:
    """Write a lookup table of the towns in a sales table, with codes assigned alphabetically."""
    return tables.write_and_reload(
        towns.town_codes(tables.read_parquet(spark, sales_path, {"town": "string"})),
        codes_path,
    )


def extend_town_codes(
    spark: SparkSession, new_sales_path: str, codes_path: str
) -> DataFrame:
    """Append codes for new towns to the stored lookup table and return the full table."""
    return towns.extend_stored_codes(
        codes_path, tables.read_parquet(spark, new_sales_path, {"town": "string"})
    )


def _select_panel_inputs(features: DataFrame) -> DataFrame:
    value_cols = (
        col(source_col).cast("double").alias(col_name)
        for col_name, source_col in MEAN_COLUMNS.items()
    )
    return features.select(
        "row_id", "year", "town", month_start("month").alias("year_month"), *value_cols
    )


def _totals(panel_inputs: DataFrame, is_added: bool) -> DataFrame:
    return panel_inputs.groupBy(*_TOWN_MONTH_SCHEMA).agg(
        count("*").alias("n_sales"),
        count_if(lit(is_added)).alias("n_added"),
        *(F.sum(col_name).alias(f"{col_name}_sum") for col_name in MEAN_COLUMNS),
        *(count(col_name).alias(f"{col_name}_count") for col_name in MEAN_COLUMNS),
    )
