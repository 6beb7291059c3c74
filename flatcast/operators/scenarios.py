"""Generate any number of synthetic flats for what-if scenarios from historical sales statistics."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bround,
    coalesce,
    col,
    count,
    date_add,
    date_format,
    expr,
    grouping,
    lit,
    when,
)

from flatcast.functions.dates import calendar_parts
from flatcast.functions.draws import DEFAULT_SEED, KeyedRandom, clamp
from flatcast.operators import profiles
from flatcast.operators.frames import range_frame
from flatcast.operators.lookups import with_join_hint
from flatcast.operators.numbering import with_preceding_weight
from flatcast.schemas import LABEL_COLUMNS, CANDIDATE_FLAT_SCHEMA, to_ddl
from flatcast.sources.workspace import materialize

SCENARIO_SCHEMA = {"step": "int", "slot": "bigint", **CANDIDATE_FLAT_SCHEMA}

# Standard deviations of sampled areas and ages around the profile mean, and the ranges they are clamped to.
AREA_STDDEV_SQM = 5
AREA_RANGE_SQM = (35.0, 160.0)
AGE_STDDEV_YEARS = 5
AGE_RANGE_YEARS = (1, 60)


@dataclass(frozen=True)
class ScenarioGrid:
    """The scenario dates and the number of flats to sample for each.

    Steps are calendar months, or intervals of ``step_days`` if set. Several day-based steps can fall in one month.
    """

    start: datetime.date
    steps: int = 24
    flats_per_step: int = 100
    step_days: int | None = None

    def date_of(self, step: Column) -> Column:
        """Return the date for a zero-based step index."""
        start = lit(self.start)
        return (
            date_add(start, step * self.step_days)
            if self.step_days
            else add_months(start, step)
        )


def sample_flats(
    features: DataFrame, grid: ScenarioGrid, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one synthetic flat per ``step`` and ``slot`` of the grid.

    Towns are sampled uniformly, flat types and models in proportion to their frequency, and
    storeys uniformly over the observed range. Areas and ages are normally distributed around
    the mean for the sampled flat type and town, respectively.
    """
    spark = features.sparkSession
    if grid.steps * grid.flats_per_step == 0:
        return spark.createDataFrame([], to_ddl(SCENARIO_SCHEMA))
    rng = KeyedRandom(["step", "slot"], seed)
    sampler = _WeightedLabelSampler(features)
    flats_df = range_frame(spark, grid.steps * grid.flats_per_step).select(
        expr(f"id div {grid.flats_per_step}").cast("int").alias("step"),
        (col("id") % grid.flats_per_step).alias("slot"),
    )
    for column in LABEL_COLUMNS:
        flats_df = sampler.draw(flats_df, column, rng)

    step_date = grid.date_of(col("step"))
    mean_area = coalesce("flat_type_mean", lit(profiles.DEFAULT_AREA_SQM))
    mean_age = coalesce("town_mean", lit(profiles.DEFAULT_AGE_YEARS))
    scenario_cols = {
        "month": date_format(step_date, "yyyy-MM"),
        **calendar_parts(step_date),
        "floor_area_sqm": bround(
            clamp(rng.normal("area", mean_area, AREA_STDDEV_SQM), *AREA_RANGE_SQM), 1
        ),
        "storey_median": sampler.draw_storey(rng).cast("int"),
        "flat_age": clamp(
            rng.normal("age", mean_age, AGE_STDDEV_YEARS), *AGE_RANGE_YEARS
        ).cast("int"),
    }
    return flats_df.withColumns(scenario_cols).select(*SCENARIO_SCHEMA)


def build_label_profile(features: DataFrame) -> DataFrame:
    """Compute each label's sampling weight, storey range and mean (age for towns, area for flat types) in one scan."""
    is_town = grouping("town") == 0
    is_flat_type = grouping("flat_type") == 0
    profile_df = features.groupingSets(
        [[name] for name in LABEL_COLUMNS], *LABEL_COLUMNS
    ).agg(
        when(is_town, "town")
        .when(is_flat_type, "flat_type")
        .otherwise("flat_model")
        .alias("column_name"),
        when(is_town, 1).otherwise(count("*")).alias("weight"),
        when(is_town, avg("flat_age").cast("int"))
        .when(is_flat_type, avg("floor_area_sqm"))
        .alias("mean"),
        F.min("storey_median").cast("int").alias("min_storey"),
        F.max("storey_median").cast("int").alias("max_storey"),
    )
    return profile_df.withColumn("label", coalesce(*LABEL_COLUMNS)).drop(*LABEL_COLUMNS)


class _WeightedLabelSampler:
    """Weighted sampling of towns, flat types and flat models using an equi-join.

    Each label covers a cumulative weight range, ``first_ticket`` to ``last_ticket``. A column's total
    range is split into as many equal-width buckets (``cell``) as it has labels, and a random integer
    (``ticket``) is joined on its bucket. Each sample joins to two candidate labels on average,
    regardless of cardinality.
    """

    def __init__(self, features: DataFrame) -> None:
        weights_df = materialize(build_label_profile(features))
        ranges_df = materialize(
            with_preceding_weight(
                weights_df, ["column_name", "label"], "weight", "first_ticket"
            ).rows
        )
        column_stats_df = ranges_df.groupBy("column_name").agg(
            F.min("first_ticket").alias("first_ticket"),
            F.sum("weight").alias("weight"),
            count("*").alias("n_labels"),
            F.min("min_storey").alias("min_storey"),
            F.max("max_storey").alias("max_storey"),
        )
        self._extents: dict[str, Row] = {
            row.column_name: row for row in column_stats_df.collect()
        }
        if not self._extents:
            raise ValueError("There are no sales to draw flats from.")
        self._tickets = ranges_df

    def draw_storey(self, rng: KeyedRandom) -> Column:
        """Sample a storey uniformly from the observed range, or return null if there is no storey data."""
        min_storey = self._extents["town"].min_storey
        max_storey = self._extents["town"].max_storey
        return (
            lit(None)
            if min_storey is None
            else rng.below("storey", max_storey - min_storey + 1) + min_storey
        )

    def draw(self, flats: DataFrame, column: str, rng: KeyedRandom) -> DataFrame:
        """Add a sampled label as ``column`` and its profile mean as ``<column>_mean``."""
        column_stats = self._extents[column]
        bucket_width = -(-column_stats.weight // column_stats.n_labels)
        buckets_df = self._tickets.filter(col("column_name") == column).select(
            col("label").alias(column),
            col("mean").alias(f"{column}_mean"),
            "first_ticket",
            (col("first_ticket") + col("weight") - 1).alias("last_ticket"),
        )
        buckets_df = buckets_df.withColumn(
            "cell",
            expr(
                f"explode(sequence(first_ticket div {bucket_width}, last_ticket div {bucket_width}))"
            ),
        )
        samples_df = flats.withColumn(
            "ticket", rng.below(column, column_stats.weight) + column_stats.first_ticket
        )
        return (
            samples_df.withColumn("cell", expr(f"ticket div {bucket_width}"))
            .join(with_join_hint(buckets_df), "cell")
            .filter(col("ticket").between(col("first_ticket"), col("last_ticket")))
            .drop("ticket", "cell", "first_ticket", "last_ticket")
        )
