"""Random, ordered and time-based train/test splits."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when

from flatcast.functions.draws import DEFAULT_SEED, KeyedRandom
from flatcast.operators.numbering import with_position
from flatcast.schemas import SALE_SCHEMA

log = logging.getLogger(__name__)

TRAIN_FRACTION = 0.8
ORDER_BY_TOWN = ("town", "year_month")
ORDER_BY_TIME = ("year_month", "town")


@dataclass(frozen=True)
class RandomSplit:
    """A random split that is reproducible across jobs, regardless of row order or file layout.

    Assignment is keyed on ``row_id``. If that column is absent, it is keyed on the sale's
    values, so duplicates land in the same split and can't leak from train to test.
    """

    train_share: float = TRAIN_FRACTION
    seed: int = DEFAULT_SEED
    purpose: str = "hold-out"

    def apply(self, sales: DataFrame) -> DataFrame:
        """Add a ``split`` column that assigns each sale to ``train`` or ``test``."""
        key_cols = ["row_id"] if "row_id" in sales.columns else list(SALE_SCHEMA)
        return sales.withColumn(
            "split",
            _split_label(
                KeyedRandom(key_cols, self.seed).uniform(self.purpose)
                < self.train_share
            ),
        )


def ordered_split(
    df: DataFrame,
    order_by: Sequence[str] = ORDER_BY_TOWN,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add a one-based ``row_no`` in sort order and a ``split``: ``train`` for the first ``train_fraction``, else ``test``."""
    numbered_df, n_rows = with_position(df, order_by, "row_no")
    n_train = int(train_fraction * n_rows)
    log.info(
        "Split by %s: %d train rows, %d test rows",
        ", ".join(order_by),
        n_train,
        n_rows - n_train,
    )
    return numbered_df.withColumns(
        {"row_no": col("row_no") + 1, "split": _split_label(col("row_no") < n_train)}
    )


def get_time_cutoff(panel: DataFrame, months_back: int) -> Column:
    """Return the calendar month ``months_back`` months before the latest month in a materialized panel."""
    return lit(
        panel.agg(add_months(F.max("year_month"), -months_back)).first()[0]
    ).cast("date")


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split, ``train`` or ``test``."""
    return df.filter(col("split") == split_name)


def report_split_sizes(df: DataFrame) -> dict[str, int]:
    """Log and return the row count of each split."""
    sizes = {"train": 0, "test": 0} | dict(df.groupBy("split").count().collect())
    log.info("Split: %d train rows, %d test rows", sizes["train"], sizes["test"])
    return sizes


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")
