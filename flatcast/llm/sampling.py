"""Stratified sampling to limit the size of classifier training sets."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from flatcast.functions.draws import KeyedRandom
from flatcast.llm.columns import integer_array

MAX_CLASSES = 500


class ClassSample(NamedTuple):
    """Sampled rows with ``label`` encoded as an index into ``classes``, and the class sizes before sampling."""

    rows: DataFrame
    classes: list
    sizes: list[int]


def sample_classes(df: DataFrame, rows_per_class: int, seed: int) -> ClassSample:
    """Sample about ``rows_per_class`` rows per non-null ``label`` by hashing ``key``. Smaller classes keep all rows."""
    labelled = df.filter(col("label").isNotNull())
    counts = labelled.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"A classifier can learn {MAX_CLASSES} classes at most.")
    classes = [row["label"] for row in counts]
    sizes = [row["count"] for row in counts]
    class_index = array_position(lit(classes), col("label")) - 1 if classes else lit(0)
    indexed = labelled.withColumn("label", class_index.cast("int"))
    random_rank = KeyedRandom(["key"], seed).uniform("training sample") * get(
        integer_array(sizes), col("label")
    )
    return ClassSample(indexed.filter(random_rank < rows_per_class), classes, sizes)
