"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit within its target. To fill the remainder,
each document gets a sampling key, an exponential variate divided by its quality weight, and
documents are selected in key order until their cumulative size reaches the target.

Only keys and sizes are sorted, with range partitioning to spread a large source across many tasks.
A single cutoff key per source is then joined back to the documents.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from flatcast.functions.draws import DEFAULT_SEED, KeyedRandom
from flatcast.llm.columns import (
    INPUT_ROW_COL,
    SYMBOLS,
    count_matching_chars,
    pack_rows,
    unpack_rows,
    split_words,
)
from flatcast.operators.lookups import join_lookup
from flatcast.operators.numbering import (
    RUN_POSITION_COL,
    RUN_COL,
    partition_into_sorted_runs,
    with_position,
)
from flatcast.sources.workspace import materialize

MAX_EPOCHS = 3

# Documents with unknown or zero quality are sampled after virtually all others.
_MIN_QUALITY = 1e-12


def with_size_and_quality(documents: DataFrame) -> DataFrame:
    """Add ``size`` (the word count of ``text``) and a ``quality`` weight that falls from 1 as symbols per word rise."""
    df = documents.withColumn("size", array_size(split_words("text")).cast("bigint"))
    return df.withColumn(
        "quality",
        (col("size") + 1) / (col("size") + 1 + count_matching_chars("text", SYMBOLS)),
    )


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked = with_position(
        documents.select("source").distinct(), [asc_nulls_last("source")], "place"
    ).rows
    weight = get(
        lit([float(value) for value in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents (``doc_id``, ``source``, ``size``, ``quality``).

    The budget, ``budget_share`` times the total size, is allocated to sources by ``weight``. Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources. A source's sampled size is within half a document of its target. The input is read twice.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. A null
    or negative size counts as 0. Duplicate rows are separate documents with tied keys, and as many
    are selected as fit. The result is deterministic for a given seed.
    """
    quality = greatest(
        nanvl(col("quality").cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )
    size = greatest(col("size").cast("bigint"), lit(0))
    df = pack_rows(
        documents,
        pool=_source_join_key(),
        doc_id=col("doc_id"),
        size=size,
        quality=quality,
    )
    df = df.withColumn(
        "key",
        -log(KeyedRandom(["doc_id", "size"], seed).uniform("mix")) / col("quality"),
    )

    keys = materialize(
        df.groupBy("pool", "key").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    sources = _with_cutoffs(_targets(keys, weights, budget_share, max_epochs), keys)
    df = join_lookup(df, sources, "pool", uses="n_rows").withColumn(
        "tied_before", lit(0)
    )
    if not sources.filter("n_tied > 1").isEmpty():
        is_tied = (col("n_tied") > 1) & (col("key") == col("cutoff"))
        tied = materialize(
            df.filter(is_tied).withColumn("serial", monotonically_increasing_id())
        )
        tied = _with_preceding_size(
            tied, [xxhash64(to_json(INPUT_ROW_COL)), "serial"], "tied_before"
        ).drop("serial")
        df = df.filter(~is_tied.eqNullSafe(True)).unionByName(tied)

    fits_budget = col("tied_before") + col("size") / 2 <= col("room")
    is_sampled = (col("key") < col("cutoff")) | (
        col("key") == col("cutoff")
    ) & fits_budget
    copies = col("epochs") + when(is_sampled, 1).otherwise(0)
    return unpack_rows(
        df.withColumn("copies", copies), "source_size", "target", "copies"
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` index."""
    return mix_plan.withColumn(
        "epoch", explode(when(col("copies") > 0, expr("sequence(0, copies - 1)")))
    )


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key, so that null sources also match."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _targets(
    keys: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute source targets by water-filling, redistributing the excess from capped sources to uncapped ones."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    valid_weights = valid_weights.groupBy(_source_join_key().alias("pool")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = keys.groupBy("pool").agg(
        F.sum("size").alias("source_size"), F.sum("n_rows").alias("n_rows")
    )
    sources = materialize(
        sizes.join(valid_weights, "pool", "left").fillna({"weight": 0.0})
    )

    cap = max_epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = level * col("weight") >= cap
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_level = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level

    targets = sources.withColumn(
        "target", least(level * col("weight"), cap.cast("double"))
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return targets.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )


def _with_cutoffs(sources: DataFrame, keys: DataFrame) -> DataFrame:
    """Add the key where each source's cumulative size reaches ``rest``, and the budget left at that key (``room``)."""
    cumulative = _with_preceding_size(
        keys.withColumnRenamed("n_rows", "n_tied"), ["key"], "before"
    )
    cumulative = join_lookup(
        cumulative, sources.select("pool", "rest", "n_rows"), "pool", uses="n_rows"
    )
    remaining_budget = col("rest") - col("before")
    cutoff_rows = cumulative.filter(
        (remaining_budget > 0) & (remaining_budget <= col("size"))
    )
    cutoffs = cutoff_rows.select(
        "pool", col("key").alias("cutoff"), remaining_budget.alias("room"), "n_tied"
    )
    return materialize(sources.join(cutoffs, "pool", "left"))


def _with_preceding_size(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` per pool, offsetting each sorted run by the totals of earlier runs."""
    runs = partition_into_sorted_runs(df, ["pool", *order_by])
    totals = runs.groupBy("pool", RUN_COL).agg(F.sum("size").alias("size"))
    run_offset = F.sum("size").over(Window.partitionBy("pool").orderBy(RUN_COL)) - col(
        "size"
    )
    # Only a run's first pool can continue from an earlier run, so the broadcast has at most one row per run.
    run_offsets = broadcast(
        totals.select("pool", RUN_COL, run_offset.alias("carried")).filter(
            "carried > 0"
        )
    )
    within_run = F.sum("size").over(
        Window.partitionBy(RUN_COL, "pool").orderBy(RUN_POSITION_COL)
    ) - col("size")
    preceding_size = within_run + coalesce("carried", lit(0))
    n_runs = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_by_run = runs.repartitionById(n_runs, RUN_COL).join(
        run_offsets, ["pool", RUN_COL], "left"
    )
    return partitioned_by_run.withColumn(output_col, preceding_size).drop(
        RUN_COL, RUN_POSITION_COL, "carried"
    )
