"""Near-duplicate detection with SimHash, using a grid index over the bit counts of fingerprint segments.

Flipping a bit changes one segment's count by one, so the Manhattan distance between two count
vectors is a lower bound on the fingerprints' Hamming distance. Each vector is a grid cell. Two
cells within distance d share a neighbour within half of d of both, so each fingerprint is
replicated to its neighbouring cells. An equi-join on the cell yields exactly the candidate pairs
that satisfy the bound, which are then filtered by exact Hamming distance.

Fingerprints are deduplicated first. With 3**32 cells, even a very large group of near duplicates
is spread over many join keys.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    concat_ws,
    count,
    lit,
    lower,
    lpad,
    min_by,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from flatcast.llm.batches import prepare_workers
from flatcast.llm.columns import INPUT_ROW_COL, pack_rows, unpack_rows
from flatcast.llm.components import with_components
from flatcast.operators.lookups import join_hot_apart, join_lookup
from flatcast.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SEGMENT_BITS = 2
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle forms one shingle, and a text with no words returns 0.
    """
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the pairs ``a`` < ``b`` within Hamming distance ``max_distance``.

    The input is a single column of distinct fingerprints. A pair appears once per matching cell. Each
    fingerprint is replicated to about 49 cells for distances 1 and 2, and over a thousand for 3 and 4.
    """
    if max_distance < 0:
        raise ValueError("The distance can't be negative.")
    left = _explode_neighbour_cells(
        fingerprints, max_distance - max_distance // 2
    ).toDF("a", "cell")
    right = _explode_neighbour_cells(fingerprints, max_distance // 2).toDF("b", "cell")
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    candidates = left.join(right.hint("merge"), "cell")
    return candidates.filter((col("a") < col("b")) & (distance <= max_distance)).drop(
        "cell"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the hex ``fingerprint`` and ``component_id`` of each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    Null texts and texts with no words have fingerprint zero and are matched like any other. Duplicate
    rows are preserved, and other columns are ignored.
    """
    grouped = _with_duplicate_groups(documents, shingle_words, max_distance)
    return grouped.select(
        "doc_id",
        lpad(lower(F.hex("node")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the smallest ``doc_id``, preserving all columns."""
    duplicates = _with_duplicate_groups(documents, shingle_words, max_distance).filter(
        (col("n_rows") > 1) | (col("n_nodes") > 1)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("is_first")
    members = materialize(duplicates.groupBy("identity", "root", is_canonical).count())
    joined_df = join_lookup(
        pack_rows(documents, identity=_document_key()),
        members,
        "identity",
        uses="count",
    )
    canonical_df = (
        joined_df.filter("is_first")
        .groupBy("root")
        .agg(min_by(INPUT_ROW_COL, "identity").alias(INPUT_ROW_COL))
    )
    return unpack_rows(joined_df.filter(col("root").isNull())).union(
        unpack_rows(canonical_df)
    )


def _with_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    prepare_workers(documents.sparkSession)

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    node = compute_fingerprints(col("text").cast("binary")).alias("node")
    hashed_df = materialize(
        documents.select("doc_id", _document_key().alias("identity"), node)
    )
    nodes = materialize(
        hashed_df.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    edges = find_similar_fingerprint_pairs(nodes.select("node"), max_distance)
    return join_hot_apart(
        hashed_df, with_components(nodes, edges), "node", uses="n_rows"
    )


def _document_key() -> Column:
    """Build a key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _explode_neighbour_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Emit one row per fingerprint and cell within ``radius``. Cells pack each segment's count into its bits."""
    bits = col("bits")
    low, high = (
        shifted.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
        for shifted in (bits, shiftrightunsigned(bits, 1))
    )
    counts = shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    cells = fingerprints.toDF("bits").select(
        "bits", counts.alias("cell"), lit(0).alias("last_move")
    )

    # Apply moves in list order so that permutations of the same moves don't produce duplicate cells.
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, _SEGMENT_BITS) for step in (-1, 1)),
    ]
    moves_sql = ", ".join(
        f"struct({move}, {shift}, {step})" for move, (shift, step) in enumerate(moves)
    )
    for _ in range(radius):
        cells = (
            cells.selectExpr("*", f"inline(array({moves_sql})) AS (move, shift, step)")
            .selectExpr(
                "*", f"shiftrightunsigned(cell, shift) & {2**_SEGMENT_BITS - 1} AS ones"
            )
            .filter(f"move >= last_move AND ones + step BETWEEN 0 AND {_SEGMENT_BITS}")
            .selectExpr(
                "bits",
                "cell ^ shiftleft(ones ^ (ones + step), shift) AS cell",
                "move AS last_move",
            )
        )
    return cells.select("bits", "cell")
