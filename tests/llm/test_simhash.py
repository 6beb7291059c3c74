"""Tests for SimHash fingerprints, the grid join and near-duplicate groups against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from flatcast.llm.simhash import (
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_documents,
    generate_text,
    collect_records,
    get_component_min_ids,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return test documents with their expected fingerprints and component ids."""
    rows = [(n, generate_text(n)) for n in range(40)] + [
        (n, generate_text("copied")) for n in range(100, 160)
    ]
    rows += [
        (200 + n, f"{generate_text(n % 3, 500)} {generate_text(n, 3).upper()}")
        for n in range(45)
    ] + make_edge_case_documents()
    fingerprints = [reference_simhash(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    return rows, fingerprints, get_component_min_ids([row[0] for row in rows], edges)


def test_groups_match_brute_force(spark, corpus, as_if_large):
    rows, fingerprints, components = corpus
    expected = Counter(
        (row[0], f"{bits:016x}", component)
        for row, bits, component in zip(rows, fingerprints, components)
    )
    assert (
        Counter(
            map(tuple, find_near_duplicate_groups(create_df(spark, rows)).collect())
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, _, components = corpus
    deduplicated = collect_records(drop_near_duplicates(create_df(spark, rows)))
    # Two unrelated texts share id 9009, so it appears twice.
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [*set(components), 9009]
    )
    assert_extra_columns_preserved(deduplicated)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_grid_join_finds_all_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 2**63, rng.getrandbits(64), rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample([0, 1, 2, 3, 31, 32, 61, 62, 63], n % 5))
        for n in range(60)
    ]
    fingerprints = np.array(
        sorted({centre ^ mask for centre in centres for mask in flip_masks}), np.uint64
    ).view(np.int64)
    pairs = combinations(sorted(fingerprints.tolist()), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    actual_df = find_similar_fingerprint_pairs(
        spark.createDataFrame(pa.table({"bits": fingerprints})), distance
    ).distinct()
    assert set(map(tuple, actual_df.collect())) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).isEmpty()
