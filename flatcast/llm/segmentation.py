"""SentencePiece encoding by sampling segmentations without replacement, and decoding.

Uses the Gumbel-top-k trick: after adding Gumbel noise to the log probability of every segmentation
of a text, the top k are a sample without replacement (Kool et al., 2019). A* search finds them
without enumerating the rest: a set of paths is scored by its maximum perturbed value, which can be
sampled from the set's total probability alone, conditioned on the score of its parent set (Maddison
et al., 2014). The (k + 1)-th value determines each sample's inclusion probability.

Rows are processed independently, so there is no shuffle. All noise is derived from the seed and the
row key, so samples are deterministic across task retries and repartitioning.
"""

import heapq
import math
import random
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from flatcast.functions.draws import DEFAULT_SEED
from flatcast.llm.batches import (
    iter_chunk_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    prepare_workers,
)
from flatcast.llm.lattice import Lattice, Units, Vocabulary, read_model, vocabulary_of

DEFAULT_N_SAMPLES = 3
DEFAULT_ALPHA = 0.5

_SAMPLE_SCHEMA = pa.schema(
    {
        "sample": pa.int32(),
        "piece_ids": pa.list_(pa.int32()),
        "log_probability": pa.float64(),
        "log_inclusion": pa.float64(),
        "round_trip": pa.bool_(),
    }
)
_SAMPLE_DDL = "sample int, piece_ids array<int>, log_probability double, log_inclusion double, round_trip boolean"

# Units with more pieces than this are rare, so they finish in a scalar loop to avoid vectorization overhead.
_VECTORIZED_STEPS = 64

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIXER, _SECOND_MIXER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def sample_segmentations(
    documents: DataFrame,
    model_path: str | None = None,
    n_samples: int = DEFAULT_N_SAMPLES,
    alpha: float = DEFAULT_ALPHA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each full ``text`` (all, if fewer exist), one per output row.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    ``alpha``. Output columns are ``doc_id``, ``sample`` (zero-based, in sampling order), ``piece_ids``,
    ``log_probability``, ``log_inclusion`` and ``round_trip`` (whether the ids decode back to the text).
    Weighting samples by probability divided by inclusion probability gives unbiased estimates.

    An empty text yields one sample with no pieces and a null text yields one with null ids, both with
    probability 1. Duplicate rows get identical samples. Other columns are ignored.
    """
    if n_samples < 1:
        raise ValueError("Ask for at least one sample.")
    model = read_model(model_path)
    prepare_workers(documents.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _encode_batch(batch[chunk], vocabulary, n_samples, alpha)

    row_seed = xxhash64(lit(seed), "doc_id").alias("seed")
    seeded_df = documents.select(
        "doc_id", col("text").cast("binary").alias("text"), row_seed
    )
    return seeded_df.mapInArrow(
        encode_batches, f"doc_id {seeded_df.dtypes[0][1]}, {_SAMPLE_DDL}"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``text`` column.

    A null array decodes to null, control pieces and null ids are skipped, invalid UTF-8 bytes become
    the replacement character, and an out-of-vocabulary id raises an error.
    """
    model = read_model(model_path)
    prepare_workers(encoded_df.sparkSession)

    @arrow_udf("binary")
    def decode(piece_ids: pa.Array) -> pa.Array:
        return vocabulary_of(model).decode(piece_ids).cast(pa.binary())

    return encoded_df.withColumn(
        "text", make_valid_utf8(decode("piece_ids").cast("string"))
    )


class _RandomWalk(NamedTuple):
    """A sampled path through a sequence of units, with the start offset of each unit's edges."""

    edges: np.ndarray
    offsets: np.ndarray


class _LatticeSampler:
    """Samples lattice paths using edge transition probabilities whose product is the path's probability."""

    def __init__(self, lattice: Lattice, piece_weights: np.ndarray) -> None:
        weights = piece_weights.take(lattice.piece)
        backward_scores = lattice.backward(weights)
        self.lattice = lattice
        self.log_chances = (
            weights
            + backward_scores.take(lattice.target)
            - backward_scores.take(lattice.source)
        )
        # Each node's last edge absorbs any floating-point rounding error.
        self._chances = np.exp(self.log_chances)
        self._chances[lattice.first_edge[1:] - 1] = np.inf

    def walk(self, units: np.ndarray, states: np.ndarray) -> _RandomWalk:
        """Sample a path through every unit in one vectorized pass, using a separate RNG state per unit."""
        lattice, steps = self.lattice, []
        lengths = np.zeros(len(units), np.int32)
        active_units, nodes = np.arange(len(units)), units
        while len(active_units) and len(steps) < _VECTORIZED_STEPS:
            states = states + _STEP
            edges = lattice.first_edge.take(nodes)
            draws = (_mix_bits(states) >> 11).view(
                np.int64
            ) * 2.0**-53 - self._chances.take(edges)
            pending = np.flatnonzero(draws >= 0)
            draws = draws.take(pending)
            while len(pending):
                edges[pending] = candidate_edges = edges.take(pending) + 1
                draws -= self._chances.take(candidate_edges)
                still_pending = np.flatnonzero(draws >= 0)
                pending = pending.take(still_pending)
                draws = draws.take(still_pending)
            steps.append((active_units, edges))
            lengths[active_units] = len(steps)
            nodes = lattice.target.take(edges)
            unfinished = np.flatnonzero(nodes < lattice.n_inner)
            active_units, nodes, states = (
                active_units.take(unfinished),
                nodes.take(unfinished),
                states.take(unfinished),
            )
        tails = [
            self.finish_unit(node, random.Random(state))
            for node, state in zip(nodes.tolist(), states.tolist())
        ]
        lengths[active_units] = [len(steps) + len(tail) for tail in tails]

        offsets = sizes_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int32)
        for step, (step_units, edges) in enumerate(steps):
            path[offsets.take(step_units) + step] = edges
        for unit, tail in zip(active_units, tails):
            path[offsets[unit] + len(steps) : offsets[unit + 1]] = tail
        return _RandomWalk(path, offsets)

    def finish_unit(self, node: int, rng: random.Random) -> list[int]:
        """Sample the edges from a node to the end of its unit."""
        edges = []
        while node < self.lattice.n_inner:
            edge = self.lattice.first_edge.item(node)
            draw = rng.random()
            while (draw := draw - self._chances.item(edge)) >= 0:
                edge += 1
            edges.append(edge)
            node = self.lattice.target.item(edge)
        return edges


class _Path(NamedTuple):
    """A path's edges, and the log probability of the suffix starting at each step."""

    edges: np.ndarray
    onward: np.ndarray


class _Branch(NamedTuple):
    """The set of paths that share a prefix with ``path`` up to ``step``, in ``unit``, and then take ``edge``.

    If ``edge`` is None, the set contains every path with that prefix except ``path`` itself.
    """

    path: _Path
    step: int
    unit: int
    edge: int | None = None


class _PerturbedSearch:
    """Gumbel-perturbed A* search over the lattice of a single text.

    A perturbed score g is stored as the arrival time exp(-g). A set of paths then has an exponential
    waiting time with rate equal to its probability, and the earliest arrival has the highest score.
    """

    def __init__(
        self, sampler: _LatticeSampler, first_unit: int, end_unit: int, seed: int
    ) -> None:
        self._walker = sampler
        self._first_unit = first_unit
        self._end_unit = end_unit
        self._noise = random.Random(seed)
        self._agenda: list[tuple[float, int, _Branch]] = []
        self._serials = count()

    def best_paths(self, walks: list[_RandomWalk]) -> tuple[list[_Path], float]:
        """Return up to one path per walk, best first, and the next path's arrival time (infinity if none remains).

        A branch's best path has the same distribution as any path sampled from it, so a presampled walk completes it.
        """
        paths = []
        arrival_time = self._noise.expovariate(1)
        prefix = np.zeros(0, np.int32)
        next_unit = self._first_unit
        step, unit = 0, self._first_unit
        for walk in walks:
            edges = np.concatenate(
                [
                    prefix,
                    walk.edges[walk.offsets[next_unit] : walk.offsets[self._end_unit]],
                ]
            )
            suffix_log_probs = np.zeros(len(edges) + 1)
            self._walker.log_chances.take(edges[::-1]).cumsum(out=suffix_log_probs[1:])
            paths.append(_Path(edges, suffix_log_probs[::-1]))
            for wait, remainder in self._waits_of_rest(paths[-1], step, unit):
                heapq.heappush(
                    self._agenda, (arrival_time + wait, next(self._serials), remainder)
                )

            arrival_time, branch = self._next_branch()
            if branch is None:
                break
            unit_suffix = self._walker.finish_unit(
                self._walker.lattice.target.item(branch.edge), self._noise
            )
            prefix = np.concatenate(
                [
                    branch.path.edges[: branch.step],
                    np.int32([branch.edge, *unit_suffix]),
                ]
            )
            next_unit = branch.unit + 1
            step = branch.step + 1
            unit = self._unit_after(branch.edge, branch.unit)
        return paths, arrival_time

    def _next_branch(self) -> tuple[float, _Branch | None]:
        """Expand the best branch by its next edge until the best one diverges from all paths found so far."""
        lattice = self._walker.lattice
        edge_log_probs = self._walker.log_chances
        while self._agenda:
            arrival_time, _, branch = heapq.heappop(self._agenda)
            path, step, unit, edge = branch
            if edge is not None:
                return arrival_time, branch
            path_edge = path.edges.item(step)
            node = lattice.source.item(path_edge)
            prefix_log_prob = path.onward.item(0) - path.onward.item(step)
            waits = self._waits_of_rest(
                path, step + 1, self._unit_after(path_edge, unit)
            )
            for edge in range(
                lattice.first_edge.item(node), lattice.first_edge.item(node + 1)
            ):
                if edge != path_edge and (
                    probability := math.exp(prefix_log_prob + edge_log_probs.item(edge))
                ):
                    waits.append(
                        (
                            self._noise.expovariate(probability),
                            _Branch(path, step, unit, edge),
                        )
                    )
            # Shift the waiting times so that the earliest child inherits its parent's arrival time.
            min_wait = min((wait for wait, _ in waits), default=0)
            for wait, child in waits:
                heapq.heappush(
                    self._agenda,
                    (arrival_time + (wait - min_wait), next(self._serials), child),
                )
        return math.inf, None

    def _waits_of_rest(
        self, path: _Path, step: int, unit: int
    ) -> list[tuple[float, _Branch]]:
        """Return a sampled waiting time and the branch of other paths sharing this path's prefix, if any exist."""
        suffix_log_prob = path.onward.item(step)
        probability = -math.expm1(suffix_log_prob) * math.exp(
            path.onward.item(0) - suffix_log_prob
        )
        return (
            [(self._noise.expovariate(probability), _Branch(path, step, unit))]
            if probability > 0
            else []
        )

    def _unit_after(self, edge: int, unit: int) -> int:
        return unit + (
            self._walker.lattice.target.item(edge) >= self._walker.lattice.n_inner
        )


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, n_samples: int, alpha: float
) -> pa.RecordBatch:
    units = vocabulary.cut(batch["text"])
    sampler = _LatticeSampler(
        Lattice(vocabulary, units.distinct), alpha * vocabulary.log_probabilities
    )
    seeds = batch["seed"].to_numpy().view(np.uint64)
    states = _unit_rng_states(units, seeds)
    walks = [
        sampler.walk(units.sequence, _mix_bits(states + np.uint64(sample_id)))
        for sample_id in range(n_samples)
    ]

    records = []
    pieces = []
    bounds = units.offsets.tolist()
    for row, seed in enumerate(seeds.tolist()):
        paths, next_arrival_time = _PerturbedSearch(
            sampler, bounds[row], bounds[row + 1], seed
        ).best_paths(walks)
        for sample_id, path in enumerate(paths):
            log_prob = path.onward.item(0)
            records.append(
                (
                    row,
                    sample_id,
                    log_prob,
                    _log_inclusion_probability(log_prob, next_arrival_time),
                )
            )
            pieces.append(sampler.lattice.piece.take(path.edges))

    row_indices, sample_ids, log_probs, log_inclusions = map(list, zip(*records))
    texts = batch["text"].take(row_indices)
    offsets = sizes_to_offsets([len(ids) for ids in pieces]).astype(np.int32)
    piece_ids = pa.ListArray.from_arrays(
        offsets, np.concatenate(pieces), mask=texts.is_null()
    )
    round_trip = pc.equal(
        vocabulary.decode(piece_ids), texts.cast(pa.large_binary())
    ).fill_null(True)
    encoded = pa.record_batch(
        [sample_ids, piece_ids, log_probs, log_inclusions, round_trip], _SAMPLE_SCHEMA
    )
    return encoded.add_column(0, "doc_id", batch["doc_id"].take(row_indices))


def _log_inclusion_probability(log_prob: float, next_arrival_time: float) -> float:
    """Return log(1 - exp(-p * t)), the log probability of arriving before time t. Use log(p * t) for tiny p * t."""
    log_rate = log_prob + math.log(next_arrival_time)
    return log_rate if log_rate < -40 else math.log(-math.expm1(-math.exp(log_rate)))


def _unit_rng_states(units: Units, seeds: np.ndarray) -> np.ndarray:
    """Derive an RNG state for each unit from its text's seed and its position in that text."""
    row_indices = offsets_to_parent_indices(units.offsets)
    positions = np.arange(len(row_indices)) - units.offsets[row_indices]
    return _mix_bits(seeds[row_indices] + _STEP * positions.view(np.uint64))


def _mix_bits(states: np.ndarray) -> np.ndarray:
    bits = states ^ (states >> 30)
    bits *= _FIRST_MIXER
    bits ^= bits >> 27
    bits *= _SECOND_MIXER
    bits ^= bits >> 31
    return bits
