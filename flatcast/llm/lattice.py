"""A fixed SentencePiece vocabulary and the lattice of all segmentations of a batch of texts.

Texts are pre-tokenized into *units* by splitting between any two bytes that are never adjacent
within a piece. In most scripts, units are words. No piece crosses a unit boundary, so a text's
lattice is the concatenation of its unit lattices, and each distinct unit is processed once per batch.

Texts are not normalized and out-of-vocabulary characters use byte fallback, so decoding is lossless.
"""

import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from flatcast.llm.batches import (
    from_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Flattens the head of the Zipf distribution used to convert BPE merge ranks to probabilities.
_ZIPF_SHIFT = 10


def read_model(path: str | None = None) -> bytes:
    """Read and validate a local SentencePiece model file, defaulting to the one in ``TOKENIZER_DIR``."""
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    vocabulary_of(model)
    return model


@lru_cache(maxsize=2)
def vocabulary_of(model: bytes) -> "Vocabulary":
    """Return the vocabulary of a serialized model, cached per process."""
    return Vocabulary(SentencePieceProcessor(model_proto=model))


class Units(NamedTuple):
    """Dictionary-encoded units: the distinct values, the index sequence, and each text's offset into that sequence."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """The pieces of a byte-fallback model, indexed in a byte-level trie."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self.size = processor.get_piece_size()
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self.byte_pieces.tolist())):
            raise ValueError(
                "The SentencePiece model needs byte fallback to spell every text."
            )
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in reserved_checks)
        ]

        id_to_bytes = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }
        self._index(id_to_bytes)
        id_to_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_pieces.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece, b"") for piece in range(self.size)],
            pa.large_binary(),
        )

        # Unigram scores are log probabilities, whereas BPE scores are only integer ranks.
        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / (np.arange(len(normal_ids)) + _ZIPF_SHIFT)
            scores = np.log(weights / weights.sum())
        self.log_probabilities = np.full(self.size, scores.min())
        self.log_probabilities[normal_ids] = scores

    def cut(self, texts: pa.Array) -> Units:
        """Split texts into units, prepending a space to mark each first word. Null and empty texts have no units."""
        data, offsets = to_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + sizes_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = from_bytes(data, boundaries).dictionary_encode()
        return Units(
            units.dictionary,
            units.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def decode(self, piece_ids: pa.Array) -> pa.LargeBinaryArray:
        """Decode lists of piece ids to bytes, skipping control pieces and null ids. A null list decodes to null."""
        data, ends = to_bytes(self.spellings.take(piece_ids.flatten()))
        decoded = from_bytes(
            data,
            ends[
                sizes_to_offsets(
                    pc.list_value_length(piece_ids).fill_null(0).to_numpy()
                )
            ],
        )
        stripped = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(piece_ids.is_valid(), stripped, None)

    def _index(self, id_to_bytes: dict[int, bytes]) -> None:
        """Build the trie and byte adjacency table. State 0 is the root; a transition to it means no match."""
        prefixes = sorted(
            {
                piece[:end]
                for piece in id_to_bytes.values()
                for end in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.trie = np.zeros(len(states) * 256, np.min_scalar_type(len(states)))
        self.trie[
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ] = range(1, len(states))
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[piece] for piece in id_to_bytes.values()]] = list(
            id_to_bytes
        )
        self._never_adjacent = np.ones(256 * 256, bool)
        self._never_adjacent[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = False


class Lattice:
    """Segmentation lattice for a batch of units, with an edge from ``source`` to ``target`` for each piece match.

    There is one node before each byte. Nodes are numbered by depth within their unit, so each step of
    a forward or backward pass is vectorized across all units. Unit ``u`` starts at node ``u`` and ends at
    node ``n_inner + u``. A node's outgoing edges are contiguous, longest first, starting at ``first_edge``.
    """

    def __init__(self, vocabulary: Vocabulary, units: pa.Array) -> None:
        data, offsets = to_bytes(units)
        self.n_units, self.n_inner = len(units), len(data)
        unit_indices = offsets_to_parent_indices(offsets)
        depths = np.arange(len(data)) - offsets[unit_indices]
        byte_positions = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        next_node = np.zeros(len(data), np.int32)
        next_node[byte_positions - 1] = np.arange(len(data))
        next_node[offsets[1:] - 1] = self.n_inner + np.arange(self.n_units)

        matches = _find_piece_matches(
            vocabulary, data, byte_positions, next_node < self.n_inner
        )
        n_edges = np.zeros(self.n_inner, np.int32)
        for nodes, _, _ in matches:
            n_edges[nodes] += 1
        self.first_edge = sizes_to_offsets(n_edges)
        self.source = np.repeat(np.arange(self.n_inner, dtype=np.int32), n_edges)
        self.target, self.piece = np.empty((2, len(self.source)), np.int32)
        write_offsets = self.first_edge[1:].copy()
        for nodes, last_bytes, pieces in matches:
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self.target[edges], self.piece[edges] = next_node[last_bytes], pieces

        self._unit_at = unit_indices
        self._places = byte_positions
        bounds = sizes_to_offsets(np.bincount(depths))
        self._node_bounds, self._edge_bounds = (
            bounds.tolist(),
            self.first_edge[bounds].tolist(),
        )

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each node's forward score: the log total weight of all paths to it from the start of its unit."""
        alpha = np.full(self.n_inner + self.n_units, -np.inf)
        alpha[: self.n_units] = 0
        for edges in map(slice, self._edge_bounds, self._edge_bounds[1:]):
            targets = self.target[edges]
            alpha[targets] = np.logaddexp(
                alpha.take(targets), alpha.take(self.source[edges]) + log_weights[edges]
            )
        return alpha

    def backward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each node's backward score: the log total weight of all paths from it to the end of its unit."""
        beta = np.zeros(self.n_inner + self.n_units)
        for depth in reversed(range(len(self._node_bounds) - 1)):
            nodes = slice(*self._node_bounds[depth : depth + 2])
            edges = slice(*self._edge_bounds[depth : depth + 2])
            edge_scores = log_weights[edges] + beta.take(self.target[edges])
            beta[nodes] = np.logaddexp.reduceat(
                edge_scores, self.first_edge[nodes] - edges.start
            )
        return beta

    def edge_units(self) -> np.ndarray:
        """Return the unit index of each edge."""
        return self._unit_at[self._places][self.source]

    def edge_shares(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's marginal probability within its unit, using the forward-backward algorithm."""
        beta = self.backward(log_weights)
        edge_scores = (
            self.forward(log_weights)[self.source] + log_weights + beta[self.target]
        )
        return np.exp(edge_scores - beta[self.edge_units()])


def _find_piece_matches(
    vocabulary: Vocabulary,
    data: np.ndarray,
    byte_positions: np.ndarray,
    has_next_byte: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse the trie from all nodes at once, returning (start nodes, last byte positions, piece ids) per length."""
    matches = []
    is_unmatched = np.ones(len(data), bool)
    nodes = np.arange(len(data))
    cursors = byte_positions
    states = np.zeros(len(data), np.int64)
    while len(nodes):
        states = vocabulary.trie.take(states << 8 | data.take(cursors)).astype(np.int64)
        pieces = vocabulary.piece_at.take(states)
        matched = np.flatnonzero(pieces >= 0)
        matches.append(
            (nodes.take(matched), cursors.take(matched), pieces.take(matched))
        )
        is_unmatched[matches[-1][0]] = False
        active = np.flatnonzero((states > 0) & has_next_byte.take(cursors))
        nodes = nodes.take(active)
        cursors = cursors.take(active) + 1
        states = states.take(active)
    nodes = np.flatnonzero(is_unmatched)
    return [
        *matches,
        (
            nodes,
            byte_positions[nodes],
            vocabulary.byte_pieces[data[byte_positions[nodes]]],
        ),
    ]
