"""Cosine similarity comparisons for small groups of vectors, run inside Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.classes import summarise_links, tile_block_indices
from holdfast.llm.words import lengths_to_offsets
from holdfast.operators.components import find_component_roots
from holdfast.operators.matrices import iter_slices, to_list_array, to_matrix

# `other` is a candidate neighbour of `id`. A null cosine means only that both are in the same connected component.
CANDIDATE_SCHEMA = "id bigint, other bigint, cosine double"
# Bounding ball for block `id` of a cluster (`crowd`): all its vectors are within the angle `radius` of `vector`.
BALL_SCHEMA = (
    "id bigint, space bigint, crowd bigint, vector array<double>, radius double"
)
CODE_BITS = 48
# Exceeds the accumulated rounding error of a few angles, which is largest for cosines near 1.
ANGLE_TOLERANCE = 1e-5


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors of equal dimension, in double precision and without overflow."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def hyperplane_codes(
    batches: Iterator[pa.RecordBatch], trees: int, seed: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Compute a random-hyperplane LSH code per vector and tree. Similar vectors tend to share leading bits."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            planes = np.random.default_rng(seed).normal(size=(dim, trees * CODE_BITS))
            bits = (unit_vectors(rows["vector"]) @ planes > 0).reshape(
                len(rows), trees, CODE_BITS
            )
            yield rows.select(["id", "space"]).append_column(
                "codes", to_list_array(bits @ (1 << np.arange(CODE_BITS)))
            )


def enclosing_ball(block: pa.Table) -> pa.Table:
    """Return a block's bounding ball as a `BALL_SCHEMA` row, centred on the mean direction if there is one."""
    vectors = unit_vectors(block["vector"])
    mean = vectors.mean(axis=0)
    centre = (
        mean / norm if (norm := np.linalg.norm(mean)) > ANGLE_TOLERANCE else vectors[0]
    )
    keys = {
        "id": block["block"][:1],
        "space": block["space"][:1],
        "crowd": block["group"][:1],
    }
    return pa.table(
        {
            **keys,
            "vector": [centre.tolist()],
            "radius": [_angles(vectors @ centre).max()],
        }
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


@dataclass(frozen=True)
class ComparisonConfig:
    """Cosine similarity threshold for a link, and the initial and maximum neighbour list sizes."""

    threshold: float
    neighbours: int
    max_neighbours: int

    def local_joins(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield `CANDIDATE_SCHEMA` rows for each `members` list of `id`, `vector` and `floor` (minimum cosine)."""
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            ids, min_cosines = members["id"].to_numpy(), members["floor"].to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["members"]).to_numpy()
            ).tolist()
            candidates = [
                self._propose(
                    ids[start:stop],
                    unit_vectors(members["vector"][start:stop]),
                    min_cosines[start:stop],
                )
                for start, stop in pairwise(offsets)
            ]
            if candidates:
                ids, other_ids, cosines = map(np.concatenate, zip(*candidates))
                yield pa.record_batch(
                    {
                        "id": ids,
                        "other": other_ids,
                        "cosine": pa.array(cosines, from_pandas=True),
                    }
                )

    def count_tile(self, tile: pa.Table) -> pa.Table:
        """Find and summarise all links between the two blocks of a tile."""
        vectors, (left, right) = unit_vectors(tile["vector"]), tile_block_indices(tile)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = (
            vectors[left] @ vectors[right].T >= self.threshold
        )
        return summarise_links(tile, adjacency)

    def balls_in_reach(self, tile: pa.Table) -> pa.Table:
        """Return the cross-cluster pairs in a `BALL_SCHEMA` tile that the triangle inequality cannot prune."""
        ids, clusters, radii = (
            tile[name].to_numpy() for name in ("id", "crowd", "radius")
        )
        centres, (left, right) = unit_vectors(tile["vector"]), tile_block_indices(tile)
        gaps = (
            _angles(centres[left] @ centres[right].T) - radii[left, None] - radii[right]
        )
        may_link = (gaps <= _angles(self.threshold) + ANGLE_TOLERANCE) & (
            clusters[left, None] != clusters[right]
        )
        rows, columns = np.nonzero(
            np.triu(may_link) if np.array_equal(left, right) else may_link
        )
        left_ids = ids[left[rows]]
        right_ids = ids[right[columns]]
        return pa.table(
            {
                "low": np.minimum(left_ids, right_ids),
                "high": np.maximum(left_ids, right_ids),
            }
        )

    def count_probe_links(
        self, batches: Iterator[pa.RecordBatch], probes: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Count each probe's links to the other vectors in a partition by brute force, weighted by `copies`."""
        probe_ids = probes["id"].to_numpy()
        probe_spaces = probes["space"].to_numpy()
        counts = np.zeros(len(probes), np.int64)
        for batch in batches:
            ids, spaces, copies = (
                batch[name].to_numpy() for name in ("id", "space", "copies")
            )
            for space in np.intersect1d(spaces, probe_spaces):
                probe_rows = np.flatnonzero(probe_spaces == space)
                rows = np.flatnonzero(spaces == space)
                queries = unit_vectors(probes["vector"].take(probe_rows))
                vectors = unit_vectors(batch["vector"].take(rows))
                for chunk in iter_slices(len(rows), 512):
                    is_other = probe_ids[probe_rows, None] != ids[rows[chunk]]
                    counts[probe_rows] += (
                        (queries @ vectors[chunk].T >= self.threshold) & is_other
                    ) @ copies[rows[chunk]]
        yield pa.record_batch(
            {"id": probe_ids[counts > 0], "true_links": counts[counts > 0]}
        )

    def _propose(
        self, ids: np.ndarray, vectors: np.ndarray, min_cosines: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -np.inf)
        adjacency = cosines >= self.threshold
        sorted_cosines = np.sort(cosines, axis=1)
        top_k = np.minimum(
            np.clip(adjacency.sum(axis=1), self.neighbours, self.max_neighbours),
            len(ids),
        )
        cutoffs = np.maximum(sorted_cosines[np.arange(len(ids)), -top_k], min_cosines)
        rows, columns = np.nonzero(cosines >= cutoffs[:, None])
        # Neighbour lists are capped and may omit links, so record connectivity separately.
        roots = find_component_roots(np.array(np.nonzero(adjacency)), len(ids))
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        values = np.concatenate(
            [cosines[rows, columns], np.full(len(non_roots), np.nan)]
        )
        return (
            ids[np.concatenate([rows, non_roots])],
            ids[np.concatenate([columns, roots[non_roots]])],
            values,
        )
