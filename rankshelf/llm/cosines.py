"""Per-task numerical routines for nearest-neighbour search: LSH bucketing and cosine similarity on bounded batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, cos, pi

import numpy as np
import pyarrow as pa

from rankshelf.llm.spans import to_list_array, splitmix64, indices_within_groups

SCORED_PAIR_SCHEMA = "node long, block long, other long, other_block long, cosine double, crowded boolean"
# `node` and `other` are in the same connected component. `linked` counts links of `node` not counted in its other rows.
LINK_COUNT_SCHEMA = "node long, other long, linked long"
# Well above cosine rounding error, so any pair assumed to be linked would also be linked if computed directly.
CORE_MARGIN = 1e-9
MAX_DEPTH = 40
VALUES_PER_BATCH = 1 << 19


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize equal-dimension vectors into matrix rows. Exact power-of-two prescaling prevents overflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_cosine_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute row-wise cosine similarity in double precision. Paired vectors must have the same dimension."""
    dims = left.value_lengths().to_numpy()
    cosines = np.zeros(len(left))
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        cosines[rows] = np.einsum(
            "ij,ij->i",
            normalize_vectors(left.take(rows)),
            normalize_vectors(right.take(rows)),
        )
    return cosines


@dataclass(frozen=True)
class CosineScorer:
    """Scores vector pairs, emitting all links plus each vector's top `neighbours` as `SCORED_PAIR_SCHEMA` rows.

    A link is a pair with cosine similarity of at least `threshold`. A vector with more than `max_links` links in
    its leaf forms a dense cluster, flagged `crowded`, with all vectors within twice the threshold angle.
    """

    threshold: float
    neighbours: int
    max_links: int

    @property
    def same_side(self) -> float:
        """The probability that two vectors exactly at the threshold fall on the same side of a random hyperplane."""
        return 1 - acos(self.threshold) / pi

    @property
    def close(self) -> float:
        """The cosine of twice the threshold angle. Vectors further apart cannot both link to the same vector."""
        return cos(min(2 * acos(self.threshold), pi))

    def leaves(self, vectors: pa.Array, depths: pa.Array, trees: range) -> pa.Array:
        """Hash each vector to one leaf (LSH bucket) per tree, using that tree's first `depth` random hyperplanes."""
        dims = vectors.value_lengths().to_numpy()
        leaves = np.zeros((len(vectors), len(trees)), np.uint64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            normalized = normalize_vectors(vectors.take(rows))
            depth_mask = np.arange(MAX_DEPTH) < depths.to_numpy()[rows, None]
            for tree_idx, tree in enumerate(trees):
                sign_bits = (
                    normalized
                    @ np.random.RandomState(tree).standard_normal((dim, MAX_DEPTH))
                    > 0
                ) & depth_mask
                leaves[rows, tree_idx] = (
                    sign_bits @ (1 << np.arange(MAX_DEPTH)) | tree << MAX_DEPTH
                )
        return to_list_array(
            splitmix64(leaves).view(np.int64).ravel(),
            np.arange(len(vectors) + 1) * len(trees),
        )

    def within_leaves(self, leaves: pa.Table) -> pa.Table:
        """Build initial neighbour lists from complete leaves. Only leaves with `fills_lists` emit distant pairs."""
        leaves = leaves.sort_by([("leaf", "ascending"), ("node", "ascending")])
        vectors = leaves["vector"].combine_chunks()
        leaf_ids = leaves["leaf"].to_numpy()
        fills_lists = leaves["fills_lists"].to_numpy()
        boundaries = np.flatnonzero(leaf_ids[1:] != leaf_ids[:-1]) + 1
        leaf_pairs = []
        for start, stop in zip([0, *boundaries], [*boundaries, len(leaves)]):
            left_idx, right_idx, cosines, same_cluster = self._within_leaf(
                normalize_vectors(vectors[start:stop]), fills_lists[start]
            )
            leaf_pairs.append(
                (start + left_idx, start + right_idx, cosines, same_cluster)
            )
        left_idx, right_idx, cosines, same_cluster = map(
            np.concatenate, zip(*leaf_pairs)
        )
        return pa.Table.from_batches(
            [
                _build_scored_batch(
                    leaves, left_idx, leaves, right_idx, cosines, same_cluster
                )
            ]
        )

    def across_parts(self, tile: pa.Table, low: int, high: int) -> pa.Table:
        """Find all links between leaf parts `low` and `high` (possibly equal), excluding pairs in the same `crowd`."""
        normalized = normalize_vectors(tile["vector"])
        parts = tile["part"].to_numpy()
        left = tile.filter(parts == low)
        right = tile.filter(parts == high)
        cosines = normalized[parts == low] @ normalized[parts == high].T
        is_linked = (cosines >= self.threshold) & (
            left["crowd"].to_numpy()[:, None] != right["crowd"].to_numpy()
        )
        left_idx, right_idx = np.nonzero(
            np.triu(is_linked, 1) if low == high else is_linked
        )
        return pa.Table.from_batches(
            [
                _build_scored_batch(
                    left, left_idx, right, right_idx, cosines[left_idx, right_idx]
                )
            ]
        )

    def in_core(self, vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        """Flag vectors within half the threshold angle of their centroid, which guarantees they link to each other."""
        return pa.array(
            paired_cosine_similarity(vectors, centroids)
            >= cos(acos(self.threshold) / 2) + CORE_MARGIN
        )

    def within_tile(self, tile: pa.Table, low: int, high: int) -> pa.Table:
        """Count each vector's links between blocks `low` and `high` (possibly equal), as `LINK_COUNT_SCHEMA` rows."""
        tile = tile.sort_by("node")
        normalized = normalize_vectors(tile["vector"])
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(blocks == low, blocks == high)] = (
            normalized[blocks == low] @ normalized[blocks == high].T >= self.threshold
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        counts = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
        return pa.table(
            {
                "node": nodes,
                "other": nodes[_label_components(adjacency)],
                "linked": counts,
            }
        ).filter(counts > 0)

    def answer_requests(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Score requests by `target` block. Each block's vectors must arrive sorted by id, followed by its requests."""
        buffered, block, normalized = [], None, None
        for batch in batches:
            target = batch["target"].to_numpy()
            is_request = batch["wanted"].is_valid().to_numpy(zero_copy_only=False)
            boundaries = [
                0,
                *(
                    np.flatnonzero(
                        (target[1:] != target[:-1])
                        | (is_request[1:] != is_request[:-1])
                    )
                    + 1
                ),
                len(batch),
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                chunk = batch[start:stop]
                if not is_request[start]:
                    buffered, block = [
                        *(
                            prev
                            for prev in buffered
                            if prev["target"][0] == chunk["target"][0]
                        ),
                        chunk,
                    ], None
                    continue
                if block is None:
                    block = pa.Table.from_batches(buffered)
                    normalized = normalize_vectors(block["vector"])
                cumulative_sizes = (
                    np.cumsum(
                        chunk["wanted"].value_lengths().to_numpy(), dtype=np.int64
                    )
                    * normalized.shape[1]
                )
                for rows in np.split(
                    np.arange(len(chunk)),
                    np.flatnonzero(np.diff(cumulative_sizes // VALUES_PER_BATCH)) + 1,
                ):
                    yield self._answer(
                        chunk.slice(rows[0], len(rows)), block, normalized
                    )

    def true_links(self, tile: pa.Table) -> pa.Table:
        """Count the exact links from each query `node` (flagged by `asks`) to the tile's other vectors, as `linked`."""
        normalized = normalize_vectors(tile["vector"])
        nodes = tile["node"].to_numpy()
        is_query = tile["asks"].to_numpy()
        is_linked = (
            normalized[is_query] @ normalized[~is_query].T >= self.threshold
        ) & (nodes[is_query, None] != nodes[~is_query])
        counts = np.einsum("ij,j->i", is_linked, tile["copies"].to_numpy()[~is_query])
        queries = tile.select(["group", "node", "weight"]).filter(is_query)
        return queries.append_column("linked", pa.array(counts)).filter(counts > 0)

    def _within_leaf(
        self, normalized: np.ndarray, include_distant: bool
    ) -> tuple[np.ndarray, ...]:
        """Pair each vector with its top `neighbours` candidates and with the first member of its dense cluster.

        The latter merges adjacent dense groups, whose nearest neighbours would all be within their own group.
        """
        cosines = normalized @ normalized.T
        np.fill_diagonal(cosines, -np.inf)
        is_close = cosines >= self.close
        is_candidate = is_close | include_distant
        rows = np.flatnonzero(is_candidate.any(axis=1))
        selected = np.zeros(cosines.shape, bool)
        selected[
            rows[:, None],
            np.argsort(-cosines[rows], axis=1, kind="stable")[:, : self.neighbours],
        ] = True
        selected &= is_candidate
        is_dense = np.count_nonzero(cosines >= self.threshold, axis=1) > self.max_links
        labels = _label_components(is_close & (is_dense | is_dense[:, None]))
        selected[labels, np.arange(len(normalized))] = True
        left_idx, right_idx = np.nonzero(np.triu(selected | selected.T, 1))
        return (
            left_idx,
            right_idx,
            cosines[left_idx, right_idx],
            labels[left_idx] == labels[right_idx],
        )

    def _answer(
        self, requests: pa.RecordBatch, block: pa.Table, normalized: np.ndarray
    ) -> pa.RecordBatch:
        request_idx = np.repeat(
            np.arange(len(requests)), requests["wanted"].value_lengths().to_numpy()
        )
        candidate_idx = np.searchsorted(
            block["node"].to_numpy(), requests["wanted"].flatten().to_numpy()
        )
        cosines = np.einsum(
            "ij,ij->i",
            normalize_vectors(requests["vector"])[request_idx],
            normalized[candidate_idx],
        )
        lower_bounds = requests["floor"].fill_null(-np.inf).to_numpy()
        eligible = np.flatnonzero(
            (cosines > lower_bounds[request_idx]) & (cosines < self.threshold)
        )
        eligible = eligible[
            np.lexsort(
                (candidate_idx[eligible], -cosines[eligible], request_idx[eligible])
            )
        ]
        top_k = eligible[
            indices_within_groups(np.bincount(request_idx[eligible], minlength=1))
            < self.neighbours
        ]
        selected = np.concatenate([np.flatnonzero(cosines >= self.threshold), top_k])
        return _build_scored_batch(
            requests,
            request_idx[selected],
            block,
            candidate_idx[selected],
            cosines[selected],
        )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _build_scored_batch(
    left,
    left_idx: np.ndarray,
    right,
    right_idx: np.ndarray,
    cosines: np.ndarray,
    same_cluster=False,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": left["node"].to_numpy()[left_idx],
            "block": left["block"].to_numpy()[left_idx],
            "other": right["node"].to_numpy()[right_idx],
            "other_block": right["block"].to_numpy()[right_idx],
            "cosine": cosines,
            "crowded": np.full(len(cosines), same_cluster),
        }
    )
