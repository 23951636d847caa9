"""Shingle sets, MinHash signatures, and pairwise comparison of a bounded number of them within one task."""

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankshelf.llm.spans import (
    sizes_to_offsets,
    find_runs,
    hash_runs,
    to_list_array,
    splitmix64,
    generate_random_uint64,
)

SHINGLES_PER_BATCH = 512
# A pair at the threshold fails the signature check only if its estimate is this many standard errors too low.
SIGNATURE_MARGIN = 5.5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts with at least `percent`% Jaccard similarity over `width`-word shingles.

    A pair is a candidate when all `rows` MinHash values match in one of the `bands`. With the defaults, the
    false negative rate is one in four million at exactly 85% similarity, and one in 17,000 at exactly 80%.
    """

    percent: int = 80
    width: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes. A text of 1 to `width` words is a single shingle."""
        words = find_runs(pc.ascii_lower(texts))
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        padding = self.width - 1
        padded = np.insert(hash_runs(words), np.repeat(words.bounds[1:], padding), 0)
        shingle_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for offset, multiplier in enumerate(
            generate_random_uint64(self.width, 0) | np.uint64(1)
        ):
            shingle_hashes += padded[offset : offset + len(shingle_hashes)] * multiplier
        n_words = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        return [
            _sorted_unique(shingle_hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures using `bands * rows` universal hash functions, a * x + b modulo 2 ** 32."""
        n_hashes = self.bands * self.rows
        multipliers, addends = (
            generate_random_uint64(2 * n_hashes, self.seed + 1)
            .astype(np.uint32)
            .reshape(2, n_hashes)
        )
        multipliers |= np.uint32(1)
        signatures = np.full((len(sets), n_hashes), np.iinfo(np.uint32).max, np.uint32)
        for signature, shingles in zip(signatures, sets):
            keys = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
            for start in range(0, len(keys), SHINGLES_PER_BATCH):
                hashes = keys[start : start + SHINGLES_PER_BATCH] * multipliers
                hashes += addends
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, a 128-bit fingerprint of its shingle set, and its LSH bucket per band."""
        sets = self.shingle_sets(texts)
        salted = self.signatures(sets) + generate_random_uint64(
            self.bands * self.rows, 0
        )
        buckets = splitmix64(salted).reshape(-1, self.rows).sum(axis=1, dtype=np.uint64)
        fingerprints = [
            shingles.sum().tobytes() + splitmix64(shingles).sum().tobytes()
            for shingles in sets
        ]
        columns = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "buckets": to_list_array(
                buckets.view(np.int64), np.arange(len(sets) + 1) * self.bands
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature and full shingle set, serialised as bytes."""
        sets = self.shingle_sets(texts)
        columns = [
            pa.array([row.tobytes() for row in rows], pa.binary())
            for rows in (self.signatures(sets), sets)
        ]
        return pa.StructArray.from_arrays(columns, ["signature", "shingles"])

    def link(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of edges (`a`, `b`) between `component` ids that connects all near duplicates.

        A pair must share a band, pass the signature check and then meet the threshold on exact Jaccard
        similarity. Pairs already in the same component are skipped.
        """
        n_hashes = self.bands * self.rows
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint32
        ).reshape(-1, n_hashes)
        threshold = self.percent / 100
        min_matches = n_hashes * threshold - SIGNATURE_MARGIN * sqrt(
            n_hashes * threshold * (1 - threshold)
        )

        sizes = pc.binary_length(tile["shingles"]).to_numpy().astype(np.int64) // 8
        encoded = pa.array(
            np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
        ).dictionary_encode()
        sets = np.split(encoded.indices.to_numpy(), sizes_to_offsets(sizes)[1:-1])
        # A shingle unique to one row cannot be in any intersection, which prunes most non-duplicates up front.
        is_shared = np.bincount(encoded.indices.to_numpy()) > 1
        shared_counts = np.array(
            [np.count_nonzero(is_shared[shingles]) for shingles in sets]
        )
        candidates = np.flatnonzero(100 * shared_counts >= self.percent * sizes)

        def meets_threshold(overlap, i, j):
            return 100 * overlap >= self.percent * (sizes[i] + sizes[j] - overlap)

        initial_components = tile["component"].to_numpy()
        components = initial_components.copy()
        in_current_set = np.zeros(len(is_shared), bool)
        for position, i in enumerate(candidates[:-1]):
            others = candidates[position + 1 :]
            max_overlap = np.minimum(shared_counts[i], shared_counts[others])
            others = others[
                (components[others] != components[i])
                & meets_threshold(max_overlap, i, others)
            ]
            matches = signatures[others] == signatures[i]
            shares_band = (
                matches.reshape(-1, self.bands, self.rows).all(axis=2).any(axis=1)
            )
            in_current_set[sets[i]] = True
            for j in others[shares_band & (matches.sum(axis=1) >= min_matches)]:
                if components[j] != components[i] and meets_threshold(
                    np.count_nonzero(in_current_set[sets[j]]), i, j
                ):
                    low, high = sorted((components[i], components[j]))
                    components[components == high] = low
            in_current_set[sets[i]] = False
        edges = pa.table(
            {"a": initial_components, "b": components},
            pa.schema(dict.fromkeys("ab", tile["component"].type)),
        )
        return edges.filter(initial_components != components)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
