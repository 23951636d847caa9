"""Numerical routines for a context-mixing model, which predicts text bit by bit (after Mahoney, 2005).

Each predictor counts the zeros and ones seen in one context of a bit, independently of all other contexts. A mixer
computes a weighted sum of the predictors' log odds, with a gate selecting the weights by the observation counts of
the long contexts. An adaptive probability map then calibrates the sum using the outcomes of similar past predictions.

A byte and its full context are packed into one 64-bit *event*. From the lowest bit: the byte itself (8), the four
preceding bytes (32), its position in the word (3), and a hash of the word prefix (21). Identical events have the
same bit cost, so a corpus is aggregated to distinct events and their counts before any bit-level processing.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankshelf.llm.lookup import KeyIndex
from rankshelf.llm.spans import (
    WORD_BYTE_CLASSES,
    sizes_to_offsets,
    to_list_array,
    splitmix64,
    generate_random_uint64,
    sum_groups,
    get_text_buffers,
)

WORD_END, TEXT_END = ord(" "), ord("\n")
WINDOW_SIZE = 4
DEPTH_SHIFT = 8 + 8 * WINDOW_SIZE
HASH_SHIFT = 11 + 8 * WINDOW_SIZE
CONTEXT_ORDERS = (1, 2, 3, 4)
# The number of contexts of up to this many bytes is bounded by the alphabet size, not the corpus size.
SHORT_CONTEXT_BYTES = 2
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
NUM_INPUTS = NUM_PREDICTORS + 1
# Counts are quantized to one byte: exact when small, then in steps of about an eighth up to 10 ** 14.
COUNT_LEVELS = np.concatenate([np.arange(16), np.geomspace(16, 1e14, 240)])
PRIOR_COUNT = 0.05
# The gate's bin edges for the counts of the word predictor and of the highest-order predictor.
WORD_CONFIDENCE = (1, 2, 3, 6, 16, 64, 1024)
ORDER_CONFIDENCE = (1, 8, 128)
GATE_SHAPE = (WINDOW_SIZE + 1, len(WORD_CONFIDENCE) + 1, len(ORDER_CONFIDENCE) + 1)
NUM_GATES = int(np.prod(GATE_SHAPE))
MAX_LOGIT = 16
ADAPTIVE_MAP_SIZE = 256 * (2 * MAX_LOGIT + 1)
EVENTS_PER_BATCH = 2048
# Costs are summed as fixed-point integers, so totals do not depend on summation order.
UNITS_PER_BIT = 1 << 24
MEMORY = 0.98
MAX_STEP = 0.15
MIXER_PRIOR = 2.0
MAP_PRIOR = 20.0
INITIAL_WEIGHTS = np.array([1 / NUM_PREDICTORS] * NUM_PREDICTORS + [0.0])


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts, and each text's offsets into them.

    Each text is ASCII-lowercased and split into words. Every word ends with `WORD_END`, and the text with `TEXT_END`.
    """
    data, offsets = get_text_buffers(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], WORD_END)
    in_word = WORD_BYTE_CLASSES.take(data).view(bool)
    keep_mask = in_word | np.roll(in_word, 1)
    sizes = sum_groups(keep_mask, offsets + np.arange(len(offsets)), np.int64)
    # Pad each text with a full window of end markers, so context does not leak from the previous text.
    pad_offsets = sizes_to_offsets(sizes)
    stream = np.insert(
        np.where(in_word, data, WORD_END)[keep_mask],
        np.repeat(pad_offsets, WINDOW_SIZE),
        TEXT_END,
    )

    windows = np.ndarray(len(stream) - WINDOW_SIZE, ">u4", stream, strides=(1,))
    stream = stream[WINDOW_SIZE:]
    word_starts = np.concatenate(
        [[0], np.flatnonzero((stream == WORD_END) | (stream == TEXT_END)) + 1]
    )
    word_lengths = np.diff(word_starts)
    word_positions = np.arange(len(stream), dtype=np.uint32) - np.repeat(
        word_starts[:-1].astype(np.uint32), word_lengths
    )
    hash_terms = (
        generate_random_uint64(1 << 14, 0)
        .astype(np.uint32)
        .take((word_positions & 63) << 8 | stream)
    )
    prefix_sums = np.cumsum(hash_terms, dtype=np.uint32) - hash_terms
    prefix_hashes = (
        prefix_sums - np.repeat(prefix_sums[word_starts[:-1]], word_lengths)
    ) >> (HASH_SHIFT - 32)
    events = (prefix_hashes << 3 | np.minimum(word_positions, WINDOW_SIZE)).astype(
        np.uint64
    ) << DEPTH_SHIFT
    events |= windows.astype(np.uint64) << 8 | stream

    text_ends = pad_offsets[1:] + WINDOW_SIZE * np.arange(len(sizes))
    return np.delete(
        events, text_ends[:, None] + np.arange(1, WINDOW_SIZE)
    ), sizes_to_offsets(sizes + 1)


def compute_context_keys(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the context key (the full context, then the byte) and a short-context flag per predictor and event."""
    masks = np.array(
        [(256 << 8 * order) - 1 for order in range(WINDOW_SIZE + 1)], np.uint64
    )
    word_positions = events >> DEPTH_SHIFT & 7
    # No event has a word position of 7, so tagging order-n keys with it avoids collisions with word keys.
    keys = [
        events & masks[order] | (order << 3 | 7) << DEPTH_SHIFT
        for order in CONTEXT_ORDERS
    ]
    keys.append(events & (masks[word_positions] | ~np.uint64((1 << DEPTH_SHIFT) - 1)))
    return np.stack(keys), np.stack(
        np.broadcast_arrays(
            *[size <= SHORT_CONTEXT_BYTES for size in (*CONTEXT_ORDERS, word_positions)]
        )
    )


def split_bytes_into_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trie nodes and bits of each value's lowest byte, most significant bit first.

    A bit's node is encoded as a leading one followed by the preceding bits.
    """
    prefixed_bytes = (values & 255).astype(np.int64)[:, None] | 256
    return (
        prefixed_bytes >> np.arange(8, 0, -1),
        prefixed_bytes >> np.arange(7, -1, -1) & 1,
    )


def pack_counters(counts: np.ndarray) -> np.ndarray:
    """Quantize and pack each pair of (zeros, ones) counts along the last axis into a 16-bit state."""
    levels = counts.astype(np.uint8)
    is_large = counts > 16
    levels[is_large] = np.searchsorted(
        (COUNT_LEVELS[1:] + COUNT_LEVELS[:-1]) / 2, counts[is_large]
    )
    return levels.view("<u2")


class ContextCounters:
    """Counts per context key, summed over duplicates. Keys are sorted, so those under a trie node are contiguous."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(keys)
        unique_keys, starts = np.unique(keys[sort_order], return_index=True)
        self.cells = np.append(unique_keys, ~np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(counts[sort_order])])[
            np.append(starts, len(keys))
        ]

    def states(self, keys: np.ndarray) -> np.ndarray:
        """Return the packed (zeros, ones) counts for each bit of each key's byte. Unseen contexts have zero counts."""
        keys, inverse = np.unique(keys, return_inverse=True)
        low = np.searchsorted(self.cells, keys >> 8 << 8)
        high = np.searchsorted(self.cells, keys | 255, "right")
        counts = np.empty((8, len(keys), 2), np.int64)
        for bit_counts, shift in zip(counts, range(7, -1, -1)):
            split_keys = (keys >> shift | 1) << shift
            has_zeros = self.cells[low] < split_keys
            middle = np.where(has_zeros, high, low)
            mixed_indices = np.flatnonzero(
                has_zeros & (self.cells[high - 1] >= split_keys)
            )
            middle[mixed_indices] = np.searchsorted(
                self.cells, split_keys[mixed_indices]
            )
            bit_counts[:, 0], bit_counts[:, 1] = (
                self.before[middle] - self.before[low],
                self.before[high] - self.before[middle],
            )
            is_one = keys >= split_keys
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return pack_counters(counts)[:, :, 0].T.take(inverse, axis=0)


def count_contexts(
    events: np.ndarray, counts: np.ndarray, window_counts: np.ndarray, short: bool
) -> ContextCounters:
    """Build counters for either the short or the long contexts of the events. Order-n contexts use `window_counts`."""
    keys, is_short = compute_context_keys(events)
    predictor_counts = np.stack([*[window_counts] * len(CONTEXT_ORDERS), counts])
    return ContextCounters(keys[is_short == short], predictor_counts[is_short == short])


class ContextPredictors:
    """Computes mixer inputs from counters of all short contexts and a subset of long ones, for events they cover."""

    def __init__(self, short: ContextCounters, long: ContextCounters):
        self.short, self.long = short, long
        ones, zeros = COUNT_LEVELS[np.indices((256, 256)).reshape(2, -1)]
        self.log_odds = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)).astype(
            np.float32
        )
        self.word_gate = (
            np.digitize(zeros + ones, WORD_CONFIDENCE) * GATE_SHAPE[2]
        ).astype(np.uint8)
        self.order_gate = np.digitize(zeros + ones, ORDER_CONFIDENCE).astype(np.uint8)

    def read(
        self, events: np.ndarray, leave_out: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the mixer inputs (one column per bit), gate, trie node and value for each bit of the events.

        With `leave_out`, each bit is first subtracted from its own counters (leave-one-out) to simulate unseen text.
        """
        nodes, bits = split_bytes_into_bits(events)
        keys, is_short = compute_context_keys(events)
        states = np.empty((*keys.shape, 8), np.uint16)
        states[is_short], states[~is_short] = self.short.states(
            keys[is_short]
        ), self.long.states(keys[~is_short])
        states = states.reshape(NUM_PREDICTORS, -1)
        if leave_out:
            shift = (8 * bits.ravel()).astype(np.uint16)
            count_levels = states >> shift & 255
            states -= ((count_levels > 0) & (count_levels <= 16)).astype(
                np.uint16
            ) << shift
        inputs = np.ones((NUM_INPUTS, states.shape[1]), np.float32)
        self.log_odds.take(states, out=inputs[:-1], mode="wrap")
        position_gate = (events >> DEPTH_SHIFT & 7).astype(np.uint8) * np.uint8(
            GATE_SHAPE[1] * GATE_SHAPE[2]
        )
        gates = (
            np.repeat(position_gate, 8)
            + self.word_gate.take(states[-1])
            + self.order_gate.take(states[-2])
        )
        return inputs, gates, nodes.ravel(), bits.ravel()


class OnlineMixer:
    """Learns the gated weights and the adaptive map in a single pass of mini-batch updates.

    Event counts span many orders of magnitude, so no single learning rate works. Each step is instead scaled
    by the accumulated curvature, as in the online Newton method.
    """

    def __init__(self, predictors: ContextPredictors):
        self.predictors = predictors
        self.weights = np.tile(INITIAL_WEIGHTS, (NUM_GATES, 1))
        self.curvature = np.zeros((NUM_GATES, NUM_INPUTS, NUM_INPUTS))
        # Per adaptive map entry: total bits, observed ones, and ones expected by the mixer.
        self.outcomes = np.zeros((3, ADAPTIVE_MAP_SIZE))

    def learn(self, events: np.ndarray, counts: np.ndarray) -> None:
        """Train on the events in a deterministic pseudorandom order.

        Events that share a context stay in the same batch, because their errors cancel out.
        """
        context_hashes = splitmix64(events >> 8)
        sort_order = np.lexsort((events, context_hashes))
        batch_size = int(np.clip(len(events) // 64, 16, EVENTS_PER_BATCH))
        split_points = np.unique(
            np.searchsorted(
                context_hashes[sort_order], context_hashes[sort_order[::batch_size]]
            )
        )[1:]
        for batch_indices in np.split(sort_order, split_points):
            self._update(
                events[batch_indices],
                np.repeat(counts[batch_indices], 8).astype(np.float64),
            )

    def summary(self) -> np.ndarray:
        """Return the learned state as a vector that can be summed across mixers trained on different events."""
        weighted_deltas = np.einsum(
            "gij,gj->gi", self.curvature, self.weights - INITIAL_WEIGHTS
        )
        return np.concatenate(
            [self.curvature.ravel(), weighted_deltas.ravel(), self.outcomes.ravel()]
        )

    def _update(self, events: np.ndarray, counts: np.ndarray) -> None:
        inputs, gates, nodes, bits = self.predictors.read(events, leave_out=True)
        logits = _mix_logits(inputs, gates, self.weights)
        probabilities = 1 / (1 + np.exp(-logits))
        map_indices = _adaptive_map_indices(nodes, logits)
        self.outcomes *= MEMORY
        self.outcomes += [
            np.bincount(map_indices, counts * factor, ADAPTIVE_MAP_SIZE)
            for factor in (1, bits, probabilities)
        ]

        residuals = counts * (bits - probabilities)
        variances = counts * probabilities * (1 - probabilities)
        gradient = np.zeros((NUM_GATES, NUM_INPUTS, 1))
        sort_order = np.argsort(gates, kind="stable")
        for indices in np.split(
            sort_order, np.flatnonzero(np.diff(gates[sort_order])) + 1
        ):
            gate = gates[indices[0]]
            gate_inputs = inputs[:, indices].astype(np.float64)
            gradient[gate, :, 0] = gate_inputs @ residuals[indices]
            self.curvature[gate] = (
                MEMORY * self.curvature[gate]
                + (gate_inputs * variances[indices]) @ gate_inputs.T
            )
        steps = np.linalg.solve(_damp_curvature(self.curvature), gradient)[:, :, 0]
        self.weights += steps / np.maximum(
            np.abs(steps).max(axis=1, keepdims=True) / MAX_STEP, 1
        )


@dataclass(frozen=True)
class Mixer:
    """Frozen gated weights and adaptive map corrections, so each text is scored independently of the others."""

    weights: np.ndarray
    corrections: np.ndarray

    SUMMARY_SIZE = NUM_GATES * NUM_INPUTS * (NUM_INPUTS + 1) + 3 * ADAPTIVE_MAP_SIZE

    @classmethod
    def from_summaries(cls, summary_sum: np.ndarray) -> "Mixer":
        """Merge online mixers from the sum of their summaries, weighting each by its curvature (confidence)."""
        curvature, weighted_deltas, outcomes = np.split(
            summary_sum,
            [NUM_GATES * NUM_INPUTS**2, NUM_GATES * NUM_INPUTS * (NUM_INPUTS + 1)],
        )
        deltas = np.linalg.solve(
            _damp_curvature(curvature.reshape(NUM_GATES, NUM_INPUTS, NUM_INPUTS)),
            weighted_deltas.reshape(NUM_GATES, NUM_INPUTS, 1),
        )
        total_bits, observed_ones, expected_ones = outcomes.reshape(
            3, ADAPTIVE_MAP_SIZE
        )
        observed_odds, predicted_odds = (
            (ones + MAP_PRIOR) / (np.abs(total_bits - ones) + MAP_PRIOR)
            for ones in (observed_ones, expected_ones)
        )
        return cls(
            (INITIAL_WEIGHTS + deltas[:, :, 0]).astype(np.float32),
            np.log(observed_odds / predicted_odds).astype(np.float32),
        )

    def cost(self, predictors: ContextPredictors, events: np.ndarray) -> np.ndarray:
        """Return the coding cost of each event's byte, in bits."""
        inputs, gates, nodes, bits = predictors.read(events)
        logits = _mix_logits(inputs, gates, self.weights)
        logits += self.corrections.take(_adaptive_map_indices(nodes, logits))
        return np.log1p(np.exp(np.where(bits, -logits, logits))).reshape(-1, 8).sum(
            axis=1
        ) / np.float32(np.log(2))

    def cost_in_units(
        self, predictors: ContextPredictors, events: np.ndarray
    ) -> np.ndarray:
        """Return each event's cost as an integer scaled by `UNITS_PER_BIT`.

        Events are deduplicated and scored in batches, so the input can be of any size.
        """
        unique_events, inverse = np.unique(events, return_inverse=True)
        batches = np.split(
            unique_events, range(EVENTS_PER_BATCH, len(unique_events), EVENTS_PER_BATCH)
        )
        costs = np.concatenate([self.cost(predictors, batch) for batch in batches])
        return np.rint(costs * UNITS_PER_BIT).astype(np.int64)[inverse]


class BitCostAccumulator:
    """Sums event costs per text from a lookup table, and lists the events missing from the table."""

    def __init__(self, keys: np.ndarray, costs: np.ndarray):
        self.index = KeyIndex(keys)
        self.costs = np.append(costs, 0)

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return each text's `size` in coded bytes, `cost` of its matched events, and unmatched (`rare`) events."""
        events, offsets = extract_events(texts)
        keys = events.view(np.int64)
        cost_indices = self.index.places(keys)
        unmatched_indices = np.flatnonzero(cost_indices < 0)
        columns = {
            "size": np.diff(offsets).astype(np.int64),
            "cost": sum_groups(self.costs.take(cost_indices), offsets, np.int64),
            "rare": to_list_array(
                keys[unmatched_indices], np.searchsorted(unmatched_indices, offsets)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _mix_logits(
    inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.clip(
        (inputs * weights.T.take(gates, axis=1)).sum(axis=0), -MAX_LOGIT, MAX_LOGIT
    )


def _adaptive_map_indices(nodes: np.ndarray, logits: np.ndarray) -> np.ndarray:
    return (logits + (MAX_LOGIT + 0.5)).astype(np.int64) << 8 | nodes


def _damp_curvature(curvature: np.ndarray) -> np.ndarray:
    """Add diagonal damping. Predictors often agree exactly, which would otherwise make the matrix singular."""
    return (
        curvature
        + np.eye(NUM_INPUTS)
        * (MIXER_PRIOR + 1e-5 * np.trace(curvature, axis1=1, axis2=2))[:, None, None]
    )
