"""Task-level NumPy routines for regression trees: row routing, per-node histograms, and split selection.

Rows are encoded as a matrix of shape (inputs, rows): the zone index, then the bin index of each numeric input.
Label statistics are packed into complex numbers (real part: sum of weights, imaginary part: weighted sum of labels),
so a single addition updates both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Route rows in chunks that fit in the CPU cache.
_ROWS_PER_CHUNK = 32_768

# A row's next node is `child` plus a direction bit, read from `Tree.turns` at `start` + the row's code for `input`.
# `gain` is the split's reduction in squared error, and `slot` is the feature vector index it is attributed to.
NODE_DTYPE = np.dtype(
    [
        ("input", "i8"),
        ("start", "i8"),
        ("child", "i8"),
        ("slot", "i8"),
        ("gain", "f8"),
        ("mean", "f8"),
    ]
)


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: the zone (one-hot if `indicators`, else categorical), then `numbers` numeric inputs."""

    zones: int
    indicators: bool
    numbers: int
    levels: int

    @property
    def zone_slots(self) -> int:
        """Number of features used to encode the zone."""
        return self.zones if self.indicators else 1

    @property
    def slots(self) -> int:
        """Length of the feature vector."""
        return self.zone_slots + self.numbers


@dataclass(frozen=True)
class NodeHistograms:
    """Label statistics for each open node: in total, per bin of its candidate numeric inputs, and per observed zone."""

    nodes: np.ndarray
    levels: np.ndarray
    zone_keys: np.ndarray
    zone_sums: np.ndarray

    def __add__(self, other: NodeHistograms) -> NodeHistograms:
        """Merge the histograms of two sets of rows. Their zones must be disjoint."""
        zone_stats = np.hstack([self.zone_keys, other.zone_keys]), np.hstack(
            [self.zone_sums, other.zone_sums]
        )
        return NodeHistograms(
            self.nodes + other.nodes, self.levels + other.levels, *zone_stats
        )

    def __getstate__(self) -> dict:
        """Serialize only non-empty bins, since most bins of a deep node are empty."""
        non_empty = self.levels.real > 0
        return vars(self) | {"levels": (non_empty, self.levels[non_empty])}

    def __setstate__(self, state: dict) -> None:
        non_empty, sums = state["levels"]
        bin_sums = np.zeros(non_empty.shape, complex)
        bin_sums[non_empty] = sums
        vars(self).update(state, levels=bin_sums)


@dataclass(frozen=True)
class Tree:
    """Regression tree in breadth-first order. The last `open_nodes` nodes may still split; a leaf is its own child."""

    nodes: np.ndarray
    turns: np.ndarray
    depth: int
    open_nodes: int

    @classmethod
    def root(cls, shape: FeatureLayout) -> Tree:
        """Create a tree with one open node. `turns` starts with a threshold bitmask shared by all numeric splits."""
        return cls(
            _make_leaves(0, np.zeros(1)),
            np.packbits(np.repeat([0, 1], shape.levels), bitorder="little"),
            0,
            1,
        )

    def route(
        self, codes: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of `row_indices` with the index of the leaf that each row reaches."""
        inputs, starts, children = (
            self.nodes[name].copy() for name in ("input", "start", "child")
        )
        flat_codes = codes.ravel()
        offsets = inputs * codes.shape[1]
        for chunk_start in range(0, len(row_indices), _ROWS_PER_CHUNK):
            chunk = row_indices[chunk_start : chunk_start + _ROWS_PER_CHUNK]
            node = np.zeros(1, int)
            for _ in range(self.depth):
                input_offset = _take_unchecked(offsets, node)
                bit_offset = _take_unchecked(starts, node)
                node = _take_unchecked(children, node)
                node = node + self._turn(
                    bit_offset + _take_unchecked(flat_codes, input_offset + chunk)
                )
            yield chunk, np.broadcast_to(node, chunk.shape)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return the mean label of each row's leaf."""
        means = self.nodes["mean"].copy()
        return np.hstack(
            [
                _take_unchecked(means, node)
                for _, node in self.route(codes, np.arange(codes.shape[1]))
            ]
        )

    def sums(
        self,
        shape: FeatureLayout,
        input_mask: np.ndarray,
        codes: np.ndarray,
        label_stats: np.ndarray,
        sample_weights: np.ndarray,
        zones: np.ndarray | None = None,
    ) -> NodeHistograms:
        """Build weighted histograms of `label_stats` for each open node, over the inputs selected by `input_mask`.

        Trees trained on the same rows can reuse the `zones` and `codes` returned by `reindex_zones`.
        """
        if zones is None:
            zones, codes = reindex_zones(codes[0], codes[1:])
        input_counts = input_mask.sum(axis=1)
        num_hist_rows = 1 + self.open_nodes
        selected_inputs = np.argsort(~input_mask, axis=1, kind="stable")[
            :, : input_counts.max()
        ]
        flat_codes = codes.ravel()
        offsets = (
            np.vstack([selected_inputs[0], selected_inputs]).T.copy() * codes.shape[1]
        )
        is_shared = (selected_inputs == selected_inputs[0]).all(axis=0)
        has_multiple_inputs = np.append(False, input_counts > 1)
        # A node's first input may be the zone. Rows in finalized leaves go to histogram row 0, which is discarded.
        first_hist = np.zeros((num_hist_rows, max(len(zones), shape.levels)), complex)
        other_hists = np.zeros((len(offsets) - 1, num_hist_rows, shape.levels), complex)

        def get_codes(
            position: int, chunk: np.ndarray, hist_row: np.ndarray
        ) -> np.ndarray:
            offset = offsets[position]
            return (
                _take_unchecked(flat_codes[offset[0] :], chunk)
                if is_shared[position]
                else _take_unchecked(
                    flat_codes, _take_unchecked(offset, hist_row) + chunk
                )
            )

        for chunk, hist_row in self._open_lines(
            shape, zones, codes, np.flatnonzero(sample_weights > 0)
        ):
            weighted_stats = _take_unchecked(label_stats, chunk) * _take_unchecked(
                sample_weights, chunk
            )
            np.add.at(
                first_hist.ravel(),
                hist_row * first_hist.shape[1] + get_codes(0, chunk, hist_row),
                weighted_stats,
            )
            if input_counts.min() == 1:
                active_idx = np.flatnonzero(
                    _take_unchecked(has_multiple_inputs, hist_row)
                )
                chunk, hist_row, weighted_stats = (
                    _take_unchecked(chunk, active_idx),
                    _take_unchecked(hist_row, active_idx),
                    _take_unchecked(weighted_stats, active_idx),
                )
            row_offset = hist_row * shape.levels
            for position, hist in enumerate(other_hists, start=1):
                np.add.at(
                    hist.ravel(),
                    row_offset + get_codes(position, chunk, hist_row),
                    weighted_stats,
                )
        first_hist = first_hist[1:]
        is_numeric = (np.arange(len(offsets)) < input_counts[:, None]) & (
            selected_inputs > 0
        )
        bin_sums = np.hstack(
            [first_hist[:, None, : shape.levels], other_hists.swapaxes(0, 1)[1:]]
        )[is_numeric]
        node_idx, zone_idx = np.divmod(
            np.flatnonzero((first_hist.real > 0) & input_mask[:, :1]),
            first_hist.shape[1],
        )
        return NodeHistograms(
            first_hist.sum(axis=1),
            bin_sums,
            np.array([node_idx, zones[zone_idx]], np.int32),
            first_hist[node_idx, zone_idx],
        )

    def smaller_halves(self) -> np.ndarray:
        """Return a mask of the open sibling with fewer rows in each pair; its mean is farther from the parent's."""
        means = self.nodes["mean"]
        distances = np.abs(
            means[-self.open_nodes :].reshape(-1, 2) - means[self._last_parents(), None]
        )
        return (distances.argmax(axis=1)[:, None] == np.arange(2)).ravel()

    def with_larger_halves(
        self, histograms: NodeHistograms, parent_histograms: NodeHistograms
    ) -> NodeHistograms:
        """Fill in the larger siblings' bins by histogram subtraction. `parent_histograms` must include all bins."""
        per_node_shape = (
            -1,
            len(parent_histograms.levels) // len(parent_histograms.nodes),
            parent_histograms.levels.shape[1],
        )
        parent_offset = len(self.nodes) - self.open_nodes - len(parent_histograms.nodes)
        parent_sums = parent_histograms.levels.reshape(per_node_shape)[
            self._last_parents() - parent_offset
        ]
        smaller_sums = histograms.levels.reshape(per_node_shape)
        bin_sums = (parent_sums - smaller_sums).repeat(2, axis=0)
        bin_sums[self.smaller_halves()] = smaller_sums
        return replace(histograms, levels=bin_sums.reshape(-1, per_node_shape[-1]))

    def split(
        self, shape: FeatureLayout, feature_mask: np.ndarray, histograms: NodeHistograms
    ) -> Tree:
        """Return a tree with each open node's best positive-gain split applied. Ties go to the first input."""
        size = (1 + shape.numbers, self.open_nodes)
        open_idx = np.arange(self.open_nodes)
        left_sums = np.zeros(size, complex)
        split_bins = np.zeros(size, int)
        node_idx, input_idx = np.nonzero(feature_mask[:, shape.zone_slots :])
        cumulative_sums = histograms.levels.cumsum(axis=1)
        split_bins[1 + input_idx, node_idx] = best_bins = _split_gain(
            cumulative_sums, histograms.nodes[node_idx, None]
        ).argmax(axis=1)
        left_sums[1 + input_idx, node_idx] = cumulative_sums[
            np.arange(len(cumulative_sums)), best_bins
        ]
        left_sums[0], zone_goes_right = _find_best_zone_splits(shape, histograms)
        gains = _split_gain(left_sums, histograms.nodes)
        best_inputs = gains.argmax(axis=0)

        nodes = self.nodes.copy()
        frontier = nodes[-self.open_nodes :]
        frontier["mean"] = histograms.nodes.imag / histograms.nodes.real
        parents = open_idx[gains[best_inputs, open_idx] > 0]
        best_inputs = best_inputs[parents]
        frontier["input"][parents], frontier["gain"][parents] = (
            best_inputs,
            gains[best_inputs, parents],
        )
        frontier["slot"][parents] = shape.zone_slots + best_inputs - 1
        frontier["start"][parents] = shape.levels - 1 - split_bins[best_inputs, parents]
        frontier["child"][parents] = len(nodes) + 2 * np.arange(len(parents))
        zone_split_nodes = parents[best_inputs == 0]
        zone_bitmasks = np.packbits(
            zone_goes_right[zone_split_nodes], axis=1, bitorder="little"
        )
        frontier["start"][zone_split_nodes] = 8 * (
            len(self.turns) + zone_bitmasks.shape[1] * np.arange(len(zone_split_nodes))
        )
        if shape.indicators:
            frontier["slot"][zone_split_nodes] = zone_goes_right[
                zone_split_nodes
            ].argmax(axis=1)
        child_sums = np.column_stack(
            [
                left_sums[best_inputs, parents],
                histograms.nodes[parents] - left_sums[best_inputs, parents],
            ]
        ).ravel()
        nodes = np.append(
            nodes, _make_leaves(len(nodes), child_sums.imag / child_sums.real)
        )
        return Tree(
            nodes,
            np.append(self.turns, zone_bitmasks),
            self.depth + bool(len(child_sums)),
            len(child_sums),
        )

    def _last_parents(self) -> np.ndarray:
        return np.flatnonzero(
            self.nodes["child"][: -self.open_nodes] >= len(self.nodes) - self.open_nodes
        )

    def _open_lines(
        self,
        shape: FeatureLayout,
        zones: np.ndarray,
        codes: np.ndarray,
        row_indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of `row_indices` with each row's 1-based open node index, or 0 for rows in finalized leaves.

        A block has many rows and few zones, so it pays to precompute a transition for every split and code.
        Each entry packs the next split's table offset into the high 32 bits and its input offset into the low 32 bits.
        """
        is_split = self.nodes["child"] != np.arange(len(self.nodes))
        splits = self.nodes[is_split]
        widths = np.where(splits["input"] == 0, len(zones), shape.levels)
        starts = len(zones) + widths.cumsum() - widths
        entries = np.zeros(len(self.nodes), np.int64)
        entries[is_split] = starts << 32 | splits["input"] * codes.shape[1]
        entries[-self.open_nodes :] = 1 + np.arange(self.open_nodes)
        flat_codes = codes.ravel()
        transitions = np.zeros(len(zones) + widths.sum(), np.int64)
        for split_mask, possible_codes in (
            (splits["input"] == 0, zones),
            (splits["input"] > 0, np.arange(shape.levels)),
        ):
            children = splits["child"][split_mask, None] + self._turn(
                splits["start"][split_mask, None] + possible_codes
            )
            transitions[starts[split_mask, None] + np.arange(len(possible_codes))] = (
                _take_unchecked(entries, children)
            )
        for chunk_start in range(0, len(row_indices), _ROWS_PER_CHUNK):
            chunk = row_indices[chunk_start : chunk_start + _ROWS_PER_CHUNK]
            state = entries[:1]
            for _ in range(self.depth):
                state = _take_unchecked(
                    transitions,
                    (state >> 32)
                    + _take_unchecked(flat_codes, (state & 0xFFFFFFFF) + chunk),
                )
            yield chunk, np.broadcast_to(state, chunk.shape)

    def _turn(self, bit_indices: np.ndarray) -> np.ndarray:
        return (
            _take_unchecked(self.turns, bit_indices >> 3)
            >> (bit_indices.astype(np.uint8) & 7)
        ) & 1


def reindex_zones(zones: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct zones and the code matrix, with each zone replaced by its index among the distinct zones."""
    is_present = np.bincount(zones) > 0
    return np.flatnonzero(is_present), np.vstack(
        [_take_unchecked((is_present.cumsum() - 1).astype(zones.dtype), zones), bins]
    )


def _take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `array[indices]` for indices known to be valid. NumPy's default bounds check would triple the runtime."""
    return array.take(indices, mode="wrap")


def _make_leaves(start_index: int, means: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(means), NODE_DTYPE)
    leaves["input"], leaves["child"], leaves["mean"] = (
        1,
        start_index + np.arange(len(means)),
        means,
    )
    return leaves


def _split_gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the reduction in squared error from splitting `left` off from `total`, or 0 if either side is empty."""
    right = total - left
    imbalance = left.imag * right.real - right.imag * left.real
    return np.square(imbalance) / np.maximum(left.real * right.real * total.real, 1)


def _find_best_zone_splits(
    shape: FeatureLayout, histograms: NodeHistograms
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left-child statistics of each open node's best zone split, and a mask of the zones that go right.

    A one-hot split sends a single zone right. For a categorical split, the optimal left subset is a prefix of the
    zones sorted by mean label (Fisher, 1958); the rest go right, as do zones not observed at the node.
    """
    left_sums = np.zeros(len(histograms.nodes), complex)
    goes_right = np.full((len(left_sums), shape.zones + 1), not shape.indicators)
    order = np.argsort(
        histograms.zone_keys[0].astype(np.int64) * (shape.zones + 1)
        + histograms.zone_keys[1]
    )
    (nodes, zones), zone_sums = (
        histograms.zone_keys[:, order],
        histograms.zone_sums[order],
    )
    for node, start, count in zip(
        *np.unique(nodes, return_index=True, return_counts=True)
    ):
        node_zone_sums = zone_sums[start : start + count]
        node_zones = zones[start : start + count]
        node_total = histograms.nodes[node]
        if shape.indicators:
            best = _split_gain(node_zone_sums, node_total).argmax()
            left_sums[node], goes_right[node, node_zones[best]] = (
                node_total - node_zone_sums[best],
                True,
            )
        else:
            ranking = np.argsort(
                node_zone_sums.imag / node_zone_sums.real, kind="stable"
            )
            cumulative_sums = node_zone_sums[ranking].cumsum()
            best = _split_gain(cumulative_sums, node_total).argmax()
            left_sums[node], goes_right[node, node_zones[ranking[: best + 1]]] = (
                cumulative_sums[best],
                False,
            )
    return left_sums, goes_right
