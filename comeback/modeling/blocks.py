"""What a task does with a block of rows: bin features, walk trees, sum gradients, tally scores.

A block's ``values`` or ``bins`` have one line per feature and one place in it per row.
"""

from __future__ import annotations

import gc
import json
import math
import socket
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

# Tasks get these functions themselves, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A floor under a row's curvature, which bounds the step of a leaf whose rows are all nearly
# certain.
MIN_HESSIAN = 0.01

# Gradients are rounded to multiples of this. Millions of them then add up without rounding, so
# their order cannot decide between equally good splits.
_QUANTIZATION_STEP = 2.0**-32

# Features are summed two at a time if there are this many rows for each slot and pair of bins.
ROWS_PER_JOINT_CELL = 3

# A task's result leaves its worker in one write if it has no more bytes than this. Further writes
# often wait for an acknowledgement, which takes longer than a small task's whole work.
MAX_SINGLE_WRITE_BYTES = 64_000

# The local property that tells a job's tasks which nodes to sum.
LEVEL_PROPERTY = "comeback.treeLevel"

# Far more objects than a task makes, and far fewer than a worker's imports do.
_GC_OBJECT_THRESHOLD = 10_000

# Room for a block and the arrays that are made of it.
_RETAINED_MEMORY_BYTES = 30_000_000

# A worker is connected to its executor before it opens anything else.
_CANDIDATE_SOCKET_FDS = range(3, 16)

# A tree's splits as (node, feature, threshold, left, right), parents first, and its nodes' values.
FlatTree = tuple[list[tuple[int, int, float, int, int]], np.ndarray]

# The rows' bins, labels, margins and keys.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# A bag's seed and limit. It holds the keys whose hash has its upper 53 bits below the limit.
BagSpec = tuple[int, int]

# Some distinct scores in ascending order, and how many rows have each.
ScoreCounts = tuple[np.ndarray, np.ndarray]

_XXH64_PRIMES = (
    *(0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9),
    *(0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5),
)


def cut_points(sample: Sequence[float], max_bins: int) -> np.ndarray:
    """Thresholds halfway between all distinct values, or of too many, at evenly spaced ranks."""
    values, counts = np.unique(sample, return_counts=True)
    after = np.arange(len(values) - 1)
    if len(values) > max_bins:
        # A value is passed halfway through its rows. One that spans several ranks hands the spare
        # thresholds on to the values after it.
        passed = (np.cumsum(counts) - counts / 2)[1:]
        steps = np.arange(max_bins - 1)
        nearest = np.searchsorted(
            passed, (steps + 1) * counts.sum() / max_bins, "right"
        )
        after = np.unique(
            np.minimum(np.maximum.accumulate(nearest - steps) + steps, after[-1])
        )
    return values[after] / 2 + values[after + 1] / 2


def to_bins(values: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """For each value, how many of its feature's thresholds lie below it."""
    bins = np.zeros(values.shape, np.min_scalar_type(max(map(len, thresholds))))
    for line, own, cuts in zip(bins, values, thresholds):
        np.sum(
            np.ascontiguousarray(own) > cuts[:, None],
            axis=0,
            dtype=bins.dtype,
            out=line,
        )
    return bins


def leaf_values(route: FlatTree, values: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row reaches."""
    splits, of_node = route
    reached = dict(
        enumerate(np.arange(len(of_node), dtype=np.min_scalar_type(-len(of_node))))
    )
    for node, feature, threshold, left, right in reversed(splits):
        low, high = reached.pop(left), reached.pop(right)
        reached[node] = low + (values[feature] > threshold).view(np.int8) * (high - low)
    return of_node.take(reached[0]) if splits else np.full(values.shape[1], of_node[0])


def staged_margins(
    margins: np.ndarray, routes: Iterable[FlatTree], values: np.ndarray
) -> Iterator[np.ndarray]:
    """The margins as given, and then after each tree."""
    yield margins
    for route in routes:
        yield (margins := margins + leaf_values(route, values))


def final_margins(
    margins: np.ndarray, routes: Iterable[FlatTree], values: np.ndarray
) -> np.ndarray:
    return sum((leaf_values(route, values) for route in routes), margins)


def with_trees(block: Block, routes: Iterable[FlatTree]) -> Block:
    prepare_worker()
    bins, labels, margins, keys = block
    return bins, labels, final_margins(margins, routes, bins), keys


def in_bag(keys: np.ndarray, bag: BagSpec) -> np.ndarray:
    """Whether the bag holds each key. The hash is XXH64, the same as SQL's ``xxhash64``."""
    (seed, limit), (p1, p2, p3, p4, p5) = bag, map(np.uint64, _XXH64_PRIMES)
    mixed = keys.view(np.uint64) * p2
    mixed = (mixed << 31 | mixed >> 33) * p1 ^ np.uint64((seed + int(p5) + 8) % 2**64)
    mixed = (mixed << 27 | mixed >> 37) * p1 + p4
    mixed = (mixed ^ mixed >> 33) * p2
    mixed = (mixed ^ mixed >> 29) * p3
    return (mixed ^ mixed >> 32) >> 11 < np.uint64(limit)


def gradient_sums(
    blocks: Iterable[Block],
    earlier: Sequence[FlatTree],
    bag: BagSpec | None,
    to_slot: FlatTree,
    shape: tuple[int, int, int],
) -> Iterator[np.ndarray]:
    """One array of the bag's gradients, curvatures and rows, each by slot, feature and bin.

    ``earlier`` are the trees that the margins lack. A row whose slot is negative is left out.
    """
    prepare_worker()
    slots, features, width = shape
    sums = np.zeros((3, features, slots, width))
    for bins, labels, margins, keys in blocks:
        slot = leaf_values(to_slot, bins)
        rows = np.flatnonzero(slot >= 0)
        if bag is not None:
            rows = rows.compress(in_bag(keys.take(rows), bag))
        # No place is out of range, and clipping is quicker than checking for one.
        bins = bins.take(rows, axis=1, mode="clip")
        chance = (1 + np.tanh(final_margins(margins.take(rows), earlier, bins) / 2)) / 2
        exact = labels.take(rows) - chance, np.maximum(
            chance * (1 - chance), MIN_HESSIAN
        )
        weights = np.empty(len(rows), complex)
        weights.real, weights.imag = (
            np.rint(each / _QUANTIZATION_STEP) * _QUANTIZATION_STEP for each in exact
        )
        crowded = len(rows) >= ROWS_PER_JOINT_CELL * slots * width**2
        add_up = _build_histograms_pairwise if crowded else _build_histograms
        sums += add_up(bins, slot.take(rows), weights, slots, width)
    yield sums.swapaxes(1, 2)


def _iter_histograms(
    bins: np.ndarray, slot: np.ndarray, weights: np.ndarray, slots: int, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one line after the other, its weights and its rows by slot and bin."""
    first_cell = (slot * width).astype(np.min_scalar_type(slots * width))
    for line in bins:
        # As the two parts of a complex number, gradient and curvature are added up in one go.
        cells = (first_cell + line).astype(np.intp)
        pairs = np.zeros(slots * width, complex)
        np.add.at(pairs, cells, weights)
        yield pairs, np.bincount(cells, minlength=slots * width)


def _build_histograms(
    bins: np.ndarray, slot: np.ndarray, weights: np.ndarray, slots: int, width: int
) -> np.ndarray:
    """Gradients, curvatures and rows, each by feature, slot and bin."""
    pairs, counts = map(
        np.array, zip(*_iter_histograms(bins, slot, weights, slots, width))
    )
    return np.stack([pairs.real, pairs.imag, counts]).reshape(3, -1, slots, width)


def _build_histograms_pairwise(
    bins: np.ndarray, slot: np.ndarray, weights: np.ndarray, slots: int, width: int
) -> np.ndarray:
    """``_sums_by_bin`` with half the additions per row, from the cross table of two features.

    Each cross table is summed up before the next is made, while the processor's cache holds it.
    """
    half = (len(bins) + 1) // 2
    both = bins[:half].astype(np.min_scalar_type(width**2)) * width + bins[-half:]
    pairs, counts = (
        np.empty((len(bins), slots, width), kind) for kind in (complex, int)
    )
    for first, tables in enumerate(
        _iter_histograms(both, slot, weights, slots, width**2)
    ):
        for sums, table in zip((pairs, counts), tables):
            joint = table.reshape(slots, width, width)
            sums[first], sums[first - half] = joint.sum(axis=2), joint.sum(axis=1)
    return np.stack([pairs.real, pairs.imag, counts])


def prepare_worker() -> None:
    """Spare a reused worker the waits and chores that cost a task more than summing its block."""
    if TaskContext.get() is None:
        return
    _disable_tcp_delays()
    if len(gc.get_objects()) > _GC_OBJECT_THRESHOLD:
        # The garbage collection after every task would search all imported modules again.
        gc.collect()
        gc.freeze()
        # Once it has freed so large an array, glibc keeps a task's memory for the next task.
        np.empty(_RETAINED_MEMORY_BYTES, np.uint8)


def _disable_tcp_delays() -> None:
    """Make the worker's connection send and acknowledge without delay.

    TCP holds back the end of a task's input or result until the part before it is acknowledged,
    which Linux puts off for 40 ms. It falls back into that habit, so every task has to ask anew.
    """
    # Under a default timeout, wrapping the connection would make it non-blocking.
    if not hasattr(socket, "TCP_QUICKACK") or socket.getdefaulttimeout() is not None:
        return
    for descriptor in _CANDIDATE_SOCKET_FDS:
        with suppress(OSError):
            connection = socket.socket(fileno=descriptor)
            try:
                for option in (socket.TCP_NODELAY, socket.TCP_QUICKACK):
                    connection.setsockopt(socket.IPPROTO_TCP, option, 1)
            finally:
                connection.detach()


def packed_gradient_sums(
    blocks: Iterable[Block], **wanted: Any
) -> Iterator[np.ndarray | bytes]:
    return map(pack_sums, gradient_sums(blocks, **wanted))


def serialize_level(to_slot: FlatTree, shape: tuple[int, int, int]) -> str:
    """The value of ``LEVEL_PROPERTY`` for these arguments of ``gradient_sums``."""
    splits, slots = to_slot
    return json.dumps([splits, slots.tolist(), shape], separators=(",", ":"))


def level_sums(
    blocks: Iterable[Block], earlier: Sequence[FlatTree], bag: BagSpec | None
) -> Iterator[np.ndarray | bytes]:
    """``packed_gradient_sums`` of the level that the running job describes."""
    splits, slots, shape = json.loads(
        TaskContext.get().getLocalProperty(LEVEL_PROPERTY)
    )
    level = {"to_slot": (splits, np.array(slots)), "shape": shape}
    return packed_gradient_sums(blocks, earlier=earlier, bag=bag, **level)


def pack_sums(sums: np.ndarray) -> np.ndarray | bytes:
    """The sums compressed without loss, if it takes that to fit them into one write."""
    if not MAX_SINGLE_WRITE_BYTES < sums.nbytes <= 4 * MAX_SINGLE_WRITE_BYTES:
        return sums
    # The numbers are alike in their first bytes and in their last, so those are laid side by side.
    by_place = sums.ravel().view(np.uint8).reshape(-1, 8).T.tobytes()
    packed = pa.compress(by_place, "zstd", asbytes=True)
    return packed if len(packed) <= MAX_SINGLE_WRITE_BYTES else sums


def unpack_sums(packed: np.ndarray | bytes, shape: tuple[int, int, int]) -> np.ndarray:
    if isinstance(packed, np.ndarray):
        return packed
    by_place = np.frombuffer(
        pa.decompress(packed, 3 * 8 * math.prod(shape), "zstd"), np.uint8
    )
    return by_place.reshape(8, -1).T.ravel().view(float).reshape(3, *shape)


def scores_by_round(
    block: Block, routes: Sequence[FlatTree], rounds: int
) -> Iterator[tuple[int, list[ScoreCounts]]]:
    """After each of the last so many trees, numbered from 0: the margins of label 0 and label 1."""
    prepare_worker()
    bins, labels, start, _ = block
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    running = staged_margins(start, routes, bins)
    for number, margins in enumerate(running, start=rounds - len(routes) - 1):
        if number >= 0:
            yield number, [
                np.unique(margins.take(rows), return_counts=True) for rows in classes
            ]


def predict_out_of_sample_margins(
    batches: Iterable[pa.RecordBatch],
    models: Sequence[tuple[int, float, Sequence[FlatTree]]],
) -> Iterator[pa.RecordBatch]:
    """Margins of the hold-out and of each model's fold. A model is fold, intercept and trees."""
    for batch in filter(len, batches):
        values = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        folds = np.array(batch["fold"])
        is_holdout = np.array(batch["is_holdout"])
        for number, (fold, intercept, routes) in enumerate(models):
            rows = np.flatnonzero(is_holdout | (folds == fold))
            margins = final_margins(
                np.full(len(rows), intercept), routes, values[rows].T.copy()
            )
            own = {name: batch[name].take(rows) for name in ("is_holdout", "label")}
            yield pa.record_batch(
                own | {"model": np.full(len(rows), number), "margin": margins}
            )


def cut_tallies(
    scored: tuple[int, list[ScoreCounts]], bounds: Mapping[int, np.ndarray]
) -> Iterator[tuple[tuple[int, int], tuple[ScoreCounts, ScoreCounts]]]:
    """Cut a group's tallies at its bounds, into pieces that are keyed by group and range."""
    group, classes = scored

    def pieces(scores: np.ndarray, counts: np.ndarray) -> Iterator[ScoreCounts]:
        cuts = scores.searchsorted(bounds.get(group, []))
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return zip(np.split(scores, cuts), np.split(counts, cuts))

    for number, piece in enumerate(zip(*(pieces(*tally) for tally in classes))):
        yield (group, number), piece


def count_pairs(
    pieces: Iterable[tuple[ScoreCounts, ScoreCounts]],
) -> tuple[int, int, float]:
    """The rows of label 0, those of label 1, and the pairs that label 1 wins; a tie counts half."""
    (low, negatives), (high, positives) = (
        map(np.concatenate, zip(*own)) for own in zip(*pieces)
    )
    order = low.argsort(kind="stable")
    low = low[order]
    below = np.append(0, negatives[order].cumsum(dtype=float))
    beaten = (
        below[low.searchsorted(high, "left")] + below[low.searchsorted(high, "right")]
    ) / 2
    return int(negatives.sum()), int(positives.sum()), float((positives * beaten).sum())
