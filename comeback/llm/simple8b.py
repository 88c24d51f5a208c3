"""Vectorised Simple-8b codec (Anh and Moffat, 2010) for blocks of token ids.

The top four bits of each 64-bit word are a selector for the count and bit width of the values in
the other 60 bits. The first value occupies the lowest bits. Each block starts on a word boundary,
so it can be decoded independently.

Large ids are escaped, because a single outlier would widen the slots of all its neighbours. A slot
holds ``id + 1`` if the id is below ``ESCAPE_FROM``, and the escape marker 0 otherwise. Each escaped
id is stored as ``id - ESCAPE_FROM`` after the block's slots.
"""

from __future__ import annotations

import numpy as np

from comeback.llm.text import Ragged, sizes_to_bounds, ragged_arange

# Number of values per word for each selector. Each value takes 60 // count bits, so counts of 240
# and 120 encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (60 // COUNTS).astype(np.uint8)

# This threshold limits slots to 15 bits, so at least four fit in a word.
ESCAPE_FROM = 2**15 - 1

_SELECTOR_SHIFT = np.uint64(60)
_MASKS = (np.uint64(1) << WIDTHS) - np.uint64(1)


def encode(blocks: Ragged) -> Ragged:
    """Encode each block of unsigned 32-bit ids as 64-bit words."""
    ids, bounds = blocks
    escapes = np.flatnonzero(ids >= ESCAPE_FROM)
    slots = ids + np.uint32(1)
    slots[escapes] = 0
    block_ends = bounds[np.searchsorted(bounds, escapes, "right")]
    values = np.insert(slots, block_ends, ids[escapes] - np.uint32(ESCAPE_FROM))
    return pack(Ragged(values, bounds + np.searchsorted(escapes, bounds)))


def decode(words: Ragged, sizes: np.ndarray) -> np.ndarray:
    """Decode blocks, in order, into a flat id array, given each block's words and id count."""
    values = unpack(words)
    segment_sizes = np.column_stack([sizes, values.sizes - sizes]).ravel()
    is_slot = np.repeat(np.tile([True, False], len(sizes)), segment_sizes)
    slots = values.values[is_slot]
    ids = slots - np.uint32(1)
    ids[slots == 0] = values.values[~is_slot] + np.uint32(ESCAPE_FROM)
    return ids


def pack(blocks: Ragged) -> Ragged:
    """Greedily pack each block's 32-bit values, fitting as many as possible into each word."""
    values, bounds = blocks
    selectors = _best_selectors(blocks)
    is_word_start = np.zeros(len(values), bool)
    cursors, ends = bounds[:-1], bounds[1:]
    while len(active := np.flatnonzero(cursors < ends)):
        cursors, ends = cursors[active], ends[active]
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    payloads = np.bitwise_or.reduceat(
        values.astype(np.uint64) << _shifts(selectors), starts
    )
    words = payloads | selectors.astype(np.uint64) << _SELECTOR_SHIFT
    return Ragged(words.astype("<u8", copy=False), np.searchsorted(starts, bounds))


def unpack(words: Ragged) -> Ragged:
    selectors = (words.values >> _SELECTOR_SHIFT).astype(np.intp)
    counts = COUNTS[selectors]
    values = np.repeat(words.values, counts) >> _shifts(selectors)
    values &= np.repeat(_MASKS[selectors], counts)
    return Ragged(values.astype("<u4"), sizes_to_bounds(counts)[words.bounds])


def _shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of each value within its word."""
    counts = COUNTS[selectors]
    return ragged_arange(counts).astype(np.uint8) * np.repeat(WIDTHS[selectors], counts)


def _best_selectors(blocks: Ragged) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    n_values = len(blocks.values)
    max_widths = np.frexp(blocks.values)[1].astype(np.uint8)
    # Words must not span blocks, so mark each block's first value as too wide for an earlier word.
    widths = np.append(max_widths, np.zeros(COUNTS[0], np.uint8))
    widths[blocks.bounds] = 64
    selectors = np.full(n_values, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        for offset in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(max_widths, widths[offset : offset + n_values], out=max_widths)
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors
