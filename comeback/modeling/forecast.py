"""Estimate the next tree's gradient histograms from the previous tree's, without a data scan.

While the bag is unchanged, a tree lowers each row's gradient by about its step times the row's
Hessian. The estimates only decide which nodes are aggregated first. Every split and leaf value
comes from exact histograms.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

from comeback.modeling.blocks import BagSpec

# The splits from the root to a node, each as (feature, last left bin, is right child).
Path = tuple[tuple[int, int, bool], ...]


@dataclass
class SpeculativeHistograms:
    """Estimated node histograms (``sums``) for the next tree, valid if it is trained on ``bag``.

    ``credit`` is the number of correctly predicted root splits minus the mispredicted ones.
    """

    learning_rate: float
    bag: BagSpec | None = None
    sums: dict[Path, np.ndarray] = field(default_factory=dict)
    credit: int = 0

    def follow(
        self, bag: BagSpec, deepest_histograms: Mapping[Path, np.ndarray]
    ) -> None:
        """Update the estimates from the deepest known histograms of the tree just fitted."""
        self.bag, self.sums = bag, {}
        for path, histogram in deepest_histograms.items():
            estimate = histogram.copy()
            step = histogram[0, 0].sum() / histogram[1, 0].sum()
            estimate[0] -= self.learning_rate * step * histogram[1]
            for depth in range(len(path) + 1):
                self.sums[path[:depth]] = self.sums.get(path[:depth], 0) + estimate
