"""A tree-structured conditional random field with binary states and exact sum-product inference.

A node's log potential is ``features @ weights`` in state 1, and 0 in state 0. An edge has a 2 x 2
table of log potentials indexed by parent and child state, with one table per child kind. All trees
in a batch are processed together, level by level, and messages are log odds.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 120

# Prior variances. Unregularised edges would couple whole subtrees and leave unary potentials near
# 0, so that even a tiny bias, summed over a long article, could flip all of its nodes to state 0.
WEIGHT_VARIANCE, EDGE_VARIANCE = 1.0, 0.003


class Trees:
    """A batch of trees stored as per-node arrays. A root has depth 0, and its parent is ignored."""

    def __init__(
        self,
        parents: np.ndarray,
        depths: np.ndarray,
        kinds: np.ndarray,
        features: np.ndarray,
    ) -> None:
        self.parents = parents
        self.depths = depths
        self.kinds = kinds
        self.features = features

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The indices of non-root nodes, grouped by depth."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[1:]


class TreeCrf(NamedTuple):
    """Feature ``weights``, and ``edges`` indexed by child kind, parent state and child state."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, trees: Trees) -> np.ndarray:
        """Return the marginal probability that each node is in state 1."""
        return self._pass_messages(trees)[0]

    def _pass_messages(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and each node's probability of state 1 given each parent state."""
        logits = trees.features @ self.weights
        tables = self.edges[trees.kinds]
        # Upward pass: marginalise out each node's state and send its subtree's message to its parent.
        for nodes in reversed(trees.levels):
            message = np.logaddexp(
                tables[nodes, :, 0], tables[nodes, :, 1] + logits[nodes, None]
            )
            np.add.at(logits, trees.parents[nodes], message[:, 1] - message[:, 0])
        # Downward pass: conditioned on its parent, a node depends only on its subtree.
        conditionals = _sigmoid(tables[:, :, 1] - tables[:, :, 0] + logits[:, None])
        marginals = _sigmoid(logits)
        for nodes in trees.levels:
            p_parent = marginals[trees.parents[nodes]]
            marginals[nodes] = (1 - p_parent) * conditionals[
                nodes, 0
            ] + p_parent * conditionals[nodes, 1]
        return marginals, conditionals

    def gradient(
        self, trees: Trees, labels: np.ndarray, sample_weights: np.ndarray | float = 1
    ) -> TreeCrf:
        """Return the log-likelihood gradient: observed minus expected counts, weighted per node."""
        marginals, conditionals = self._pass_messages(trees)
        children = np.flatnonzero(trees.depths)
        parents = trees.parents[children]
        expected = _to_binary_distribution(marginals[parents])[
            :, :, None
        ] * _to_binary_distribution(conditionals[children])
        observed = (
            _to_binary_distribution(labels[parents])[:, :, None]
            * _to_binary_distribution(labels[children])[:, None]
        )
        kind_weights = (
            np.equal.outer(np.arange(len(self.edges)), trees.kinds) * sample_weights
        )
        edge_grad = np.tensordot(kind_weights[:, children], observed - expected, 1)
        return TreeCrf(
            sample_weights * (labels - marginals) @ trees.features, edge_grad
        )

    def fit(
        self, trees: Trees, labels: np.ndarray, sample_weights: np.ndarray
    ) -> TreeCrf:
        """Fit the MAP estimate with Rprop, using a Gaussian prior centred on this model."""

        def flatten(model: TreeCrf) -> np.ndarray:
            return np.concatenate([model.weights, model.edges.ravel()])

        model, params = self, flatten(self)
        sizes = len(self.weights), self.edges.size
        variances = np.repeat([WEIGHT_VARIANCE, EDGE_VARIANCE], sizes)
        steps = np.full(len(params), 0.1)
        prev_signs = np.zeros(len(params))
        for _ in range(TRAINING_STEPS):
            penalty_grad = (params - flatten(self)) / variances
            grad = flatten(model.gradient(trees, labels, sample_weights)) - penalty_grad
            agreement = np.sign(grad) * prev_signs
            steps = np.minimum(
                steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 1.0
            )
            prev_signs = np.where(agreement < 0, 0, np.sign(grad))
            params = params + steps * prev_signs
            weights, edges = np.split(params, [len(self.weights)])
            model = TreeCrf(weights, edges.reshape(self.edges.shape))
        return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _to_binary_distribution(probabilities: np.ndarray) -> np.ndarray:
    return np.stack([1 - probabilities, probabilities], axis=-1)
