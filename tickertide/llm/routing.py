"""Learned space partitions for nearest-neighbour search (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small
classifier is then trained to predict, from a vector alone, which partitions contain its neighbours.
"""

from dataclasses import dataclass

import numpy as np

_DEGREE = 15
_SMOOTHING_STEPS = 40
_REFINING_STEPS = 30
# Maximum relative deviation from the mean partition size during refinement.
_IMBALANCE = 0.1
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_ROWS = 512


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that maps normalised vectors to partitions."""

    weights: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> "Router":
        """Learn ``2 ** levels`` partitions from distinct, non-zero vectors. Deterministic for a given sample."""
        rng = np.random.default_rng(0)
        graph = build_knn_graph((sample / np.abs(sample).max()).astype(np.float32))
        labels = balanced_partition(graph, levels, rng)
        soft_labels = np.zeros((len(sample), 2**levels), np.float32)
        np.add.at(
            soft_labels,
            (np.arange(len(sample))[:, None], labels[graph]),
            1 / graph.shape[1],
        )
        return cls(_train(_normalise_vectors(sample), soft_labels, rng))

    @property
    def parts(self) -> int:
        return len(self.weights[-1])

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(
            -_forward(self.weights, _normalise_vectors(vectors))[1],
            axis=1,
            kind="stable",
        )


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each vector's nearest neighbours by inner product, including itself."""
    num_neighbours = min(_DEGREE + 1, len(vectors))
    blocks = []
    for start in range(0, len(vectors), _BATCH_ROWS):
        products = vectors[start : start + _BATCH_ROWS] @ vectors.T
        np.fill_diagonal(products[:, start:], np.inf)
        blocks.append(
            np.argpartition(products, -num_neighbours, axis=1)[
                :, -num_neighbours:
            ].copy()
        )
    return np.concatenate(blocks)


def balanced_partition(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions using ``levels`` rounds of spectral bisection, then balanced refinement."""
    num_nodes = len(graph)
    edge_starts = np.repeat(np.arange(num_nodes), graph.shape[1])
    src = np.append(edge_starts, graph.ravel())
    dst = np.append(graph.ravel(), edge_starts)
    labels = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        is_internal = labels[src] == labels[dst]
        labels = 2 * labels + _bisect(labels, src[is_internal], dst[is_internal], rng)

    num_parts = 2**levels
    min_size = (1 - _IMBALANCE) * num_nodes / num_parts
    max_size = (1 + _IMBALANCE) * num_nodes / num_parts
    sizes = np.bincount(labels, minlength=num_parts).tolist()
    for _ in range(_REFINING_STEPS):
        votes = np.bincount(
            src * num_parts + labels[dst], minlength=num_nodes * num_parts
        ).reshape(num_nodes, num_parts)
        best_labels = votes.argmax(axis=1)
        # Move only a random subset of nodes per step, or two neighbours would swap partitions indefinitely.
        gains = (votes.max(axis=1) - votes[np.arange(num_nodes), labels]) * (
            rng.random(num_nodes) < 0.5
        )
        for node in np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains)
        ].tolist():
            old, new = labels[node], best_labels[node]
            if sizes[old] - 1 >= min_size and sizes[new] + 1 <= max_size:
                sizes[old], sizes[new], labels[node] = (
                    sizes[old] - 1,
                    sizes[new] + 1,
                    new,
                )
    return labels


def _bisect(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of the upper half of each partition, ranking nodes by random values smoothed along the edges."""
    sizes = np.bincount(labels)
    degrees = np.bincount(src)
    values = rng.standard_normal(len(labels))
    for _ in range(_SMOOTHING_STEPS):
        values = np.bincount(src, values[dst]) / degrees
        values -= np.bincount(labels, values)[labels] / sizes[labels]
    ranks = (
        np.argsort(np.lexsort((values, labels))) - (np.cumsum(sizes) - sizes)[labels]
    )
    return 2 * ranks >= sizes[labels]


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to a root mean square of 1."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled**2).mean(axis=1, keepdims=True))).astype(
        np.float32
    )


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _train(
    inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Minimise the cross-entropy by gradient descent with momentum."""

    def init_layer(fan_in: int, units: int) -> tuple[np.ndarray, np.ndarray]:
        return rng.standard_normal((fan_in, units), np.float32) / (
            2 * fan_in**0.5
        ), np.zeros(units, np.float32)

    weights = init_layer(inputs.shape[1], _HIDDEN_UNITS) + init_layer(
        _HIDDEN_UNITS, targets.shape[1]
    )
    velocities = [np.zeros_like(weight) for weight in weights]
    for step in range(_TRAINING_STEPS):
        rows = rng.integers(len(inputs), size=_BATCH_ROWS)
        hidden, logits = _forward(weights, inputs[rows])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[rows]
        ) / _BATCH_ROWS
        hidden_error = error @ weights[2].T * (hidden > 0)
        gradients = (
            inputs[rows].T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(axis=0),
        )
        for weight, velocity, gradient in zip(weights, velocities, gradients):
            velocity *= 0.9
            velocity += gradient + 1e-3 * weight
            weight -= 0.5 * (1 - step / _TRAINING_STEPS) * velocity
    return weights
