"""NumPy routines for nearest neighbour search: k-d tree partitioning and per-cell search."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from rallyhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class CellTree:
    """A k-d tree along the principal axes. Node `n` has children `2n` and `2n + 1`."""

    depth: int
    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "CellTree":
        """Fit `depth` levels, splitting each node at the median of its highest-variance axis."""
        centred = sample - sample.mean(axis=0)
        rotation = np.linalg.eigh(centred.T @ centred).eigenvectors
        axes = np.zeros(2**depth, dtype=int)
        thresholds = np.zeros(2**depth)
        highs = np.full((2 ** (depth + 1), sample.shape[1]), np.inf)
        lows, subsets = -highs, {1: sample @ rotation}
        for node in range(1, 2**depth):
            subset = subsets.pop(node)
            children = [2 * node, 2 * node + 1]
            axis = axes[node] = subset.var(axis=0).argmax()
            threshold = thresholds[node] = np.median(subset[:, axis])
            subsets.update(
                zip(children, np.array_split(subset[subset[:, axis].argsort()], 2))
            )
            lows[children], highs[children] = lows[node], highs[node]
            highs[children[0], axis] = lows[children[1], axis] = threshold
        return cls(depth, rotation, axes, thresholds, lows, highs)

    def home_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each vector."""
        rotated = vectors @ self.rotation
        nodes = np.ones(len(vectors), dtype=int)
        for _ in range(self.depth):
            is_right = (
                rotated[np.arange(len(nodes)), self.axes[nodes]] > self.cuts[nodes]
            )
            nodes = 2 * nodes + is_right
        return nodes

    def cells_within(self, vectors: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """For each vector, return the cells whose distance to it is below its search radius."""
        rotated = vectors @ self.rotation
        indices = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=int)
        for _ in range(self.depth):
            indices = indices.repeat(2)
            nodes = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()
            closest = rotated[indices].clip(self.lows[nodes], self.highs[nodes])
            in_radius = (
                np.linalg.norm(rotated[indices] - closest, axis=1) < radii[indices]
            )
            indices = indices[in_radius]
            nodes = nodes[in_radius]
        return np.split(nodes, indices.searchsorted(np.arange(1, len(vectors))))


def search_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's `k` nearest candidates, excluding itself. Both need `id` and `vector`."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("id")
    targets = np.stack(candidates["vector"])
    target_ids = pd.Index(candidates["id"])
    squared_norms = (targets**2).sum(axis=1)
    top_k = min(k, len(candidates))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.iloc[start : start + _QUERY_BATCH_SIZE]
        vectors = np.stack(batch["vector"])
        self_indices = target_ids.get_indexer(batch["id"])
        distance_scores = squared_norms - 2 * vectors @ targets.T
        distance_scores[self_indices >= 0, self_indices[self_indices >= 0]] = np.inf
        top_indices = distance_scores.argpartition(top_k - 1, axis=1)[:, :top_k]
        pairs = {
            "id": batch["id"].to_numpy().repeat(top_k),
            "neighbour": target_ids[top_indices.ravel()],
            "distance": np.linalg.norm(
                vectors[:, None] - targets[top_indices], axis=2
            ).ravel(),
        }
        results.append(pd.DataFrame(pairs))
    nearest = pd.concat(results)
    return nearest[nearest["id"] != nearest["neighbour"]]
