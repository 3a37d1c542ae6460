"""A single k-means run (Lloyd, 1982), expressed as partial aggregates that can be merged across tasks."""

from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np

from airstrata.functions.metrics import EUCLIDEAN, Metric

# Label points in batches small enough for the intermediate distance terms to fit in the CPU cache.
_TERMS_AT_ONCE = 65_536
_FEWEST_POINTS_AT_ONCE = 256


class Block(NamedTuple):
    """Weighted points, each with a 64-bit hash and a ground-truth class. ``x`` has one row per feature."""

    x: np.ndarray
    weight: np.ndarray
    hash: np.ndarray
    truth: np.ndarray

    @staticmethod
    def unweighted(x: np.ndarray) -> "Block":
        """Create a block with unit weights, position-based hashes and no ground-truth classes."""
        n = x.shape[1]
        return Block(
            x, np.ones(n), np.random.default_rng(0).integers(2**63, size=n), np.zeros(n)
        )


class Tally(NamedTuple):
    """Per-cluster counts and feature sums. Cluster assignments are treated as equal if their fingerprints match."""

    members: np.ndarray
    sums: np.ndarray
    fingerprint: int

    @staticmethod
    def nothing(centers: np.ndarray) -> "Tally":
        """Return an empty tally."""
        return Tally(np.zeros(len(centers)), np.zeros_like(centers), 0)

    def plus(self, other: "Tally") -> "Tally":
        """Return the sum of this tally and ``other``."""
        fingerprint = (self.fingerprint + other.fingerprint) % 2**64
        return Tally(self.members + other.members, self.sums + other.sums, fingerprint)


def nearest_centers(
    x: np.ndarray, centers: np.ndarray, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre, and the distance matrix with one row per centre."""
    distances = np.empty((len(centers), x.shape[1]))
    step = max(_TERMS_AT_ONCE // centers.size, _FEWEST_POINTS_AT_ONCE)
    for start in range(0, x.shape[1], step):
        distances[:, start : start + step] = metric.between(
            x.T[None, start : start + step], centers[:, None]
        )
    return argmin_ignoring_nan(distances), distances


def argmin_ignoring_nan(distances: np.ndarray) -> np.ndarray:
    """Return the row index of each column's first non-NaN minimum, or the row count if the column is all NaN."""
    num_rows = len(distances)
    priority = np.arange(num_rows, 0, -1, dtype=np.min_scalar_type(num_rows))[:, None]
    return num_rows - ((distances == np.fmin.reduce(distances)) * priority).max(
        axis=0
    ).astype(np.int64)


def compute_cluster_totals(
    block: Block, labels: np.ndarray, num_clusters: int
) -> Tally:
    """Sum weights and weighted features by cluster, excluding unassigned points."""
    totals = np.array(
        [
            np.bincount(labels, row, num_clusters + 1)
            for row in (block.weight, *(block.x * block.weight))
        ]
    )
    return Tally(
        totals[0, :num_clusters],
        totals[1:, :num_clusters].T,
        int(labels @ block.hash) % 2**64,
    )


@dataclass(frozen=True)
class UpdateRules:
    """Settings that control how centres are updated.

    Attributes:
        max_updates: the run stops after this many updates even if labels still change.
        moving: the indices of the features to update; defaults to all.
        sequential: update one centre at a time, reassigning points after each.
    """

    max_updates: int = 300
    moving: tuple[int, ...] | None = None
    sequential: bool = False


DEFAULT_UPDATE_RULES = UpdateRules()


@dataclass
class KMeansRun:
    """The mutable state of a k-means run.

    ``history`` holds the initial centres and those after every update, ``turn`` is the index of the next
    centre to update in sequential mode, and ``horizon`` comes from the run's most recent ``Border``.
    """

    centers: np.ndarray
    metric: Metric = EUCLIDEAN
    rules: UpdateRules = DEFAULT_UPDATE_RULES
    history: list = field(default_factory=list)
    turn: int = 0
    fingerprint: int | None = None
    horizon: float = 0.0
    converged: bool = False
    finished: bool = False

    def __post_init__(self) -> None:
        self.centers = np.array(self.centers, dtype=float)

    @property
    def updates(self) -> int:
        """The number of updates whose labels have been checked for convergence."""
        return max(len(self.history) - 1, 0)

    def state(self) -> dict[str, Any]:
        """Return the current state as a JSON-serializable dict for ``restore``."""
        field_names = (
            "history",
            "turn",
            "fingerprint",
            "horizon",
            "converged",
            "finished",
        )
        return {"centers": self.centers.tolist()} | {
            name: getattr(self, name) for name in field_names
        }

    def restore(self, state: dict[str, Any]) -> None:
        """Restore the run from a saved ``state``."""
        vars(self).update(state, centers=np.array(state["centers"]))

    def label(self, block: Block) -> Tally:
        """Assign a block's points to the current centres and return the cluster totals."""
        return compute_cluster_totals(
            block,
            nearest_centers(block.x, self.centers, self.metric)[0],
            len(self.centers),
        )

    def advance(self, totals: Tally) -> None:
        """Finish the run or update its centres, given the totals of all points under the current centres."""
        if self.turn == 0:
            self.converged, self.fingerprint = (
                totals.fingerprint == self.fingerprint,
                totals.fingerprint,
            )
            self._record_centers()
            self.finished = self.converged or self.updates >= self.rules.max_updates
            if self.finished:
                return
        update_mask = totals.members > 0
        if self.rules.sequential:
            update_mask &= np.arange(len(update_mask)) == self.turn
        updated = np.divide(
            totals.sums,
            totals.members[:, None],
            out=self.centers.copy(),
            where=update_mask[:, None],
        )
        if self.rules.moving is not None:
            updated = np.where(
                [i in self.rules.moving for i in range(updated.shape[1])],
                updated,
                self.centers,
            )
        self.centers = updated
        self.turn = (self.turn + 1) % len(self.centers) if self.rules.sequential else 0

    def _record_centers(self) -> None:
        centers = self.centers.tolist()
        period = self.history[::-1].index(centers) + 1 if centers in self.history else 0
        self.history.append(centers)
        if period and not self.converged:
            # Cycle detected: copy the remaining full cycles into the history instead of recomputing them.
            self.history += self.history[-period:] * (
                (self.rules.max_updates - self.updates) // period
            )

    def finish_on(self, block: Block) -> None:
        """Run to completion on a single block containing all points."""
        while not self.finished:
            self.advance(self.label(block))
