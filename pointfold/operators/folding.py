"""Point folding: pre-aggregation that lets exact k-means run several iterations per data pass.

After the first few iterations, centres move so little that only points near a cluster boundary can
be reassigned. A *fold* therefore retains the points with the smallest margins and aggregates the rest
into per-cluster totals. Its *slack* is the minimum margin of the aggregated points, and its *anchor*
is the model it was built for. While centre drift from the anchor stays within the slack, iterating
over the retained points plus the totals gives exactly the same result as iterating over all points.

Each task writes its totals and slack alongside its retained points, so a partition recomputed after
executor loss is self-consistent even if the retry retains different points.

This module defines the two partition functions; ``passes`` schedules them.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointfold.functions.kernels import Kernel
from pointfold.model import MAX_MODEL_VALUES, Model
from pointfold.operators.blocks import BLOCK_SCHEMA, Block, decode, encode
from pointfold.operators.lloyd import (
    FitState,
    StoppingCriteria,
    cluster_totals,
    zero_totals,
)

# A row holds either a block of retained points or one task's totals and slack. Its group is the fit index.
FOLD_SCHEMA = f"{BLOCK_SCHEMA}, totals binary, slack double"
STEP_SCHEMA = "fit bigint, totals binary"

# Retain a few extra points per block so that a tiny block cannot collapse the slack.
_EXTRA_POINTS, _EXTRA_BYTES = 16, 4096


class Order(NamedTuple):
    """A request to fold ``group`` for ``fit``, retaining a fraction ``share``. Existing totals refer to ``anchor``."""

    fit: FitState
    group: int
    share: float
    anchor: Model


def fold(
    kernel: Kernel, orders: dict[int, Order], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fold one partition of raw blocks or earlier fold output, once per entry in ``orders``."""
    accumulators = defaultdict(list)
    for fit_index, order in orders.items():
        accumulators[order.group].append(_FoldAccumulator(kernel, fit_index, order))

    def iter_retained_blocks() -> Iterator[Block]:
        for batch in batches:
            for group, totals, slack in _read_totals([batch]):
                for acc in accumulators[group]:
                    acc.inherit(totals, slack)
            for block in decode([batch]):
                points = (
                    kernel.load(block.vectors) if accumulators[block.group] else None
                )
                yield from (
                    acc.split(block, points) for acc in accumulators[block.group]
                )

    for row in encode(iter_retained_blocks()):
        yield _with_totals(row, None, None)
    for group_accumulators in accumulators.values():
        yield from (
            acc.to_row() for acc in group_accumulators if acc.totals is not None
        )


def iterate(
    kernel: Kernel,
    stopping: StoppingCriteria,
    fits: dict[int, FitState],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run k-means on complete folds and yield each iteration's totals. The caller must ensure the folds are small."""
    batches_by_fit = defaultdict(list)
    for batch in batches:
        for fit_index in pc.unique(batch["group"]).to_pylist():
            batches_by_fit[fit_index].append(
                batch.filter(pc.equal(batch["group"], fit_index))
            )
    for fit_index, fit_batches in batches_by_fit.items():
        fit = fits[fit_index]
        max_results = max(
            1, MAX_MODEL_VALUES // (len(fits) * zero_totals(fit.model).size)
        )
        for totals in islice(
            _run_iterations(kernel, stopping, fit, fit_batches), max_results
        ):
            yield pa.record_batch({"fit": [fit_index], "totals": [totals.tobytes()]})


def drift_bound(kernel: Kernel, anchor: Model, model: Model) -> float:
    """Return an upper bound on how much any margin shrinks when centres move from ``anchor`` to ``model``."""
    anchor_centres = anchor.centres[np.searchsorted(anchor.ids, model.ids)]
    changed = (anchor_centres != model.centres).any(axis=1)
    shifts = np.fmin(
        kernel.movement(anchor_centres[changed], model.centres[changed]), math.inf
    )
    return float(np.sort(shifts)[-2:].sum())


class _FoldAccumulator:
    """Running totals and slack for one fold request within a task."""

    def __init__(self, kernel: Kernel, fit_index: int, order: Order):
        self.kernel = kernel
        self.index = fit_index
        self.order = order
        self.totals, self.slack = None, math.inf

    def inherit(self, totals: np.ndarray, slack: float) -> None:
        self._add(
            *_carry_forward_totals(
                self.kernel, totals, slack, self.order.anchor, self.order.fit.model
            )
        )

    def split(self, block: Block, points: np.ndarray) -> Block:
        """Aggregate a block's interior points into the totals and return its boundary points."""
        model = self.order.fit.model
        labels, margins = self.kernel.rank(points, model.centres)
        slack = self._slack_for(margins, block.rows.nbytes)
        retained_indices = np.flatnonzero(margins < slack)
        # Exclude retained points from the totals by assigning them to a dummy cluster that is then dropped.
        labels[retained_indices] = model.k
        self._add(
            cluster_totals(self.kernel, points, labels, block.weights, model.k + 1)[
                :-1
            ],
            slack,
        )
        return Block(self.index, block.rows.take(retained_indices))

    def to_row(self) -> pa.RecordBatch:
        empty_block = pa.record_batch(
            {"group": [self.index], "n": [0], "points": pa.nulls(1, pa.binary())}
        )
        return _with_totals(empty_block, self.totals.tobytes(), self.slack)

    def _add(self, totals: np.ndarray, slack: float) -> None:
        self.totals = totals if self.totals is None else self.totals + totals
        self.slack = min(self.slack, slack)

    def _slack_for(self, margins: np.ndarray, block_bytes: int) -> float:
        """Return the margin below which points are retained, or 0 if centres move too fast to benefit."""
        n, fit = len(margins), self.order.fit
        max_retained = int(
            self.order.share * n + min(_EXTRA_POINTS, n * _EXTRA_BYTES / block_bytes)
        )
        if max_retained >= n:
            return math.inf
        slack = float(np.partition(margins, max_retained)[max_retained])
        return (
            slack
            if 2 * slack > drift_bound(self.kernel, fit.labeller, fit.model)
            else 0.0
        )


def _run_iterations(
    kernel: Kernel,
    stopping: StoppingCriteria,
    fit: FitState,
    batches: list[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    _, partial_totals, slacks = zip(*_read_totals(batches), strict=True)
    anchor = fit.model
    folded_totals = sum(partial_totals)
    if retained_batches := [block.rows for block in decode(batches)]:
        boundary_block = Block(0, pa.concat_batches(retained_batches))
        points = kernel.load(boundary_block.vectors)
        weights = boundary_block.weights
    while not stopping.reached(fit):
        totals, slack = _carry_forward_totals(
            kernel, folded_totals, min(slacks), anchor, fit.model
        )
        if slack < 0:
            return
        if retained_batches:
            labels, _ = kernel.rank(points, fit.model.centres)
            totals = totals + cluster_totals(
                kernel, points, labels, weights, fit.model.k
            )
        yield totals
        fit = fit.advance(totals, stopping.tolerance)


def _carry_forward_totals(
    kernel: Kernel, totals: np.ndarray, slack: float, anchor: Model, model: Model
) -> tuple[np.ndarray, float]:
    """Return the ``anchor`` totals for the clusters still in ``model``, and the remaining slack."""
    active_totals = totals.reshape(anchor.k, -1)[np.searchsorted(anchor.ids, model.ids)]
    return active_totals, (
        slack if slack == math.inf else slack - drift_bound(kernel, anchor, model)
    )


def _read_totals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, float]]:
    for batch in batches:
        if "totals" in batch.column_names:
            for row in (
                batch.select(["group", "totals", "slack"]).drop_null().to_pylist()
            ):
                yield row["group"], np.frombuffer(row["totals"]), row["slack"]


def _with_totals(
    row: pa.RecordBatch, totals: bytes | None, slack: float | None
) -> pa.RecordBatch:
    row = row.append_column("totals", pa.array([totals], pa.binary()))
    return row.append_column("slack", pa.array([slack], pa.float64()))
