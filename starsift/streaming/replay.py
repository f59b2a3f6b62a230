"""Replay historical data through a streaming job for backfills and test runs."""

from collections.abc import Callable, Sequence
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

REPLAY_BATCHES = 3

ReplayStep = Callable[[], None]


def build_replay_steps(
    history: DataFrame,
    order_col: str,
    write_batch: Callable[[DataFrame], None],
    n_batches: int = REPLAY_BATCHES,
) -> list[ReplayStep]:
    """Return steps that write the full history, in order, in batches of roughly equal size."""
    quantiles = [i / n_batches for i in range(n_batches)]
    bounds = history.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
    above_bounds = [
        lit(True),
        *(col(order_col) > bound for bound in bounds[1:]),
        lit(False),
    ]
    batches = (
        history.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    )
    return [lambda batch=batch: write_batch(batch) for batch in batches]


def replay(
    start_query: Callable[[], StreamingQuery], *sources: Sequence[ReplayStep]
) -> None:
    """Write one batch per source, resume the job until it has caught up, and repeat.

    The job never reads a partially written batch, so rows arrive in order on any file system.
    """
    for steps in zip_longest(*sources):
        for step in filter(None, steps):
            step()
        start_query().awaitTermination()
