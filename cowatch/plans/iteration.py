"""Run a fixed number of iterations over a constant-size state DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cowatch.plans.broadcast import join_strategy
from cowatch.plans.workspace import materialize

STEPS_PER_CHECKPOINT = 5


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing periodically to truncate the lineage.

    ``step`` must preserve the keys and columns of its input. The state is therefore measured only
    once and, if small enough, broadcast in every step's join.
    """
    state = materialize(state)
    strategy = join_strategy(state)
    for iteration in range(1, num_iterations + 1):
        state = step(state.hint(strategy))
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == num_iterations:
            state = materialize(state)
    return state
