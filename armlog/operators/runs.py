"""Collapse consecutive timeline rows into runs (gaps and islands)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from armlog.functions.values import is_true
from armlog.operators.folds import nearest, total
from armlog.operators.timeline import Timeline


def collapse_runs(
    timeline: Timeline, state: Column, continues_run: Column
) -> DataFrame:
    """Return the first row of each run.

    ``state`` must be non-null for every row. A row extends the current run if ``continues_run``
    is true; that condition can read the previous row's state from the ``previous`` column. Adds
    ``run_length``, ``last_state`` (from the run's last row) and ``next_state`` (from the next
    run's first row, or null if there is none).
    """
    is_run_start = col("_starts")
    row_index = col("_position")
    current_state = col("_state")
    flagged = (
        timeline.with_columns(_state=state)
        .earlier(previous=nearest(current_state), _position=total(lit(1)))
        .next_row(_followed=lit(True))
        .with_columns(
            _starts=~is_true(continues_run), _position=coalesce(row_index, lit(0))
        )
    )

    def build_run_end(
        end_index: Column, last_state: Column, next_state: Column
    ) -> Column:
        return struct(
            end_index.alias("end"), last_state.alias("last"), next_state.alias("next")
        )

    # A run ends just before the next run starts, or at the group's last row if it is the final run.
    end_before_row = build_run_end(row_index, col("previous"), current_state)
    end_after_row = build_run_end(row_index + 1, current_state, lit(None))
    boundaries = flagged.where(is_run_start | col("_followed").isNull())
    runs = boundaries.next_row(
        _end=when(is_run_start, end_before_row).otherwise(end_after_row)
    ).where(is_run_start)
    run_end = coalesce("_end", end_after_row)
    return runs.rows.select(
        *timeline.rows.columns,
        (run_end["end"] - row_index).alias("run_length"),
        run_end["last"].alias("last_state"),
        run_end["next"].alias("next_state"),
    )
