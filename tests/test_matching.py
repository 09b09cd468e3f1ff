"""Test matching against a brute-force reference, however a learner's history is sliced."""

import random

import pytest
from pyspark.sql import functions as F

from armlog.plans.kinds import RowKind
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import Matching, match_assignments, match_contexts
from armlog.plans.stretches import SLICE_PARTITION_KEYS
from armlog.reports.contexts import contexts_at_assignment
from armlog.reports.rewards import assignment_first_reward, one_to_one_reward_matching
from armlog.statements import get_reference_sql
from tests.support import plain
from tests.support.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_sorted_rows,
    run_sql,
)
from tests.support.messy import VARIABLES, generate_messy_tables
from tests.support.sessions import run_concurrently, create_session
from tests.support.tables import LogRow, at, write_source


def generate_single_learner_log(
    reward_weight: float, n_timestamps: int
) -> list[LogRow]:
    """Generate one learner's log with the given reward weight and ids uncorrelated with time."""
    rng = random.Random(n_timestamps)
    rows = []
    for row_id in rng.sample(range(10_000), 600):
        (variable_id,) = rng.choices(
            [1, 3, 2, 4, 9], [reward_weight, 0.5, 0.3, 0.05, 0.01]
        )
        ref_id = 1 if variable_id in (1, 3) else None
        rows.append(
            LogRow(
                row_id,
                variable_id,
                1,
                1,
                ref_id,
                ref_id,
                1,
                "A",
                at(rng.randrange(n_timestamps)),
            )
        )
    return rows


def pad_with_assignments(rows: list[LogRow]) -> list[LogRow]:
    """Add long runs of assignment-only rows before and after the time range of ``rows``."""
    hours = [*range(-200, 0), *range(1_000, 1_200)]
    return rows + [
        LogRow(20_000 + hour, 3, 1, 1, 1, 1, None, "A", at(hour)) for hour in hours
    ]


LOGS = {
    "messy": generate_messy_tables(seed=1)["value_log"],
    "rare rewards": generate_single_learner_log(0.01, 300),
    "frequent rewards": generate_single_learner_log(0.5, 300),
    "crowded instants": generate_single_learner_log(0.2, 4),
    "no rewards": generate_single_learner_log(0, 50),
    "bare ends": pad_with_assignments(generate_single_learner_log(0.1, 100)),
}
# (log name, maxGroupRows): learners with more rows than this limit are sliced.
CASES = [
    ("messy", 10_000),
    ("messy", 60),
    ("rare rewards", 24),
    ("rare rewards", 240),
    ("frequent rewards", 240),
    ("no rewards", 240),
    ("crowded instants", 60),
    ("bare ends", 120),
]


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return {
        name: write_source(
            tmp_path_factory.mktemp("log"), value_log=log, variables=VARIABLES
        )
        for name, log in LOGS.items()
    }


@pytest.fixture(scope="module")
def matched(spark, sources):
    def run_matching(case):
        log = ExperimentLog.read(
            create_session(spark, maxGroupRows=case[1]), sources[case[0]]
        )
        matches_df = match_contexts(log, "value_id")
        return to_sorted_rows(
            matches_df, "assignment_id", "reward_value_id", "credited", "contexts"
        )

    return run_concurrently(run_matching, CASES)


@pytest.fixture(scope="module")
def paired(spark, sources):
    def run_one_to_one_matching(case):
        session = create_session(spark, maxGroupRows=case[1])
        pairs_df = one_to_one_reward_matching(session, sources[case[0]])
        return to_sorted_rows(pairs_df, "assignment_id", "reward_value_id")

    return run_concurrently(run_one_to_one_matching, CASES[::2])


def brute_force_matches(log_name, match_fn):
    return [
        row
        for history in plain.iter_histories(LOGS[log_name], VARIABLES)
        for row in match_fn(history)
    ]


@pytest.mark.parametrize("case", CASES, ids=str)
def test_reward_attribution_and_contexts_match_brute_force(matched, case):
    assert_rows_equal(
        matched[case].result(), brute_force_matches(case[0], plain.matches)
    )


@pytest.mark.parametrize("case", CASES[::2], ids=str)
def test_one_to_one_pairs_match_brute_force(paired, case):
    assert_rows_equal(
        paired[case].result(), brute_force_matches(case[0], plain.one_to_one)
    )


@pytest.mark.parametrize("job", [assignment_first_reward, contexts_at_assignment])
def test_assignment_only_slices_get_matches_from_other_slices(
    slicing_spark, sources, job
):
    source = sources["bare ends"]
    assert_results_equal(
        job(slicing_spark, source), run_sql(source, get_reference_sql(job))
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("frequent rewards", 1), ("rare rewards", 3)]
)
def test_slicing_at_rewards_needs_no_extra_scan(spark, sources, capsys, name, scans):
    log = ExperimentLog.read(create_session(spark, maxGroupRows=100), sources[name])
    match_assignments(log).explain()
    assert capsys.readouterr().out.count("FileScan") == scans


def test_skewed_learner_is_sliced_despite_tied_timestamps(spark, sources):
    log = ExperimentLog.read(
        create_session(spark, maxGroupRows=100), sources["crowded instants"]
    )
    slice_sizes_df = (
        Matching.of(log, RowKind.REWARD, RowKind.CONTEXT)
        .rows.groupBy(*SLICE_PARTITION_KEYS)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 25


def test_full_match_uses_one_shuffle_and_predicate_pushdown(spark, sources, capsys):
    log = ExperimentLog.read(spark, sources["messy"])
    match_contexts(log, "variable_id", "value").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning") == 1
    assert "In(variable_id" in plan
