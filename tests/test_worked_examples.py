"""Check job output against hand-computed results, using logs that hit boundary conditions."""

from datetime import date, datetime, timedelta
from math import nan, sqrt

import pytest

from armlog.cli import all_jobs
from armlog.sources.schemas import DATASET_SCHEMA
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.messy import DATASET_FILES
from tests.support.sessions import run_concurrently
from tests.support.tables import LogRow, at, files_to_rows, enumerate_rows, write_source

ANSWER, SCORE, VERSION, BRANCH, DRAW, OTHER_SCORE = range(1, 7)
VARIABLE_NAMES = [
    "answer",
    "score",
    "version",
    "UR_or_TSCONTEXTUAL",
    "coef_draw",
    "Score",
]
LOOKUP_TABLES = {
    "variables": enumerate_rows(VARIABLE_NAMES),
    "experiments": enumerate_rows(["main", "main"]),
    "policies": enumerate_rows(["uniform_random", "adaptive", "uniform_random"]),
    "experiment_list": enumerate_rows(["main", "Main"]),
}
SECOND = 1 / 3_600
MICROSECOND = SECOND / 10**6
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FREEZE_HOUR = (datetime(2024, 5, 1) - at(0)) / timedelta(hours=1)


def assigned(row_id, learner_id, hours, arm="A", policy=2, experiment=1):
    version = {"A": 1, "B": 2}.get(arm, 3)
    return LogRow(
        row_id, VERSION, learner_id, experiment, version, policy, None, arm, at(hours)
    )


def answered(row_id, learner_id, hours, value=1.0, version=1, variable=ANSWER):
    return LogRow(row_id, variable, learner_id, 1, version, 2, value, None, at(hours))


def measured(row_id, learner_id, hours, value=None, text=None, variable=SCORE):
    return LogRow(row_id, variable, learner_id, 1, None, None, value, text, at(hours))


def log(*rows, value_log=()):
    return {"value_log": (*value_log, *rows)}


TRIAL_LOG = log(
    *(measured(10, 1, 0, 1.0), assigned(11, 1, 1, "A", policy=1), answered(12, 1, 2)),
    # A second context value shares the assignment's timestamp; reward latency is exactly one day.
    *(measured(20, 2, 0, 2.0), assigned(21, 2, 1, "A", policy=3)),
    *(measured(22, 2, 1, 4.0), answered(23, 2, 25, 0.0)),
    # Reward latency is exactly one minute.
    *(
        measured(30, 3, 0, 3.0),
        assigned(31, 3, 1, "B"),
        answered(32, 3, 61 / 60, version=2),
    ),
    # Assignments to two arms match the same reward, which has the first arm's version ID.
    *(measured(40, 4, 0, 50.0, "Init Context"), assigned(41, 4, 1, "A")),
    *(assigned(42, 4, 3, "B"), answered(43, 4, 4)),
    # Additional rewards fall exactly on the one-week boundary and one microsecond after it.
    *(
        assigned(51, 5, 2, "B"),
        measured(52, 5, 3, 6.0),
        answered(53, 5, 5, 0.25, version=2),
    ),
    *(answered(54, 5, 170, 0.75), answered(55, 5, 170 + MICROSECOND, 9.0)),
    *(
        assigned(61, 6, 24, None, policy=None),
        answered(71, 7, 1),
        answered(72, None, 1),
    ),
)
TWO_DAY_LOG = log(
    *(
        assigned(1, 1, 0, "A"),
        assigned(2, 2, 0, "B"),
        assigned(3, 3, 24 - MICROSECOND, "B"),
    ),
    *(assigned(4, 4, 24, "A"), answered(5, 1, 24, 1.0), answered(6, 4, 30, 0.0)),
)
SINGLE_LEARNER_LOG = log(
    *(
        measured(1, 1, 0, 1.0, "Init Context"),
        measured(2, 1, 1, 1.0),
        assigned(3, 1, 2),
    ),
    *(
        answered(4, 1, 3),
        measured(5, 1, 3, 1.0),
        measured(6, 1, 4, 7.0),
        measured(7, 1, 4),
    ),
    *(assigned(9, 1, 5), assigned(8, 1, 6), answered(10, 1, 7), assigned(11, 1, 7)),
)
TWO_OUTCOME_LOG = log(
    *(assigned(1, 1, 0), assigned(2, 1, 1), answered(3, 1, 1, variable=DRAW)),
    *(answered(5, 1, 2), answered(4, 1, 2), answered(6, 2, 2, variable=DRAW)),
)
# One context value precedes the last assignment's reward; the other shares the reward's timestamp.
LATE_CONTEXT_LOG = log(
    *(assigned(1, 1, 0), measured(2, 1, 1), measured(3, 1, 2, variable=OTHER_SCORE)),
    *(answered(4, 1, 2), answered(5, 1, 3)),
)

# Maps each job name to (input tables, columns to compare, expected rows).
CASES = {
    "arm_reward_rollup": (
        TRIAL_LOG,
        "level policy_id arm n_assignments response_rate mean_reward sd_reward",
        [
            ("arm", 1, "A", 1, 1.0, 1.0, None),
            ("arm", 2, "A", 1, 0.0, None, None),
            ("arm", 2, "B", 3, 1.0, 0.75, sqrt(0.1875)),
            ("arm", 3, "A", 1, 1.0, 0.0, None),
            ("arm", None, None, 1, 0.0, None, None),
            ("policy", 1, None, 1, 1.0, 1.0, None),
            ("policy", 2, None, 4, 0.75, 0.75, sqrt(0.1875)),
            ("policy", 3, None, 1, 1.0, 0.0, None),
            ("policy", None, None, 1, 0.0, None, None),
            ("experiment", None, None, 7, 5 / 7, 0.65, sqrt(0.2375)),
        ],
    ),
    "arm_pair_contrasts": (
        TRIAL_LOG,
        "arm_a arm_b n_a n_b difference std_error t",
        [("A", "B", 2, 3, -0.25, sqrt(0.5 / 2 + 0.1875 / 3), -0.25 / sqrt(0.3125))],
    ),
    "policy_lift_over_uniform": (
        TRIAL_LOG,
        "week policy n mean_reward n_uniform mean_uniform lift",
        [(MONDAY, "adaptive", 3, 0.75, 2, 0.5, 0.25)],
    ),
    "weighted_arm_values": (
        TWO_DAY_LOG,
        "arm n plain_mean weighted_mean effective_n",
        [("A", 2, 0.5, 3 / (3 + 1), (3 + 1) ** 2 / (9 + 1))],
    ),
    "reward_by_context_level": (
        TRIAL_LOG,
        "level arm n mean_reward",
        [
            *(("low", "A", 1, 1.0), ("low", "B", 1, 1.0), ("unknown", "B", 1, 1.0)),
            *(("high", "A", 1, 0.0), ("high", "B", 1, 0.25)),
        ],
    ),
    "sampler_branch_rewards": (
        log(
            *(measured(1, 1, 0, text="UR", variable=BRANCH), assigned(2, 1, SECOND)),
            *(
                measured(3, 2, 0, text="UR", variable=BRANCH),
                assigned(4, 2, SECOND + MICROSECOND),
            ),
            *(assigned(5, 3, 0), measured(6, 3, 0, text="UR", variable=BRANCH)),
            *(measured(7, 3, 0, text="TS", variable=BRANCH), answered(8, 3, 1, 0.5)),
        ),
        "branch n_assignments n_rewards mean_reward",
        [("UR", 1, 0, None), ("TS", 1, 1, 0.5)],
    ),
    "daily_arm_allocation": (
        TWO_DAY_LOG,
        "day arm n share cumulative_n cumulative_share",
        [
            *((MONDAY, "A", 1, 1 / 3, 1, 1 / 3), (MONDAY, "B", 2, 2 / 3, 2, 2 / 3)),
            *((TUESDAY, "A", 1, 1.0, 2, 0.5), (TUESDAY, "B", 0, 0.0, 2, 0.5)),
        ],
    ),
    "uniform_allocation_check": (
        TRIAL_LOG,
        "n n_arms chi_square min_share max_share",
        [(2, 3, 4.0, 0.0, 1.0)],
    ),
    "arm_switch_matrix": (
        log(
            assigned(1, 1, 0),
            assigned(2, 1, 0),
            assigned(3, 1, 1),
            assigned(4, 1, 4, "B"),
        ),
        "from_arm to_arm n_steps n_learners share mean_gap_hrs",
        [("A", "A", 2, 1, 2 / 3, 0.5), ("A", "B", 1, 1, 1 / 3, 3.0)],
    ),
    "arm_evidence_at_assignment": (
        log(
            assigned(1, 1, 0),
            answered(2, 1, 1, 0.5),
            assigned(3, 2, 1),
            assigned(4, None, 2),
        ),
        "assignment_id n_prior prior_mean",
        [(1, 0, None), (3, 0, None), (4, 1, 0.5)],
    ),
    "coef_draw_trajectory": (
        log(
            *(
                measured(i, 1, i, None, text, DRAW)
                for i, text in enumerate(["[1 -2]", "[0,0 3]", "[5"])
            )
        ),
        "position n mean sd share_positive",
        [
            (1, 2, 0.5, sqrt(0.5), 0.5),
            (2, 2, -1.0, sqrt(2), 0.0),
            (3, 1, 3.0, None, 1.0),
        ],
    ),
    "context_coverage_report": (
        TRIAL_LOG,
        "n_assignments n_found n_imputed n_null mean_age_hrs max_age_hrs",
        [(7, 6, 2, 0, (2 + 24 + 61 / 60 + 4 + 4 + 2) / 6, 24.0)],
    ),
    "context_leakage_audit": (
        TRIAL_LOG,
        "n_found n_after n_new n_changed",
        [(6, 2, 1, 1)],
    ),
    "context_value_profile": (
        TRIAL_LOG,
        "n_rows n_imputed n_measured mean sd min max q25 median q75",
        [(6, 1, 5, 3.2, sqrt(3.7), 1.0, 6.0, 2.0, 3.0, 4.0)],
    ),
    "context_balance_by_arm": (
        TRIAL_LOG,
        "arm n mean other_mean std_difference",
        [
            ("A", 3, 53 / 3, 53 / 2, -53 / 6 / sqrt(691.7)),
            ("B", 2, 53 / 2, 53 / 3, 53 / 6 / sqrt(691.7)),
        ],
    ),
    "experiment_overview": (
        TRIAL_LOG,
        "listed n_rows n_assignments n_learners n_arms n_policies first_time last_time",
        [(True, 22, 7, 6, 2, 3, at(1), at(24)), (False, 0, 0, 0, 0, 0, None, None)],
    ),
    "experiment_learner_overlap": (
        log(
            *(assigned(1, 1, 0), assigned(2, 1, 5), assigned(3, 1, 5, experiment=2)),
            *(
                assigned(4, 2, 0),
                assigned(5, 2, MICROSECOND, experiment=2),
                assigned(6, 3, 0),
            ),
        ),
        "experiment_a experiment_b n_shared n_concurrent jaccard",
        [(1, 2, 2, 1, 2 / 3)],
    ),
    "reward_latency": (
        TRIAL_LOG,
        "assignment_id diff_hrs",
        [(11, 1.0), (21, 24.0), (31, 1 / 60), (42, 1.0), (51, 3.0)],
    ),
    "reward_latency_summary": (
        TWO_DAY_LOG,
        "n max_diff_hrs mean_diff_hrs q25_diff_hrs q75_diff_hrs",
        [(2, 24.0, 15.0, 10.5, 19.5)],
    ),
    "reward_latency_histogram": (
        TRIAL_LOG,
        "policy_id from_seconds n cumulative_share",
        [
            (1, 3_600, 1, 1.0),
            (2, 60, 1, 1 / 3),
            (2, 3_600, 2, 1.0),
            (3, 86_400, 1, 1.0),
        ],
    ),
    "time_to_reward_survival": (
        TRIAL_LOG,
        "hour n_at_risk n_rewarded survival",
        [(1, 7, 3, 4 / 7), (3, 4, 2, 2 / 7), (24, 2, 1, 1 / 7)],
    ),
    "discover_reward_variables": (
        TWO_OUTCOME_LOG,
        "experiment experiment_id reward_variable_id n_rows reward_name",
        [
            ("main", 1, ANSWER, 2, "answer"),
            ("Main", None, None, 0, "dummy reward name"),
        ],
    ),
    "reward_variable_candidates": (
        TWO_OUTCOME_LOG,
        "name n_rows n_learners share rank reserved",
        [("answer", 2, 1, 0.5, 1, False), ("coef_draw", 2, 2, 0.5, 2, True)],
    ),
    "assignment_all_outcomes": (
        TWO_OUTCOME_LOG,
        "assignment_id variable_id outcome_value_id credited",
        [(1, ANSWER, 4, False), (2, ANSWER, 4, True), (1, DRAW, 3, True)],
    ),
    "label_value_log_rows": (
        log(
            *(
                assigned(1, 1, 0),
                answered(2, 1, 0),
                measured(3, 1, 0, None, "Init Context", 99),
            ),
            *(
                measured(4, 1, 0, None, "Init Context", DRAW),
                answered(5, 1, 0, variable=SCORE),
            ),
        ),
        "id variable kind imputed",
        [
            *((1, "version", "assignment", False), (2, "answer", "reward", False)),
            *((3, None, "context", True), (4, "coef_draw", "reserved", False)),
            (5, "score", "other", False),
        ],
    ),
    "arm_assignments": (
        TWO_DAY_LOG,
        "assignment_id arm",
        [(1, "A"), (2, "B"), (3, "B"), (4, "A")],
    ),
    "reward_values": (TWO_OUTCOME_LOG, "id", [(4,), (5,)]),
    "context_values": (LATE_CONTEXT_LOG, "id name", [(2, "score"), (3, "Score")]),
    "collapse_repeated_posts": (
        log(
            *(
                measured(1, 1, 0),
                measured(2, 1, 5 * SECOND),
                measured(3, 1, 10 * SECOND),
            ),
            *(measured(4, 1, 15 * SECOND + MICROSECOND), measured(5, 1, 0, text="")),
            *(measured(6, None, 0), measured(7, None, 0)),
        ),
        "id n_posts",
        [(1, 3), (4, 1), (5, 1), (6, 1), (7, 1)],
    ),
    "late_row_report": (
        log(
            *(
                measured(i, 1, 30 - delay)
                for i, delay in enumerate([0, 0, 1, 1 + MICROSECOND, 24, 25])
            )
        ),
        "n_rows n_late n_over_hour n_over_day max_late_hrs",
        [(6, 4, 3, 1, 25.0)],
    ),
    "catalog_name_clashes": (
        TRIAL_LOG,
        "catalog id n_log_rows found_by_name",
        [
            *(("variables", SCORE, 6, True), ("variables", OTHER_SCORE, 0, True)),
            *(("experiments", 1, 22, True), ("experiments", 2, 0, False)),
            *(("policies", 1, 1, True), ("policies", 3, 1, False)),
        ],
    ),
    "value_log_integrity_audit": (
        log(
            assigned(1, None, 0, "", policy=9),
            assigned(2, 1, 0, " ", None),
            LogRow(3, 99),
        ),
        "known n_no_learner n_no_time n_unknown_variable n_unknown_policy n_half_tagged n_no_arm",
        [(True, 1, 0, 0, 1, 1, 1), (False, 1, 1, 1, 0, 0, 0)],
    ),
    "tied_match_report": (
        log(
            *(
                assigned(1, 1, 1),
                assigned(2, 1, 1),
                answered(3, 1, 2),
                answered(4, 1, 2, None),
            ),
            *(measured(5, 1, 0, 0.0), measured(6, 1, 0, -0.0), assigned(7, None, 1)),
            *(assigned(8, 2, 1), answered(9, 2, 2, nan), answered(10, 2, 2, nan)),
            *(measured(11, 2, 1, 1.0), measured(12, 2, 1, nan)),
        ),
        "n_assignments n_reward_tied n_context_tied n_tied",
        [(4, 2, 1, 3)],
    ),
    "learner_level_dataset": (
        TRIAL_LOG,
        "assignment_id n_assignments switched baseline n_rewards mean_reward",
        [
            (11, 1, False, ((SCORE, 1.0, False),), 1, 1.0),
            (21, 1, False, ((SCORE, 2.0, False),), 1, 0.0),
            (31, 1, False, ((SCORE, 3.0, False),), 1, 1.0),
            (41, 2, True, ((SCORE, 50.0, True),), 1, 1.0),
            (51, 1, False, (), 3, 10 / 3),
            (61, 1, False, (), 0, None),
        ],
    ),
    "assignment_first_reward": (
        SINGLE_LEARNER_LOG,
        "assignment_id reward_value_id cutoff",
        [(3, 4, at(3)), (8, 10, at(7)), (9, 10, at(7)), (11, None, at(7))],
    ),
    "reward_last_wins": (
        SINGLE_LEARNER_LOG,
        "assignment_id reward_value_id reward",
        [(3, 4, 1.0), (8, 10, None), (9, 10, 1.0), (11, None, None)],
    ),
    "match_candidate_counts": (
        SINGLE_LEARNER_LOG,
        "assignment_id n_later_rewards",
        [(3, 2), (8, 1), (9, 1), (11, 0)],
    ),
    "previous_cutoff": (
        SINGLE_LEARNER_LOG,
        "assignment_id previous_cutoff",
        [(3, None), (8, at(3)), (9, at(3)), (11, at(3))],
    ),
    "contexts_since_previous_cutoff": (
        SINGLE_LEARNER_LOG,
        "assignment_id n_fresh context_value_id",
        [(3, 2, 2), (8, 2, 7), (9, 2, 7), (11, 2, 7)],
    ),
    "context_history_before_assignment": (
        SINGLE_LEARNER_LOG,
        "assignment_id n_values mean_value max_value first_time",
        [
            (3, 1, 1.0, 1.0, at(1)),
            *((row_id, 3, 3.0, 7.0, at(1)) for row_id in (8, 9, 11)),
        ],
    ),
    "context_validity_intervals": (
        SINGLE_LEARNER_LOG,
        "first_value_id value imputed valid_to n_rows",
        [
            (1, 1.0, True, at(1), 1),
            (2, 1.0, False, at(4), 2),
            (7, None, False, None, 1),
        ],
    ),
    "contexts_at_assignment": (
        TRIAL_LOG,
        "assignment_id context_value_id",
        [(11, 10), (21, 20), (31, 30), (41, 40), (42, 40)],
    ),
    "dataset_frozen_at_date": (
        log(
            *(
                assigned(1, 1, 0),
                answered(2, 1, FREEZE_HOUR - MICROSECOND),
                assigned(3, 2, 0),
            ),
            *(answered(4, 2, FREEZE_HOUR), assigned(5, 3, FREEZE_HOUR)),
        ),
        "assignment_id reward_value_id credited revised",
        [(1, 2, True, False), (3, None, False, True)],
    ),
    "reward_credit_ledger": (
        log(
            answered(12, 1, 2),
            answered(13, 1, 4),
            answered(14, None, 4),
            **SINGLE_LEARNER_LOG,
        ),
        "reward_value_id n_assignments credited_assignment_id latest_assignment_id status",
        [
            *(
                (4, 1, 3, 3, "credited"),
                (10, 2, 9, 8, "credited"),
                (12, 0, None, None, "orphan"),
            ),
            *((13, 0, None, None, "surplus"), (14, 0, None, None, "unmatchable")),
        ],
    ),
    "reward_arm_mismatch": (
        TRIAL_LOG,
        "reward_value_id assignment_id assigned_version_id reward_version_id better_assignment_id",
        [(43, 42, 2, 1, 41)],
    ),
    "rewards_within_week": (
        TRIAL_LOG,
        "assignment_id n_rewards mean_reward max_reward",
        [
            *((row_id, 1, 1.0, 1.0) for row_id in (11, 31, 41, 42)),
            *((21, 1, 0.0, 0.0), (51, 2, 0.5, 0.75), (61, 0, None, None)),
        ],
    ),
    "dataset_context_names": (
        LATE_CONTEXT_LOG,
        "experiment context_name",
        [("main", "score")],
    ),
    "dataset_column_layout": (
        LATE_CONTEXT_LOG,
        "position column_name",
        enumerate_rows(
            DATASET_SCHEMA.names
            + [
                f"context_{field}_score"
                for field in ("value_id", "value", "time", "imputed")
            ]
        ),
    ),
    "experiment_dataset_wide": (
        log(assigned(6, 1, 2), **LATE_CONTEXT_LOG),
        ["assignment_id", "context_value_id_Score", "context_value_id_score (2)"],
        [(1, None, 2), (6, 3, 2)],
    ),
    "stream_overdue_assignments": (TRIAL_LOG, "assignment_id deadline", [(61, at(48))]),
    "stream_latency_monitor": (
        TRIAL_LOG,
        "day n mean_diff_hrs max_diff_hrs",
        [(MONDAY, 4, (5 + 1 / 60) / 4, 3.0), (TUESDAY, 1, 24.0, 24.0)],
    ),
    "stream_hourly_arm_counts": (
        log(assigned(1, 1, 0), assigned(2, 1, 1 - MICROSECOND), assigned(3, None, 1)),
        "hour_start n_assignments n_learners",
        [(at(0), 2, 1), (at(1), 1, 0)],
    ),
    "stream_latest_contexts": (
        SINGLE_LEARNER_LOG,
        "context_value_id context_value",
        [(7, None)],
    ),
    "events_next_purchase": (
        {
            "events": [
                *((1, at(0), 1, "signup", None), (2, at(48), 1, "purchase", 5.0)),
                *(
                    (3, at(0), 2, "signup", None),
                    (4, at(48 + MICROSECOND), 2, "purchase", 5.0),
                ),
                *((2, at(48), 1, "purchase", 4.0), (5, at(0), 2, "purchase", 5.0)),
            ]
        },
        "event_id purchase_id purchase_value",
        [(1, 2, 4.0), (3, None, None)],
    ),
    "orders_latest_earlier_by_priority": (
        {
            "orders": [
                (1, 1, 5.0, at(0), "a"),
                (2, 1, 6.0, at(0), "a"),
                (3, 1, 7.0, at(24), "b"),
            ]
        },
        "o_orderkey priority earlier_orderkey earlier_price",
        [(1, None, None, None), (2, None, None, None), (3, "a", 2, 6.0)],
    ),
    "validate_dataset_files": (
        {
            "dataset_lines": files_to_rows(
                {name: DATASET_FILES[name] for name in ("broken.csv", "clean.csv.csv")}
            )
        },
        "n_records n_misshapen n_repeated_rewards n_bad_times n_not_later passed",
        [(12, 4, 2, 4, 1, False), (2, 0, 0, 0, 0, True)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    jobs = all_jobs()

    def run_job(name):
        return jobs[name](
            spark, write_source(root / name, **LOOKUP_TABLES | CASES[name][0])
        ).toArrow()

    return run_concurrently(run_job, CASES)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    _, columns, expected = CASES[name]
    columns = columns.split() if isinstance(columns, str) else columns
    assert_rows_equal(to_sorted_rows(results[name].result(), *columns), expected)
