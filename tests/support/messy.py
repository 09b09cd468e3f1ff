"""Small random source tables with many ties, nulls, non-finite values and orphaned foreign keys.

Timestamps come from a coarse grid, so rows tie and time gaps land exactly on the jobs'
thresholds. The data is skewed: one learner accounts for a third of the log.
"""

import math
import random
from datetime import datetime, timedelta

from armlog.sources.schemas import DATASET_SCHEMA
from tests.support.tables import LogRow, files_to_rows, enumerate_rows

SKEWED_LEARNER_ID = 7
VARIABLES = [
    (1, "answered"),
    (2, "prior_score"),
    (3, "version"),
    (4, "motivation"),
    (5, "coef_draw"),
    (7, "UR_or_TSCONTEXTUAL"),
    (8, ""),
    (9, "is_mobile"),
    (10, "helpfulness_rating"),
    (11, 'quiz.avg, "%"'),
    (20, "Motivation "),
    (21, "motivation"),
    (22, "version"),
    (24, None),
]
EXPERIMENTS = [
    (1, "fractions_hint_style"),
    (2, "units/spring 100%"),
    (3, "géométrie"),
    (4, "no rewards"),
    (5, "nameless reward"),
    (6, "géométrie"),
    (8, None),
    (9, "never started"),
]
POLICIES = [
    (1, "uniform_random"),
    (2, "sampling, mixed"),
    (3, "uniform_random"),
    (4, None),
]
EXPERIMENT_NAMES = [
    *(name for _, name in EXPERIMENTS if name),
    "",
    "unknown",
    "géométrie ",
    "old+100%",
]

# Experiment id -> (sampling weight, outcome variable ids, context variable ids).
_EXPERIMENT_DESIGNS = {
    1: (6, [1, 1, 10], [2, 4, 9, 21]),
    2: (8, [10, 10, 10, 1], [2, 4, 11, 20, 24]),
    3: (2, [7], [2]),
    4: (1, [], [2, 4]),
    5: (1, [99], [24, 98]),
    6: (1, [1], [8, 22]),
    77: (1, [1], [9]),
    None: (1, [1], [2, 4]),
}
_ARMS = ["A"] * 6 + ["B"] * 6 + ["a ", "", None, 'say "hi",\nthen \\ wait']
_VALUES = [0.0, 1.0] * 4 + [0.25, 0.5, 3.0, -2.5, 1e-7, None, math.nan, math.inf]
_TEXT_VALUES = [
    "UR",
    "TS",
    None,
    "[0.5 -2]",
    "[ 1.25,, 0 3 ]",
    "[0.5 -2",
    "[1e3]",
    "[]",
    "[1]\n",
]
# The first timestamp falls in New York's daylight saving time gap.
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 30),
    datetime(2024, 5, 6),
]
_HOUR_OFFSETS = [0, 0, 1, 6, 24, 25, 48, 168, 169]
_SECOND_OFFSETS = [0, 0, 0, 0.000001, 1, 5, 10, 60]


def generate_messy_tables(seed: int = 0, n_rows: int = 2_500) -> dict[str, list[tuple]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 5 * n_rows), n_rows)
    log = [_random_log_row(rng, row_id) for row_id in ids]
    for index in range(1, n_rows):
        if rng.random() < 0.1 and (prev_row := log[index - 1]).timestamp:
            delay = timedelta(seconds=rng.choice([0, 5, 5.000001]))
            log[index] = prev_row._replace(
                id=ids[index], timestamp=prev_row.timestamp + delay
            )
    return {
        "value_log": log,
        "variables": VARIABLES,
        "experiments": EXPERIMENTS,
        "policies": POLICIES,
        "experiment_list": enumerate_rows(EXPERIMENT_NAMES),
        "value_changes": _generate_changes(rng, log),
        "dataset_lines": files_to_rows(DATASET_FILES),
        "redownload_lines": files_to_rows(UPDATED_DATASET_FILES),
        "events": _generate_events(rng),
        "orders": _generate_orders(rng),
    }


def _time(rng: random.Random) -> datetime | None:
    offset = timedelta(
        hours=rng.choice(_HOUR_OFFSETS), seconds=rng.choice(_SECOND_OFFSETS)
    )
    return None if rng.random() < 0.03 else rng.choice(_BASE_TIMESTAMPS) + offset


def _random_learner_id(rng: random.Random) -> int | None:
    return (
        SKEWED_LEARNER_ID
        if rng.random() < 1 / 3
        else rng.choice([None, -5, *range(16)])
    )


def _random_log_row(rng: random.Random, row_id: int) -> LogRow:
    (experiment_id,) = rng.choices(
        list(_EXPERIMENT_DESIGNS),
        [design[0] for design in _EXPERIMENT_DESIGNS.values()],
    )
    _, outcome_ids, context_ids = _EXPERIMENT_DESIGNS[experiment_id]
    version_and_policy = rng.choice([1, 1, 2, 2, 3, None]), rng.choice(
        [1, 1, 2, 2, 3, 4, 9, None]
    )
    (kind,) = rng.choices(["assignment", "outcome", "context", "other"], [6, 4, 7, 3])
    if kind == "assignment":
        variable_id, text = 3, rng.choice(_ARMS)
    elif kind == "outcome" and outcome_ids:
        variable_id = rng.choice(outcome_ids)
        text = rng.choice(_TEXT_VALUES[:3])
    elif kind == "context":
        variable_id = rng.choice(context_ids)
        text = rng.choice([None, None, "", "Init Context", "init context"])
        version_and_policy = (1 if rng.random() < 0.05 else None), None
    else:
        variable_id = rng.choice([5, 7, 7, 22, None])
        text = rng.choice(_TEXT_VALUES)
        version_and_policy = (None, 2)
    value = rng.choice(_VALUES)
    return LogRow(
        row_id,
        variable_id,
        _random_learner_id(rng),
        experiment_id,
        *version_and_policy,
        value,
        text,
        _time(rng),
    )


def _generate_changes(rng: random.Random, log: list[LogRow]) -> list[tuple]:
    """Generate a random CDC feed with enough ratings to change one experiment's reward variable."""
    target_ids = [None, *(row.id for row in log[:25]), *range(-70, -60)]
    changes = []
    for _ in range(70):
        operation = rng.choice(["insert", "update", "update", "delete", "DELETE", None])
        row = _random_log_row(rng, rng.choice(target_ids))
        changes.append((operation, *(LogRow(row.id) if operation == "delete" else row)))
    rating = LogRow(0, 10, SKEWED_LEARNER_ID, 77, 1, 1, 0.5, None, _BASE_TIMESTAMPS[1])
    changes += [("insert", *rating._replace(id=-1_000 - index)) for index in range(60)]
    feed = [(change_id, *change) for change_id, change in enumerate(changes)]
    feed += rng.sample(feed, 15)
    return rng.sample(feed, len(feed))


def _generate_events(rng: random.Random) -> list[tuple]:
    event_types = ["signup", "purchase", "purchase", "Signup", None]
    rows = [
        (
            rng.randrange(9),
            _time(rng),
            _random_learner_id(rng),
            rng.choice(event_types),
            rng.choice(_VALUES),
        )
        for _ in range(600)
    ]
    return rows + rows[:60]


def _generate_orders(rng: random.Random) -> list[tuple]:
    priorities = ["1-URGENT", "2-HIGH", "2-high", "", None]
    return [
        (
            order_key,
            _random_learner_id(rng),
            rng.choice(_VALUES),
            _time(rng),
            rng.choice(priorities),
        )
        for order_key in range(400)
    ]


# Synthetic test data: most of these records are deliberately malformed.
_HEADER = ",".join(DATASET_SCHEMA.names)
_TIMESTAMPED_FIELDS = "2022-03-13 02:30:00,5,rating,0.5,2022-03-13 03:30:00.25"
DATASET_FILES = {
    "failed.csv": [""],
    "only header.csv": [_HEADER],
    "clean.csv.csv": [
        _HEADER,
        f"1,2,p,A,{_TIMESTAMPED_FIELDS}",
        "2,2,,,2022-01-01 00:00:00,5,,,",
    ],
    "old+100%.csv": [
        f",{_HEADER}",
        f'0,1.0,2.0,p,"say ""hi"",\n\nthen \\",{_TIMESTAMPED_FIELDS}',
        f'1,1,2,p,5" disk,{_TIMESTAMPED_FIELDS}',
        "2,3,2,p,A,2022-01-01 23:00:00-05:30,5.0,r,1e-3,2022-01-02 06:30:00+02:00",
        f'3,9223372036854775807,-2,"","",{_TIMESTAMPED_FIELDS}',
    ],
    "broken.csv": [
        _HEADER,
        "",
        "1,2,p",
        f"1,2,p,A,{_TIMESTAMPED_FIELDS},",
        f",2,p,A,{_TIMESTAMPED_FIELDS}",
        f"1.5,2,p,A,{_TIMESTAMPED_FIELDS}",
        f"9223372036854775808,2,p,A,{_TIMESTAMPED_FIELDS}",
        "4,2,p,A,2022-02-30 00:00:00,6,r,1,2022-03-01 00:00:00",
        "5,2,p,A,2022-02-01 24:00:00,7,r,1,2022-03-01T00:00:00",
        "6,2,p,A,2022-02-01 00:00:00,8,r,nan,2022-01-01 00:00:00",
        '7,2,p,"cut o',
        "7,2,p,A,2022-02-01 00:00:60,,,,",
        "8,2,p,A,,,,,",
    ],
    "ratios_trial_1.csv": [
        "context_value_motivation,arm,arm",
        "7,A,B",
        '1e,"",',
        '7,A,"cut o',
    ],
    "wide.csv": [
        'arm_time,assignment_id,"context_value_id_a,b","context_value_a,b","context_time_a,b",'
        '"context_imputed_a,b",context_time_M,context_value_id_M,context_time_M,context_time_m',
        "2022-01-01 00:00:00,1,7.0,-.5,2021-12-31 23:00:00-01:00,True,soon,x,2022-01-01 00:00:00,",
        "2022-01-01 00:00:00,1,,1,2021-12-31 23:00:00,False,2021-01-01 00:00:00,8,,",
        "2022-01-01 00:00:00,2,9,,,true,,,,",
    ],
}
UPDATED_DATASET_FILES = {
    "only header.csv": [""],
    "clean.csv.csv": [
        _HEADER,
        f'"1.0",2.0,"p",A ,{_TIMESTAMPED_FIELDS}0+00:00',
        f"3,2,p,A,{_TIMESTAMPED_FIELDS}",
    ],
    "old+100%.csv": [
        _HEADER,
        "3,2,p,A,2022-01-02 04:30:00,5,r,0.001,2022-01-02 06:30:00",
    ],
    "broken.csv": [_HEADER, *DATASET_FILES["broken.csv"][:0:-1]],
    "wide.csv": ["assignment_id,context_time_m,context_time_M", "1,soon,soon", '2,,"'],
}
