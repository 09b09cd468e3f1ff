"""Brute-force Python reference for reward and context matching.

Assumes that assignment rows have variable id 3.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from armlog.plans.kinds import RESERVED_NAMES
from tests.support.tables import LogRow


class LearnerHistory(NamedTuple):
    """One learner's rows in one experiment, split by kind and sorted by timestamp and id."""

    assignments: list[LogRow]
    rewards: list[LogRow]
    contexts: list[LogRow]


def iter_histories(
    log: list[LogRow], variables: list[tuple]
) -> Iterator[LearnerHistory]:
    """Yield one history per experiment and learner.

    A row with a null learner id or timestamp forms its own history.
    """
    variable_names = dict(variables)
    log = [row for row in log if None not in (row.experiment_id, row.variable_id)]
    candidate_counts = defaultdict(Counter)
    for row in log:
        if None not in (row.policy_id, row.version_id) and row.variable_id != 3:
            candidate_counts[row.experiment_id][row.variable_id] += 1
    reward_variable_ids = {
        key: max(sorted(counts), key=counts.get)
        for key, counts in candidate_counts.items()
    }

    groups = defaultdict(list)
    for row in log:
        singleton_key = row.id if None in (row.learner_id, row.timestamp) else None
        groups[row.experiment_id, row.learner_id, singleton_key].append(row)
    for rows in groups.values():
        history = LearnerHistory([], [], [])
        for row in sorted(rows, key=lambda row: (row.timestamp, row.id)):
            if row.variable_id == 3:
                history.assignments.append(row)
            elif row.variable_id == reward_variable_ids.get(row.experiment_id):
                history.rewards.append(row)
            elif (
                row.version_id is None
                and variable_names.get(row.variable_id) not in RESERVED_NAMES
            ):
                history.contexts.append(row)
        yield history


def matches(history: LearnerHistory) -> list[tuple]:
    """Return ``(assignment id, reward id, is credited, context ids)`` for each assignment."""
    next_rewards = {
        row.id: next((r for r in history.rewards if r.timestamp > row.timestamp), None)
        for row in history.assignments
    }
    result = []
    for row in history.assignments:
        reward = next_rewards[row.id]
        is_credited = bool(reward) and row.id == max(
            key for key in next_rewards if next_rewards[key] is reward
        )
        cutoff = (reward or row).timestamp
        latest_contexts = {
            c.variable_id: (c.id,) for c in history.contexts if c.timestamp < cutoff
        }
        result.append(
            (
                row.id,
                reward and reward.id,
                is_credited,
                tuple(sorted(latest_contexts.values())),
            )
        )
    return result


def one_to_one(history: LearnerHistory) -> list[tuple]:
    """Return ``(assignment id, reward id)`` for each assignment, using each reward at most once."""
    reward_by_assignment = dict.fromkeys(row.id for row in history.assignments)
    for reward in history.rewards:
        earlier_ids = [
            row.id for row in history.assignments if row.timestamp < reward.timestamp
        ]
        if unmatched_ids := [
            key for key in earlier_ids if reward_by_assignment[key] is None
        ]:
            reward_by_assignment[unmatched_ids[-1]] = reward.id
    return list(reward_by_assignment.items())
