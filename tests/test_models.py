"""Test fitted models against dense reference solutions, and predictions against held-out data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from armlog.cli import all_jobs
from armlog.models.linear import fit_logistic
from armlog.models.policies import doubly_robust_policy_value
from armlog.models.uncertainty import with_probability_best
from armlog.plans.kinds import ARM_KEYS
from armlog.sources.scratch import materialize
from armlog.statements import with_shared_ctes
from tests.support.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_sorted_rows,
    run_sql,
)
from tests.support.messy import VARIABLES, generate_messy_tables
from tests.support.sessions import run_concurrently
from tests.support.tables import LogRow, at, write_source

MODELS = {name: job for name, job in all_jobs().items() if ".models." in job.__module__}
PREDICTORS = ["predict_assignment_reward", "learn_personalised_arm_policy"]


class FittedModels:
    """Results of all model jobs on one source, with reference examples computed in SQL."""

    def __init__(self, spark, source):
        self.source = source
        self.results = run_concurrently(
            lambda name: MODELS[name](spark, source).toArrow(), MODELS
        )
        self.matched = self.sql("FROM matched").set_index("assignment_id")
        self.earned = self.matched[
            self.matched.credited & np.isfinite(self.matched.reward)
        ]
        contexts = self.sql("FROM found_before WHERE isfinite(value)")
        self.known = contexts.pivot(
            index="assignment_id", columns="variable_id", values="value"
        )

    def __getitem__(self, name):
        return self.results[name].result()

    def sql(self, query):
        return run_sql(self.source, with_shared_ctes(query)).to_pandas()

    def centred(self, examples):
        """Return the mean-centred features of ``examples``, dropping constant columns."""
        features = self.known.reindex(examples.index)
        features = features.loc[:, features.nunique() > 1]
        return features - features.mean()


@pytest.fixture(scope="module")
def generated(spark, data_dir):
    return FittedModels(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def odd(spark, messy):
    return FittedModels(spark, messy)


@pytest.fixture(params=["generated", "odd"])
def fitted(request):
    return request.getfixturevalue(request.param)


def build_design_matrix(features):
    return np.column_stack([np.ones(len(features)), features.fillna(0)])


def test_ridge_coefficients_match_dense_solution(fitted):
    expected = []
    for (experiment, arm), examples in fitted.earned.groupby(["experiment_id", "arm"]):
        features = fitted.centred(examples)
        x = np.vstack(
            [build_design_matrix(features), np.eye(features.shape[1] + 1)[1:]]
        )
        coefficients = np.linalg.lstsq(
            x, np.r_[examples.reward, np.zeros(features.shape[1])]
        )[0]
        terms = zip([None, *features.columns], coefficients.tolist())
        expected += [
            (int(experiment), arm, term, len(examples), value) for term, value in terms
        ]
    assert_rows_equal(to_sorted_rows(fitted["fit_linear_reward_model"]), expected, 1e-7)


def test_logistic_coefficients_converge_to_optimum(fitted):
    models = fitted["fit_response_model"].to_pandas()
    models = models.sort_values("variable_id", na_position="first")
    training = fitted.matched.dropna(subset=["learner_id", "arm_time"])
    assert set(models.experiment_id) == set(training.experiment_id)
    for experiment, examples in training.groupby("experiment_id"):
        model = models[models.experiment_id == experiment]
        features = fitted.centred(examples)
        assert list(model.variable_id[1:]) == list(features.columns)
        assert set(model.n) == {len(examples)}
        x = build_design_matrix(features / features.std(ddof=0))
        assert (
            max_newton_step(x, examples.hours.to_numpy() <= 24, model.coefficient)
            < 1e-6
        )


def max_newton_step(x, labels, coefficients):
    probs = (1 + np.tanh(x @ coefficients / 2)) / 2
    hessian = (x.T * probs * (1 - probs)) @ x + np.eye(x.shape[1])
    return np.abs(np.linalg.solve(hessian, (labels - probs) @ x - coefficients)).max()


def test_logistic_fit_converges_when_steps_overshoot(spark):
    x = np.array([[1.0, 0.0]] * 2_000 + [[1.0, 30.0]] * 20)
    labels = np.r_[np.zeros(2_000), np.tile([0.0, 1.0], 10)]
    rows = [
        (1, features, label) for features, label in zip(x.tolist(), labels.tolist())
    ]
    examples_df = materialize(
        spark.createDataFrame(rows, ["key", "features", "label"]).coalesce(1)
    )
    coefficients = fit_logistic(examples_df, ["key"]).first().coefficients
    assert max_newton_step(x, labels, np.array(coefficients)) < 1e-6


def test_learner_adjusted_arm_effects_match_dense_solution(fitted):
    expected = []
    for experiment, rewards in fitted.earned.dropna(subset="arm").groupby(
        "experiment_id"
    ):
        arms = pd.get_dummies(rewards.arm)
        learners = pd.get_dummies(rewards.learner_id)
        penalty = np.eye(arms.shape[1] + learners.shape[1])[arms.shape[1] :]
        x = np.vstack([np.hstack([arms, learners]), penalty])
        effects = np.linalg.lstsq(x, np.r_[rewards.reward, np.zeros(len(penalty))])[0]
        for (arm, arm_rewards), effect in zip(
            rewards.groupby("arm").reward, effects.tolist()
        ):
            expected.append(
                (experiment, arm, len(arm_rewards), float(arm_rewards.mean()), effect)
            )
    assert_rows_equal(
        to_sorted_rows(fitted["learner_adjusted_arm_effects"]), expected, 1e-7
    )


def test_best_arm_probabilities_match_monte_carlo(fitted):
    arms = fitted["best_arm_probability"].to_pandas().set_index(ARM_KEYS).sort_index()
    rewards = fitted.earned[fitted.earned.reward.between(0, 1)].groupby(ARM_KEYS).reward
    assert list(arms.index) == list(rewards.sum().index)
    assert np.allclose(arms.alpha, 1 + rewards.sum())
    assert np.allclose(arms.beta, 1 + rewards.size() - rewards.sum())
    for _, experiment_arms in arms.groupby("experiment_id"):
        assert_valid_probabilities(experiment_arms)


def assert_valid_probabilities(arms):
    draws = np.random.default_rng(0).beta(arms.alpha, arms.beta, (300_000, len(arms)))
    win_rates = np.bincount(draws.argmax(axis=1), minlength=len(arms)) / len(draws)
    assert np.abs(arms.p_best - win_rates).max() < 0.005
    assert arms.p_best.sum() == pytest.approx(1)


def test_best_arm_probabilities_with_extreme_sample_sizes(spark):
    experiments = [
        [(3e10, 7e10), (3e10 + 2e5, 7e10), (2.0, 1.0)],
        [(1.0, 1e9), (1.0, 3e9), (2.5, 2e9)],
        [(1e9, 1.0), (4e9, 1.0), (1.0, 2.0)],
        [(2.0, 1.0)] * 30 + [(40.0, 1.0)],
    ]
    rows = [
        (e, str(a), *arm)
        for e, arms in enumerate(experiments)
        for a, arm in enumerate(arms)
    ]
    probabilities_df = with_probability_best(
        spark.createDataFrame(rows, [*ARM_KEYS, "alpha", "beta"])
    )
    for _, experiment_arms in probabilities_df.toPandas().groupby("experiment_id"):
        assert_valid_probabilities(experiment_arms)


def test_bootstrap_intervals_match_clustered_standard_error(fitted):
    intervals = fitted["bootstrap_arm_intervals"].to_pandas().set_index(ARM_KEYS)
    assert len(intervals) == fitted.earned.groupby(ARM_KEYS).ngroups
    for key, rewards in fitted.earned.groupby(ARM_KEYS):
        actual = intervals.loc[key]
        mean = rewards.reward.mean()
        learner_residuals = (rewards.reward - mean).groupby(rewards.learner_id)
        assert (actual.n, actual.n_learners) == (
            len(rewards),
            learner_residuals.ngroups,
        )
        assert actual.mean_reward == pytest.approx(mean)
        assert actual.low <= actual.high
        if (
            learner_residuals.ngroups >= 100
            and learner_residuals.size().max() <= len(rewards) / 10
        ):
            std_error = np.sqrt((learner_residuals.sum() ** 2).sum()) / len(rewards)
            assert actual.low == pytest.approx(
                mean - 1.96 * std_error, abs=0.6 * std_error
            )
            assert actual.high == pytest.approx(
                mean + 1.96 * std_error, abs=0.6 * std_error
            )


def test_learner_segments_are_near_kmeans_optimum(fitted):
    learners = fitted["learner_segments"].to_pandas()
    means_sql = """
        SELECT learner_id, avg(value) FILTER (name = 'prior_score') AS prior_score,
               avg(value) FILTER (name = 'motivation') AS motivation
        FROM value_log JOIN variables v ON v.id = variable_id
        WHERE version_id IS NULL AND isfinite(value) AND text IS DISTINCT FROM 'Init Context'
        GROUP BY learner_id HAVING learner_id + prior_score + motivation IS NOT NULL"""
    assert_results_equal(
        fitted["learner_segments"].drop("segment"), run_sql(fitted.source, means_sql)
    )
    features = learners[["prior_score", "motivation"]].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    def run_lloyd(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return compute_inertia(labels)

    assert set(learners.segment) == {0, 1, 2, 3}
    assert compute_inertia(learners.segment.to_numpy()) <= 1.02 * min(
        map(run_lloyd, range(100))
    )


@pytest.mark.parametrize("name", PREDICTORS)
def test_every_held_out_assignment_gets_a_prediction(fitted, name):
    training = fitted.earned[fitted.earned.learner_id % 5 != 0]
    predictions = fitted[name].to_pandas()
    if "recommended_arm" in predictions:
        training = training.dropna(subset="arm")
        trained_arms = set(zip(training.experiment_id, training.arm))
        assert (
            set(zip(predictions.experiment_id, predictions.recommended_arm))
            <= trained_arms
        )
    else:
        assert np.isfinite(predictions.prediction).all()
    held_out = fitted.matched[fitted.matched.learner_id % 5 == 0]
    expected = held_out[held_out.experiment_id.isin(training.experiment_id)]
    assert sorted(predictions.assignment_id) == sorted(expected.index)


def get_holdout_predictions(fitted, name):
    """Return held-out rewards joined with predictions and per-experiment training statistics."""
    training = fitted.earned[fitted.earned.learner_id % 5 != 0]
    stats = training.groupby("experiment_id").reward.agg(
        n="size", level="mean", spread="std"
    )
    predictions = (
        fitted[name].drop("experiment_id").to_pandas().set_index("assignment_id")
    )
    return fitted.earned.join(predictions, how="inner").join(stats, on="experiment_id")


def test_predictions_beat_experiment_mean_baseline(generated):
    rewards = get_holdout_predictions(generated, "predict_assignment_reward").query(
        "n >= 200"
    )
    model_loss, baseline_loss = (
        (((rewards.reward - predicted) / rewards.spread) ** 2).sum()
        for predicted in (rewards.prediction, rewards.level)
    )
    assert model_loss <= 0.9 * baseline_loss


def test_recommended_arms_have_higher_reward_under_uniform_assignment(generated):
    uniform_policy_ids = generated.sql("FROM policies WHERE name = 'uniform_random'").id
    rewards = get_holdout_predictions(generated, "learn_personalised_arm_policy")
    rewards = rewards[rewards.policy_id.isin(uniform_policy_ids)]
    centred = rewards.reward - rewards.groupby("experiment_id").reward.transform("mean")
    assert (centred / rewards.spread)[
        rewards.arm == rewards.recommended_arm
    ].mean() >= 0.14


def test_imputation_covers_defaults_and_beats_mean_baseline(fitted, generated):
    contexts = fitted.sql("FROM contexts WHERE learner_id IS NOT NULL").set_index("id")
    is_observed = ~contexts.imputed & np.isfinite(contexts.value)
    is_held_out = is_observed & (contexts.index % 10 == 0)
    training = contexts[is_observed & ~is_held_out].groupby("variable_id").value
    stats = training.agg(level="mean", spread="var")
    targets = contexts[contexts.imputed | is_held_out].join(
        stats, on="variable_id", how="inner"
    )
    estimates = fitted["impute_missing_context"].to_pandas().set_index("id")
    assert sorted(estimates.held_out.items()) == sorted((~targets.imputed).items())
    assert np.isfinite(estimates.estimate).all()
    if fitted is generated:
        rows = targets[~targets.imputed & (targets.spread > 0)].join(estimates.estimate)
        model_loss, baseline_loss = (
            ((rows.value - predicted) ** 2 / rows.spread).sum()
            for predicted in (rows.estimate, rows.level)
        )
        assert model_loss <= 0.55 * baseline_loss


def test_results_are_independent_of_held_out_values_and_row_order(spark, odd, tmp_path):
    def update_rows(log, query, **updates):
        ids = set(odd.sql(query).id)
        return [row._replace(**updates) if row.id in ids else row for row in log]

    tables = generate_messy_tables()
    log = tables["value_log"][::-1]
    modified_rewards_log = update_rows(
        log, "FROM rewards WHERE learner_id % 5 = 0", value=9.0
    )
    held_out_arms_sql = "FROM value_log WHERE variable_id = 3 AND learner_id % 5 = 0"
    unseen_contexts_sql = (
        "FROM contexts WHERE imputed OR id % 10 = 0 AND isfinite(value)"
    )
    logs = {
        "predict_assignment_reward": modified_rewards_log,
        "learn_personalised_arm_policy": update_rows(
            modified_rewards_log, held_out_arms_sql, text="other"
        ),
        "impute_missing_context": update_rows(log, unseen_contexts_sql, value=9.0),
        "bootstrap_arm_intervals": log,
        "learner_segments": log,
    }

    def refit(name):
        source = write_source(tmp_path / name, **tables | {"value_log": logs[name]})
        return MODELS[name](spark, source).toArrow()

    for name, future in run_concurrently(refit, logs).items():
        assert_results_equal(future.result(), odd[name])


def test_policy_value_covers_every_reward(fitted):
    policy_values = fitted["doubly_robust_policy_value"]
    rewards = fitted.earned.dropna(subset="arm").groupby("experiment_id")
    expected = [
        (key, len(group), group.learner_id.nunique(), float(group.reward.mean()))
        for key, group in rewards
    ]
    assert_rows_equal(
        to_sorted_rows(
            policy_values, "experiment_id", "n", "n_learners", "logged_value"
        ),
        expected,
    )


def test_policy_value_recovers_ground_truth(spark, tmp_path):
    """Mean reward is a step function no linear model fits: 0.8 for the best arm, otherwise 0.3."""
    rng, log = np.random.default_rng(0), []
    for week, index in product(range(2), range(1_500)):
        learner, hour = 10_000 * week + index, 168 * week
        score = rng.choice([-1, 1]) * rng.choice([1, 10])
        arm = "A" if rng.random() < (0.75, 0.4)[week] else "B"
        reward = float(rng.random() < (0.8 if (score > 0) == (arm == "A") else 0.3))
        log += [
            LogRow(
                3 * learner, 2, learner, 1, None, None, float(score), None, at(hour)
            ),
            LogRow(3 * learner + 1, 3, learner, 1, 1, 2, None, arm, at(hour + 1)),
            LogRow(3 * learner + 2, 1, learner, 1, 1, 2, reward, None, at(hour + 2)),
        ]
    source = write_source(tmp_path, value_log=log, variables=VARIABLES)
    actual = doubly_robust_policy_value(spark, source).first()
    assert (
        actual.logged_value
        < actual.model_value
        < actual.low
        < 0.8
        < actual.high
        < actual.low + 0.06
    )
    assert actual.support == 1


def test_policy_value_corrects_for_contextual_logging_policy(spark, tmp_path):
    """High scorers mostly got arm A, biasing it upward. The true value of always using A is 0.65."""
    rng, log = np.random.default_rng(0), []
    for learner in range(12_000):
        score = float(rng.choice([-10, -1, 1, 10]))
        arm = "A" if rng.random() < (0.9 if score > 0 else 0.1) else "B"
        reward = float(
            rng.random() < 0.6 * (score > 0) + (0.35 if arm == "A" else 0.02)
        )
        log += [
            LogRow(3 * learner, 2, learner, 1, None, None, score, None, at(0)),
            LogRow(3 * learner + 1, 3, learner, 1, 1, 2, None, arm, at(1)),
            LogRow(3 * learner + 2, 1, learner, 1, 1, 2, reward, None, at(2)),
        ]
    source = write_source(tmp_path, value_log=log, variables=VARIABLES)
    actual = doubly_robust_policy_value(spark, source).first()
    assert actual.low < 0.65 < actual.high < actual.low + 0.06 < actual.model_value
    assert actual.effective_n == pytest.approx(
        12_000 / (0.5 / 0.9 + 0.5 / 0.1), rel=0.1
    )
