"""Tests for the modelling queries on shared data, using NumPy references where exact and holdout metrics otherwise."""

import csv
import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallario import study
from tallario.models.base import sigmoid
from tallario.models.boosting import Boosting
from tallario.models.linear import Logistic
from tallario.models.selection import CLASSIFIERS
from tallario.models.training_set import TrainingSet
from tallario.plans import classifiers, features
from tallario.plans.analytic_sql import ANALYTIC_ROWS
from tallario.plans.maps_sql import GEOCODED_RECORDS
from tallario.plans.requests_sql import VALIDATED_REQUESTS
from tallario.workspace import run_concurrently
from tests.support import (
    bayes_odds,
    discriminant_odds,
    roc_auc,
    run_sql,
    shared_delivery_path,
)

KEY = list(study.CHILD_ID)
FEW_LEARNERS = {"logistic": Logistic(), "boosting": Boosting(trees=20)}
FEW_CANDIDATES = [Boosting(trees=1, max_depth=1), Boosting(trees=30, subsample=0.8)]


@pytest.fixture(scope="module")
def folder():
    return shared_delivery_path("sf0.01")


@pytest.fixture(scope="module", autouse=True)
def long_run(request, spark, folder):
    """Fit the 1,000-tree model once in a background thread if a selected test needs it, as fitting takes minutes."""
    if not any(
        "shared_long_run" in item.fixturenames for item in request.session.items
    ):
        return None
    training_set = TrainingSet.of(
        features.Holdout.of(features.load_examples(spark, folder)).train
    )
    return training_set.sizes, ThreadPoolExecutor(1).submit(
        CLASSIFIERS["clf_boosting_long"].fit, training_set
    )


@pytest.fixture
def shared_long_run(long_run, monkeypatch):
    original_fit, (sizes, model_future) = Boosting.fit, long_run

    def fit_or_reuse(estimator, training_set):
        is_long_run = (estimator, training_set.sizes) == (
            CLASSIFIERS["clf_boosting_long"],
            sizes,
        )
        return (
            model_future.result()
            if is_long_run
            else original_fit(estimator, training_set)
        )

    monkeypatch.setattr(Boosting, "fit", fit_or_reuse)


@pytest.fixture(scope="module")
def children(folder):
    return run_sql(ANALYTIC_ROWS, folder).to_pandas().set_index(KEY).sort_index()


@pytest.fixture(scope="module")
def submissions(folder):
    return (
        run_sql(f"FROM ({VALIDATED_REQUESTS}) WHERE valid", folder)
        .to_pandas()
        .set_index("request_id")
        .sort_index()
    )


def encode(rows, children):
    scaled = [
        (rows[name] - children[name].mean()) / children[name].std(ddof=0)
        for name in study.NUMERIC_INPUTS
    ]
    one_hot = [
        rows[name] == category
        for name in study.CATEGORICAL_INPUTS
        for category in sorted(set(children[name]))
    ]
    return np.column_stack([*scaled, *one_hot])


def to_indexed_pandas(df, key):
    return df.toPandas().set_index(key).sort_index()


def read_report(path):
    return pd.concat(map(pd.read_csv, path.glob("part-*")))


@pytest.fixture(scope="module")
def logistic(spark, folder, children):
    """Return a function that predicts probabilities for unencoded rows from the reported logistic coefficients."""
    intercept, *coefficients = to_indexed_pandas(
        classifiers.logistic_coefficients(spark, folder), "slot"
    ).coefficient
    x = encode(children, children)
    y = children[study.TARGET].to_numpy()
    residual = (
        (sigmoid(x @ coefficients + intercept) - y) * len(y) / (2 * np.bincount(y)[y])
    )
    np.testing.assert_allclose(x.T @ residual + coefficients, 0, atol=1e-6)
    return lambda rows: sigmoid(encode(rows, children) @ coefficients + intercept)


def test_logistic_probabilities_match_reference(spark, folder, submissions, logistic):
    scored = to_indexed_pandas(classifiers.clf_logistic(spark, folder), "request_id")
    np.testing.assert_allclose(scored.probability, logistic(submissions))
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_lda_and_naive_bayes_log_odds_match_reference(
    spark, folder, children, submissions
):
    x = encode(children, children)
    y = children[study.TARGET].to_numpy()
    x_query = encode(submissions, children)
    closed_forms = {
        classifiers.clf_discriminant: discriminant_odds,
        classifiers.clf_gaussian_nb: bayes_odds,
    }
    for query, closed_form in closed_forms.items():
        scored = to_indexed_pandas(query(spark, folder), "request_id")
        np.testing.assert_allclose(
            scored.log_odds, closed_form(x, y, x_query), rtol=1e-9, atol=1e-9
        )
        assert (scored.prediction == (scored.log_odds > 0)).all()


def test_province_mean_risk_includes_measured_and_unmeasured_children(
    spark, folder, logistic
):
    records = run_sql(
        f"FROM ({GEOCODED_RECORDS}) WHERE nivel_registro = 'nino'", folder
    ).to_pandas()
    scorable = records.dropna(subset=study.MODEL_INPUTS)
    provinces = scorable.assign(
        risk=logistic(scorable), unmeasured=scorable.haz_score.isna()
    ).groupby("provincia")
    actual = to_indexed_pandas(
        classifiers.geo_predicted_risk(spark, folder), "provincia"
    )
    np.testing.assert_allclose(actual.mean_probability, provinces.risk.mean())
    assert actual.n_scored.equals(provinces.size()) and actual.n_unmeasured.equals(
        provinces.unmeasured.sum()
    )


def test_knn_is_exact_and_approx_neighbours_has_high_recall(
    spark, folder, children, submissions
):
    x = encode(children, children)
    labels = children[study.TARGET].to_numpy()
    distances = np.array(
        [np.linalg.norm(x - query, axis=1) for query in encode(submissions, children)]
    )
    radius = pd.Series(np.sort(distances, axis=1)[:, 4], submissions.index)
    radius_offsets = distances - radius.to_numpy()[:, None]
    nearest = np.argsort(
        np.where(np.abs(radius_offsets) <= 1e-9, 0, radius_offsets),
        axis=1,
        kind="stable",
    )[:, :5]

    scored = to_indexed_pandas(classifiers.clf_knn(spark, folder), "request_id")
    np.testing.assert_allclose(scored.radius, radius, atol=1e-9)
    np.testing.assert_allclose(scored.probability, labels[nearest].mean(axis=1))

    neighbours = classifiers.approx_neighbours(spark, folder).toPandas()
    assert len(neighbours.drop_duplicates(["request_id", *KEY])) == 5 * len(submissions)
    assert (
        neighbours.distance <= radius[neighbours.request_id].to_numpy() + 1e-9
    ).mean() >= 0.9


def test_smote_interpolates_between_minority_class_samples(spark, folder, children):
    synthetic = features.smote(spark, folder).toPandas()
    stunted = children[children[study.TARGET] == 1]
    base, neighbour = (
        encode(
            stunted.loc[
                list(zip(synthetic[f"{role}_caseid"], synthetic[f"{role}_llave_ninio"]))
            ],
            children,
        )
        for role in ("base", "near")
    )
    assert len(synthetic) == len(children) - 2 * len(stunted)
    np.testing.assert_allclose(
        np.stack(synthetic.features),
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
        atol=1e-9,
    )


@pytest.fixture(scope="module")
def boosted(spark, folder):
    return to_indexed_pandas(classifiers.clf_boosting(spark, folder), KEY)


def test_train_test_split_is_consistent_across_queries(spark, folder, boosted):
    split = to_indexed_pandas(features.stratified_split(spark, folder), KEY)
    assert split.split.equals(boosted.split) and (
        split.split == "test"
    ).sum() == math.ceil(len(split) / 5)


@pytest.mark.parametrize(
    "query", [classifiers.clf_boosting_pos_weight, classifiers.clf_boosting_balanced]
)
def test_class_weights_increase_boosting_training_recall(spark, folder, boosted, query):
    positive_mask = (boosted.split == "train") & (boosted.label == 1)
    assert (
        to_indexed_pandas(query(spark, folder), KEY).prediction[positive_mask].sum()
        > boosted.prediction[positive_mask].sum()
    )


def test_unpruned_tree_fits_training_set(spark, folder):
    train = classifiers.clf_tree(spark, folder).where("split = 'train'").toPandas()
    assert roc_auc(train.label, train.probability) > 0.99


def assert_beats_height_baseline(scored, children, margin=0.02):
    test = scored[scored.split == "test"]
    height = children.talla_madre_cm.reindex(test.index).fillna(
        children.talla_madre_cm.mean()
    )
    assert scored.probability.between(0, 1).all() and len(test) == math.ceil(
        len(scored) / 5
    )
    assert roc_auc(test.label, test.probability) > roc_auc(test.label, -height) - margin


def assert_optimal_threshold(scored):
    test = scored[scored.split == "test"]
    labels_by_cutoff = {
        cutoff: test.label[test.probability >= cutoff]
        for cutoff in sorted(test.probability)
    }
    f1 = {
        cutoff: 2 * labels.sum() / (len(labels) + test.label.sum())
        for cutoff, labels in labels_by_cutoff.items()
    }
    assert set(scored.threshold) == {max(f1, key=f1.get)} and set(scored.f1) == {
        max(f1.values())
    }
    assert (scored.prediction == (scored.probability >= scored.threshold)).all()


@pytest.mark.parametrize("query", [classifiers.clf_forest, classifiers.clf_mlp])
def test_forest_and_mlp_score_all_children_and_meet_baseline(
    spark, folder, children, query
):
    scored = to_indexed_pandas(query(spark, folder), KEY)
    assert (
        scored.index.equals(children.index)
        and (scored.prediction == (scored.probability > 0.5)).all()
    )
    assert_beats_height_baseline(scored, children)


def test_boosting_meets_baseline_on_large_test_set(spark):
    folder = shared_delivery_path("sf0.1")
    children = run_sql(ANALYTIC_ROWS, folder).to_pandas().set_index(KEY)
    queries = [
        classifiers.clf_boosting,
        classifiers.clf_boosting_pos_weight,
        classifiers.clf_boosting_balanced,
    ]
    unweighted, *weighted = run_concurrently(
        spark, lambda query: to_indexed_pandas(query(spark, folder), KEY), queries
    )
    assert_beats_height_baseline(unweighted, children, margin=0)
    for scored in weighted:
        assert_beats_height_baseline(scored, children)


def test_forest_importance_ranks_maternal_height_and_birth_weight_in_top_three(
    spark, folder
):
    ranking = to_indexed_pandas(classifiers.forest_importance(spark, folder), "rank")
    assert (
        sorted(ranking.feature) == sorted(study.MODEL_INPUTS)
        and ranking.importance.is_monotonic_decreasing
    )
    assert ranking.importance.sum() == pytest.approx(1) and {
        "talla_madre_cm",
        "peso_nacer_kg",
    } < {*ranking.feature[:3]}


def test_svm_mean_probability_matches_prevalence(spark, folder):
    train = classifiers.clf_svm(spark, folder).where("split = 'train'").toPandas()
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=1e-3)


def test_holdout_prevents_test_set_and_target_leakage(spark, folder):
    holdout = features.Holdout.of(features.load_examples(spark, folder))
    is_test = F.col("split") == "test"
    perturbed_df = holdout.examples.withColumns(
        {
            "edad_meses": F.when(is_test, 500.0).otherwise(F.col("edad_meses")),
            "zona": F.when(is_test, "Lunar").otherwise(F.col("zona")),
        }
    )
    assert features.Holdout.of(perturbed_df.drop("split")).encoding == holdout.encoding
    assert "haz_score" not in holdout.examples.columns


@pytest.mark.usefixtures("shared_long_run")
def test_boosting_loss_decreases_and_ends_at_prediction_log_loss(
    spark, folder, boosted, tmp_path
):
    losses = to_indexed_pandas(
        classifiers.boosting_loss_curve(spark, folder, str(tmp_path)), "round_no"
    ).train_loss.to_numpy()
    assert (
        len(losses) == 1000
        and losses.max() <= math.log(2)
        and (losses[50:] <= losses[:-50]).all()
    )
    (log_file,) = (tmp_path / "train_loss.tsv").glob("part-*")
    assert [
        float(row["train_loss"])
        for row in csv.DictReader(log_file.open(), delimiter="\t")
    ] == losses.tolist()

    train = to_indexed_pandas(classifiers.clf_boosting_long(spark, folder), KEY).query(
        "split == 'train'"
    )
    likelihood = train.probability.where(train.label == 1, 1 - train.probability)
    assert losses[-1] == pytest.approx(
        -np.log(likelihood).groupby(train.label).mean().mean()
    )
    stunted = train.query("label == 1")
    assert stunted.prediction.sum() > boosted.loc[stunted.index].prediction.sum()
