"""Test models on synthetic data against known results, closed-form solutions and MLlib."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression

from tallario.errors import TrainingDataError
from tallario.models import forest
from tallario.models.base import log_loss, sigmoid
from tallario.models.boosting import Boosting
from tallario.models.encoding import Encoding
from tallario.models.forest import Forest, ForestModel, PackedSubforest
from tallario.models.linear import Discriminant, GaussianBayes, Logistic
from tallario.models.network import NetworkModel
from tallario.models.selection import sample_hyperparameters
from tallario.models.svm import fourier_features
from tallario.models.training_set import TrainingSet
from tallario.workspace import literal_table, materialize
from tests.support import bayes_odds, discriminant_odds, collect_sorted_rows


def make_ring_examples(spark, num_rows, seed):
    """Generate non-linearly separable examples, with positives more likely far from the origin and in group 'c'."""
    rng = np.random.default_rng(seed)
    u = rng.normal(size=num_rows)
    v = rng.normal(size=num_rows)
    group = rng.choice(list("abc"), num_rows)
    label = rng.random(num_rows) < sigmoid(1.5 * (u**2 + v**2) + (group == "c") - 6)
    columns = (
        range(num_rows),
        label.astype(int).tolist(),
        (10 * u + 150).tolist(),
        v.tolist(),
        group.tolist(),
    )
    return materialize(
        literal_table(
            spark, zip(*columns), "id int, label int, u double, v double, group string"
        )
    )


@pytest.fixture(scope="module")
def examples(spark):
    return make_ring_examples(spark, 4000, seed=1)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_ring_examples(spark, 1500, seed=2)


@pytest.fixture(scope="module")
def encoding(examples):
    return Encoding.fit(examples, ["u", "v"], ["group"])


@pytest.fixture(scope="module")
def training(examples, encoding):
    return TrainingSet.of(encoding.transform(examples))


def collect_features_and_labels(df):
    pdf = df.select("id", "features", "label").toPandas().sort_values("id")
    return np.stack(pdf.features), pdf.label.to_numpy()


def collect_scores(model, df, column="probability"):
    return (
        model.score(df)
        .select("id", column)
        .toPandas()
        .sort_values("id")[column]
        .to_numpy()
    )


def test_encoding_standardises_features_and_is_independent_of_partitioning(
    examples, encoding, training
):
    x, _ = collect_features_and_labels(training.rows)
    np.testing.assert_allclose(
        [x[:, :2].mean(axis=0), x[:, :2].std(axis=0)], [[0, 0], [1, 1]], atol=1e-12
    )
    assert Encoding.fit(examples.repartition(13), ["u", "v"], ["group"]) == encoding


def test_encoding_centres_constants_and_maps_unknown_categories_to_zeros(spark):
    schema = "n double, c string"
    train_df = literal_table(
        spark, [(0.1, "b'\\"), (0.1, "Á"), (0.1, "Z"), (0.1, None)], schema
    )
    encoder = Encoding.fit(train_df, ["n"], ["c"])
    assert encoder.slots == [("n", None), ("c", "Z"), ("c", "b'\\"), ("c", "Á")]
    encoded_df = encoder.transform(
        literal_table(spark, [(0.1, None), (1.1, "z"), (2.1, "b'\\")], schema)
    )
    assert collect_sorted_rows(encoded_df, "features") == [
        ([0, 0, 0, 0],),
        ([1, 0, 0, 0],),
        ([2, 0, 1, 0],),
    ]


def test_encoding_rejects_high_cardinality_columns(spark):
    with pytest.raises(TrainingDataError, match="categories in note"):
        Encoding.fit(spark.range(1000).selectExpr("string(id) AS note"), [], ["note"])


@pytest.mark.parametrize(("factor", "tasks"), [(1, 40), (8, 5)])
def test_sharded_aggregation_counts_each_row_once(examples, encoding, factor, tasks):
    sharded = TrainingSet.of(
        encoding.transform(examples), shard_rows=100
    ).in_fewer_tasks(factor)
    x, y = collect_features_and_labels(sharded.rows)
    assert sharded.rows.rdd.getNumPartitions() == tasks
    total = sharded.total(lambda shard: np.r_[1, len(shard.y), shard.y @ shard.x])
    np.testing.assert_allclose(total, np.r_[40, len(y), y @ x])


def test_fit_requires_both_classes_nonzero_variance_and_enough_rows(spark):
    df = literal_table(
        spark,
        [(1, 0, [0.3]), (2, 1, [0.3])],
        "id int, label int, features array<double>",
    )
    with pytest.raises(TrainingDataError, match="both classes"):
        TrainingSet.of(df.where("label = 0"))
    with pytest.raises(TrainingDataError, match="varies"):
        GaussianBayes().fit(TrainingSet.of(df))
    with pytest.raises(TrainingDataError, match="more than two rows"):
        Discriminant().fit(TrainingSet.of(df))


def test_logistic_regression_converges_and_matches_mllib(training):
    model, (x, y) = Logistic().fit(training), collect_features_and_labels(training.rows)
    weight = np.take(training.sizes.balanced_weights, y)
    log_odds = x @ model.coefficients + model.intercept
    residual = weight * (sigmoid(log_odds) - y)
    np.testing.assert_allclose(
        np.r_[x.T @ residual + model.coefficients, residual.sum()], 0, atol=1e-6
    )
    assert model.objective == pytest.approx(
        weight @ log_loss(log_odds, y) + (model.coefficients**2).sum() / 2
    )
    np.testing.assert_allclose(collect_scores(model, training.rows), sigmoid(log_odds))

    estimator = LogisticRegression(
        regParam=1 / len(y), standardization=False, weightCol="weight", tol=1e-12
    )
    mllib_model = estimator.fit(training.for_mllib(training.sizes.balanced_weights))
    np.testing.assert_allclose(
        model.coefficients, mllib_model.coefficients.toArray(), atol=1e-3
    )


def test_discriminant_matches_closed_form(training):
    x, y = collect_features_and_labels(training.rows)
    expected = discriminant_odds(x, y, x)
    np.testing.assert_allclose(
        collect_scores(Discriminant().fit(training), training.rows, "log_odds"),
        expected,
        atol=1e-9,
    )


def test_naive_bayes_matches_closed_form_when_class_lacks_category(examples, encoding):
    df = encoding.transform(examples)
    filtered_training = TrainingSet.of(df.where("label = 0 OR group != 'a'"))
    (x, y), (x_all, _) = collect_features_and_labels(
        filtered_training.rows
    ), collect_features_and_labels(df)
    model = GaussianBayes().fit(filtered_training)
    np.testing.assert_allclose(
        collect_scores(model, df, "log_odds"), bayes_odds(x, y, x_all), rtol=1e-8
    )
    assert collect_scores(model, df.where("group = 'a'")).max() == 0


def test_boosting_learns_pattern_too_rare_for_any_single_shard(spark):
    features = "array(double(id < 24), double(id % 7)) AS features"
    df = spark.range(4_000).selectExpr("id", "int(id < 24) AS label", features)
    sharded = TrainingSet.of(df, shard_rows=500)
    assert (
        sharded.rows.where("label = 1")
        .groupBy("shard")
        .count()
        .where("count >= 20")
        .isEmpty()
    )
    predictions_df = Boosting(trees=3, min_leaf_rows=20).fit(sharded).predict(df)
    assert predictions_df.where("prediction != label").isEmpty()


def test_boosting_is_independent_of_partitioning_and_reports_weighted_loss(
    examples, encoding, training
):
    estimator = Boosting(trees=8, subsample=0.7, weighting="balanced")
    model, (_, y) = estimator.fit(training), collect_features_and_labels(training.rows)
    probability = collect_scores(model, training.rows)
    repartitioned = TrainingSet.of(encoding.transform(examples.repartition(3)))
    np.testing.assert_array_equal(
        probability, collect_scores(estimator.fit(repartitioned), training.rows)
    )

    losses = estimator.loss_curve(model, training)
    row_losses = -np.log(np.where(y, probability, 1 - probability))
    assert len(losses) == 8 and (np.diff(losses) < 0).all()
    assert losses[-1] == pytest.approx(
        (row_losses[y == 0].mean() + row_losses[y == 1].mean()) / 2
    )


@pytest.mark.parametrize(("shards", "tasks"), [(4, 4), (40, 10), (80, 20)])
def test_boosting_trains_on_all_rows_with_bounded_coalescing(
    monkeypatch, examples, encoding, shards, tasks
):
    fit_calls, original_fit = [], GBTClassifier.fit

    def spy_fit(estimator, df):
        fit_calls.append((df.rdd.getNumPartitions(), df.count()))
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    Boosting(trees=1, max_depth=1).fit(
        TrainingSet.of(encoding.transform(examples), shard_rows=4_000 // shards)
    )
    assert fit_calls == [(tasks, 4_000)]


def test_trees_are_unpruned_and_training_set_can_be_downsampled(training):
    large_training = replace(
        training, sizes=training.sizes._make(size * 10**6 for size in training.sizes)
    )
    (subforest,) = (
        Forest(trees=1, max_depth=2, max_rows=None).fit(large_training).groves
    )
    assert subforest.getMinInstancesPerNode() == 1
    assert training.at_most(4_000) is training
    assert sum(training.at_most(1_000).sizes) == pytest.approx(1_000, rel=0.1)


def test_packed_trees_match_mllib_scores_and_feature_importances(
    spark, encoding, training, unseen
):
    model = Forest(trees=6).fit(training)
    test_df = encoding.transform(unseen)
    packed = ForestModel(
        packed=[PackedSubforest.of(spark, subforest) for subforest in model.groves]
    )
    np.testing.assert_allclose(
        collect_scores(packed, test_df),
        collect_scores(model, test_df),
        rtol=0,
        atol=1e-14,
    )
    np.testing.assert_array_equal(packed.importances(), model.importances())


def test_large_forest_trains_in_batches_and_survives_save_and_load(
    spark, tmp_path, monkeypatch, training
):
    monkeypatch.setattr(forest, "ROWS_PER_GROVE", sum(training.sizes))
    model = Forest(trees=5, max_depth=4).fit(training)
    assert (
        not model.groves
        and [len(subforest.roots) for subforest in model.packed] == [1] * 5
    )
    assert len({subforest.value.tobytes() for subforest in model.packed}) == 5

    model.save(spark, str(tmp_path))
    loaded = ForestModel.load(spark, str(tmp_path))
    np.testing.assert_array_equal(
        collect_scores(loaded, training.rows), collect_scores(model, training.rows)
    )


def test_forest_trains_on_all_rows_with_bounded_partition_count(
    monkeypatch, examples, encoding
):
    fit_calls = []
    original_fit = forest.RandomForestClassifier.fit

    def spy_fit(estimator, df):
        fit_calls.append((df.rdd.getNumPartitions(), df.count()))
        return original_fit(estimator, df)

    monkeypatch.setattr(forest.RandomForestClassifier, "fit", spy_fit)
    Forest(trees=1, max_depth=1).fit(
        TrainingSet.of(encoding.transform(examples), shard_rows=167)
    )
    assert fit_calls == [(12, 4_000)]


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(9, 3))
    y = rng.integers(0, 2, 9)
    network = NetworkModel((3, 4, 2, 1), rng.normal(size=29))

    def compute_loss(delta):
        return log_loss(
            replace(network, weights=network.weights + delta).log_odds(x), y
        ).mean()

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(29)
    ]
    assert np.count_nonzero(numerical_gradient) > 20
    np.testing.assert_allclose(network.gradient(x, y), numerical_gradient, atol=1e-7)


def test_fourier_features_approximate_rbf_kernel():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(20, 4))
    features = fourier_features(x, rng.normal(0, np.sqrt(2 * 0.2), (4, 20_000)))
    np.testing.assert_allclose(
        features @ features.T,
        np.exp(-0.2 * ((x[:, None] - x) ** 2).sum(axis=2)),
        atol=0.03,
    )


def test_sampled_hyperparameters_are_reproducible_and_cover_search_space():
    assert (
        sample_hyperparameters()
        == sample_hyperparameters()
        != sample_hyperparameters(seed=1)
    )
    samples = np.array(
        [
            (s.trees, s.max_depth, s.learning_rate, s.subsample)
            for s in sample_hyperparameters(20_000)
        ]
    )
    np.testing.assert_allclose(samples.min(axis=0), [100, 3, 0.01, 0.7], atol=1e-3)
    np.testing.assert_allclose(samples.max(axis=0), [799, 9, 0.21, 1.0], atol=1e-3)
