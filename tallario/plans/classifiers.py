"""Single-classifier plans: fit on all children to score requests, or on the training split for evaluation."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario import study
from tallario.functions.records import is_stunted
from tallario.functions.vectors import FEATURES
from tallario.models.artifact import RiskModel
from tallario.models.encoding import Encoding
from tallario.models.selection import CLASSIFIERS
from tallario.models.training_set import TrainingSet
from tallario.models.vote import NUM_NEIGHBOURS, KnnModel
from tallario.operators.cleaning import complete_cases
from tallario.operators.neighbours import nearest_neighbours
from tallario.operators.ranking import top_n_per_group
from tallario.plans.features import Holdout, as_examples, encode_examples, load_examples
from tallario.plans.maps import LOCATION_COLUMNS, with_location
from tallario.plans.master import build_records
from tallario.plans.requests import DEPLOYED_THRESHOLD, valid_requests
from tallario.sources.csv_tables import write_summary
from tallario.sources.delivery import open_delivery
from tallario.workspace import literal_table, materialize, new_scratch_path

# Minimum recall (fraction of true neighbours found) guaranteed by the approximate search.
APPROXIMATE_RECALL = 0.92


def fit_on_all_examples(examples: DataFrame, classifier_name: str) -> RiskModel:
    """Fit the feature encoding and the named classifier on all examples."""
    encoding = Encoding.fit(examples)
    classifier = CLASSIFIERS[classifier_name].fit(
        TrainingSet.of(encoding.transform(examples))
    )
    return RiskModel(encoding, classifier, DEPLOYED_THRESHOLD, classifier_name)


def _score_requests(
    spark: SparkSession, folder: str, classifier_name: str, *extra_columns: str
) -> DataFrame:
    model = fit_on_all_examples(load_examples(spark, folder), classifier_name)
    scored_df = model.classifier.predict(
        model.encoding.transform(valid_requests(spark, folder))
    )
    return scored_df.select("request_id", *extra_columns, "probability", "prediction")


def _score_holdout(spark: SparkSession, folder: str, classifier_name: str) -> DataFrame:
    holdout = Holdout.of(load_examples(spark, folder))
    scored_df = (
        CLASSIFIERS[classifier_name]
        .fit(TrainingSet.of(holdout.train))
        .predict(holdout.encoding.transform(holdout.examples))
    )
    return scored_df.select("id.*", "split", "label", "probability", "prediction")


def clf_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Score the requests with class-balanced logistic regression."""
    return _score_requests(spark, folder, "clf_logistic")


def clf_discriminant(spark: SparkSession, folder: str) -> DataFrame:
    """Score the requests with linear discriminant analysis."""
    return _score_requests(spark, folder, "clf_discriminant", "log_odds")


def clf_gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Score the requests with Gaussian naive Bayes."""
    return _score_requests(spark, folder, "clf_gaussian_nb", "log_odds")


def clf_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request by the vote of its five nearest neighbours."""
    encoding, examples = encode_examples(spark, folder)
    requests = encoding.transform(valid_requests(spark, folder)).select(
        "request_id", FEATURES
    )
    return (
        KnnModel(examples)
        .predict(requests)
        .select("request_id", "probability", "prediction", "radius")
    )


def approx_neighbours(
    spark: SparkSession, folder: str, recall: float = APPROXIMATE_RECALL
) -> DataFrame:
    """Find each request's five approximate nearest neighbours, using fewer comparisons than an exact search."""
    encoding, examples = encode_examples(spark, folder)
    queries = encoding.transform(valid_requests(spark, folder)).withColumnRenamed(
        "request_id", "query"
    )
    neighbours_df = nearest_neighbours(
        queries, examples.select("id", "label", FEATURES), NUM_NEIGHBOURS, recall
    )
    ranked_df = top_n_per_group(
        neighbours_df, ["query"], ["distance", "point.id"], NUM_NEIGHBOURS
    )
    return ranked_df.select(
        F.col("query").alias("request_id"),
        "rank",
        "point.id.*",
        "distance",
        "point.label",
    )


def clf_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Train a class-balanced support-vector classifier with an RBF kernel, and score every child."""
    return _score_holdout(spark, folder, "clf_svm")


def clf_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Train one class-balanced, unpruned decision tree, and score every child."""
    return _score_holdout(spark, folder, "clf_tree")


def clf_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train a class-balanced random forest, and score every child."""
    return _score_holdout(spark, folder, "clf_forest")


def clf_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Train unweighted boosted trees, the model family that is later tuned and saved, and score every child."""
    return _score_holdout(spark, folder, "clf_boosting")


def clf_boosting_pos_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Train deeper boosted trees with positives weighted by the class ratio, and score every child."""
    return _score_holdout(spark, folder, "clf_boosting_pos_weight")


def clf_boosting_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Train class-balanced boosted trees with at least 20 rows per leaf, and score every child."""
    return _score_holdout(spark, folder, "clf_boosting_balanced")


def clf_boosting_long(spark: SparkSession, folder: str) -> DataFrame:
    """Train 1,000 class-balanced boosted trees at a low learning rate, and score every child."""
    return _score_holdout(spark, folder, "clf_boosting_long")


def clf_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Train a neural network with two hidden layers, and score every child."""
    return _score_holdout(spark, folder, "clf_mlp")


def boosting_loss_curve(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the training loss of ``clf_boosting_long`` after each boosting round, and write it to a TSV log."""
    estimator = CLASSIFIERS["clf_boosting_long"]
    training_set = TrainingSet.of(Holdout.of(load_examples(spark, folder)).train)
    losses = estimator.loss_curve(estimator.fit(training_set), training_set)
    rows = [
        (round_no, sum(training_set.sizes), loss)
        for round_no, loss in enumerate(losses, 1)
    ]
    curve = literal_table(
        spark, rows, "round_no int, n_train bigint, train_loss double"
    )
    write_summary(
        curve,
        f"{output or new_scratch_path(spark, 'training')}/train_loss.tsv",
        sep="\t",
    )
    return curve


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic regression coefficients (log odds) on the encoded scale. Slot -1 is the intercept."""
    model = fit_on_all_examples(load_examples(spark, folder), "clf_logistic")
    classifier = model.classifier
    terms = zip(
        [("intercept", None), *model.encoding.slots],
        [classifier.intercept, *classifier.coefficients],
    )
    rows = [
        (slot, *term, coefficient, classifier.objective)
        for slot, (term, coefficient) in enumerate(terms, -1)
    ]
    return literal_table(
        spark,
        rows,
        "slot int, feature string, category string, coefficient double, objective double",
    )


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the eight input features by the random forest's normalized impurity-based importance."""
    holdout = Holdout.of(load_examples(spark, folder))
    forest = CLASSIFIERS["clf_forest"].fit(TrainingSet.of(holdout.train))
    importances = Counter()
    for (feature, _), importance in zip(
        holdout.encoding.slots, forest.importances().tolist(), strict=True
    ):
        importances[feature] += importance
    ranked_features = sorted(
        study.MODEL_INPUTS, key=lambda feature: (-importances[feature], feature)
    )
    rows = [
        (feature, importances[feature], rank)
        for rank, feature in enumerate(ranked_features, 1)
    ]
    return literal_table(spark, rows, "feature string, importance double, rank int")


def geo_predicted_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean predicted risk per province, including children without a z-score.

    The model is class-balanced, so this ranks the provinces; it does not estimate their prevalence.
    """
    records = with_location(
        build_records(
            open_delivery(spark, folder), study.STUDY_MODULES, LOCATION_COLUMNS
        )
    )
    scorable_df = complete_cases(records, ["caseid", "ninio_idx", *study.MODEL_INPUTS])
    children = materialize(scorable_df.select("provincia", *study.ANALYTIC_COLUMNS))
    model = fit_on_all_examples(as_examples(complete_cases(children)), "clf_logistic")
    return (
        model.predict(children)
        .groupBy("provincia")
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(F.isnull("haz_score")).alias("n_unmeasured"),
            F.count_if(is_stunted()).alias("n_stunted"),
            F.avg("probability").alias("mean_probability"),
        )
    )
