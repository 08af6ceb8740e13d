"""Training data preparation: feature encoding, train/test splits, cross-validation folds and class balancing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario import study
from tallario.functions.vectors import FEATURES
from tallario.models.encoding import Encoding
from tallario.models.oversampling import synthetic_rows
from tallario.models.selection import SEARCH_FOLDS
from tallario.operators import sampling
from tallario.operators.cleaning import complete_cases, select_required
from tallario.plans.analytic import build_analytic_rows, published_analytic
from tallario.plans.master import build_records
from tallario.plans.requests import valid_requests
from tallario.sources.delivery import open_delivery
from tallario.study import CHILD_ID
from tallario.workspace import literal_table, materialize, materialize_repartitioned

ID_COLUMNS = tuple(f"id.{key}" for key in CHILD_ID)
STANDARDIZED_NAMES = {
    "edad_meses": "z_edad",
    "peso_nacer_kg": "z_peso",
    "talla_madre_cm": "z_talla",
}
PASSTHROUGH_COLUMNS = ("peso_madre_kg", "edad_madre", study.FLAG_TOTAL)


def as_examples(
    children_df: DataFrame, input_cols: Sequence[str] = study.MODEL_INPUTS
) -> DataFrame:
    """Select ``id``, ``label`` and the input columns. The z-score is excluded because it would leak the label."""
    return children_df.select(
        F.struct(*CHILD_ID).alias("id"), F.col(study.TARGET).alias("label"), *input_cols
    )


def load_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery's examples and checkpoint them so the upstream joins run only once."""
    return materialize_repartitioned(
        as_examples(build_analytic_rows(open_delivery(spark, folder)))
    )


def load_published_examples(spark: SparkSession, published_dir: str) -> DataFrame:
    """Load examples from the modelling table in ``published_dir``, regardless of which pipeline wrote it.

    Raises ``FileNotFoundError`` if the table does not exist, and ``MissingColumnsError`` if a key, input or target
    column is missing.
    """
    required_cols = [*CHILD_ID, study.TARGET, *study.MODEL_INPUTS]
    table = published_analytic(spark, published_dir).load(
        lambda df: select_required(df, required_cols, "the modelling table")
    )
    return as_examples(complete_cases(table.rows))


def encode_examples(spark: SparkSession, folder: str) -> tuple[Encoding, DataFrame]:
    """Fit an encoding on all of the delivery's examples and return it with the encoded examples."""
    examples_df = load_examples(spark, folder)
    encoding = Encoding.fit(examples_df)
    return encoding, encoding.transform(examples_df)


@dataclass(frozen=True)
class Holdout:
    """Examples with a ``split`` column, and an encoding fitted on the training set only."""

    examples: DataFrame
    encoding: Encoding

    @classmethod
    def of(cls, examples_df: DataFrame) -> Holdout:
        """Hold out 20% of each class for testing and fit the encoding on the rest."""
        split_df = sampling.stratified_split(examples_df, "label", ID_COLUMNS)
        return cls(
            split_df, Encoding.fit(split_df.filter(F.col("split") == sampling.TRAIN))
        )

    def part(self, split: str) -> DataFrame:
        """Return the unencoded examples in the 'train' or 'test' split."""
        return self.examples.filter(F.col("split") == split)

    @property
    def train(self) -> DataFrame:
        """The encoded training examples."""
        return self.encoding.transform(self.part(sampling.TRAIN))

    @property
    def test(self) -> DataFrame:
        """The encoded test examples."""
        return self.encoding.transform(self.part(sampling.TEST))

    def class_shares(self) -> DataFrame:
        """Return class counts and proportions for each split and for the full dataset ('all')."""
        counts_df = self.examples.groupingSets(
            [("label",), ("split", "label")], "split", "label"
        ).count()
        share_expr = "count / sum(count) OVER (PARTITION BY split) AS share"
        return counts_df.selectExpr(
            "coalesce(split, 'all') AS split", "label", "count AS n", share_expr
        )


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the three numeric inputs to zero mean and unit variance."""
    encoding, examples_df = encode_examples(spark, folder)
    return examples_df.select(
        "id.*",
        *(
            encoding.standardized(name).alias(alias)
            for name, alias in STANDARDIZED_NAMES.items()
        ),
    )


def fitted_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted categories of each input and their feature vector indices."""
    encoding, _ = encode_examples(spark, folder)
    rows = [
        (feature, category, encoding.categories[feature].index(category) + 1, slot)
        for slot, (feature, category) in enumerate(encoding.slots)
        if category is not None
    ]
    return literal_table(
        spark, rows, "feature string, category string, ordinal int, slot int"
    )


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each valid request, returning one row per numeric feature or active one-hot indicator."""
    encoding, _ = encode_examples(spark, folder)
    is_fitted = any(encoding.categories.values())
    encoded_df = encoding.transform(valid_requests(spark, folder)).filter(
        F.lit(is_fitted)
    )
    exploded_df = encoded_df.select(
        "request_id", F.posexplode(FEATURES).alias("slot", "value")
    )
    return exploded_df.filter(f"slot < {len(encoding.means)} OR value = 1").withColumn(
        "n_slots", F.lit(len(encoding.slots))
    )


def encode_passthrough(
    spark: SparkSession,
    folder: str,
    passthrough_cols: Sequence[str] = PASSTHROUGH_COLUMNS,
) -> DataFrame:
    """Encode each child's features, appending the master's passthrough columns and omitting zero indicators."""
    records_df = build_records(
        open_delivery(spark, folder), study.STUDY_MODULES, with_flags=True
    )
    examples_df = materialize(
        as_examples(
            complete_cases(records_df, study.ANALYTIC_COLUMNS),
            [*study.MODEL_INPUTS, *passthrough_cols],
        )
    )
    encoding = Encoding.fit(examples_df, passed=passthrough_cols)
    exploded_df = encoding.transform(examples_df).select(
        "id.*", F.posexplode(FEATURES).alias("slot", "value")
    )
    feature_name = F.get(F.lit([name for name, _ in encoding.slots]), "slot")
    n_slots = F.lit(len(encoding.slots))
    features_df = exploded_df.select(
        *CHILD_ID,
        "slot",
        feature_name.alias("feature"),
        "value",
        n_slots.alias("n_slots"),
    )
    return features_df.filter(
        ~F.col("feature").isin(*encoding.categories) | (F.col("value") == 1)
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the proportions of stunted and non-stunted children, and the class weights that balance them."""
    return sampling.class_balance(
        build_analytic_rows(open_delivery(spark, folder)), study.TARGET
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seeded, stratified 80/20 train/test split used by every model."""
    split_df = sampling.stratified_split(
        load_examples(spark, folder), "label", ID_COLUMNS
    )
    return split_df.select("id.*", "label", "split")


def split_class_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return class proportions overall and per split, to verify stratification."""
    return Holdout.of(load_examples(spark, folder)).class_shares()


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign examples to three stratified cross-validation folds without randomizing their order."""
    labels_df = as_examples(build_analytic_rows(open_delivery(spark, folder))).select(
        "id.*", "label"
    )
    return sampling.stratified_folds(labels_df, "label", CHILD_ID, SEARCH_FOLDS)


def smote(spark: SparkSession, folder: str) -> DataFrame:
    """Generate SMOTE minority rows to balance the classes, with the IDs of the two children each one interpolates."""
    _, examples_df = encode_examples(spark, folder)
    source_id_exprs = [
        f"{role}.{key} AS {role}_{key}" for role in ("base", "near") for key in CHILD_ID
    ]
    return synthetic_rows(examples_df).selectExpr(
        "synthetic_no", "label", *source_id_exprs, "gap", FEATURES
    )
