"""Build feature vectors from standardized numeric columns, one-hot encoded categories and passthrough columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.errors import TrainingDataError
from tallario.functions.sqltext import literal, quoted
from tallario.functions.vectors import FEATURES
from tallario.study import CATEGORICAL_INPUTS, NUMERIC_INPUTS

MAX_CATEGORIES = 200
FIXED_POINT_SCALE = 1 << 60


@dataclass(frozen=True)
class Encoding:
    """Fitted means and population standard deviations of numeric columns, and sorted values of categorical ones.

    The passthrough columns in ``passed`` are appended to the feature vector unchanged, including nulls.
    """

    means: dict[str, float]
    deviations: dict[str, float]
    categories: dict[str, list[str]]
    passed: list[str] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_INPUTS,
        categorical_cols: Sequence[str] = CATEGORICAL_INPUTS,
        passed: Sequence[str] = (),
        max_categories: int = MAX_CATEGORIES,
    ) -> Encoding:
        """Fit the encoding in two passes over ``df``. Constant columns get a standard deviation of 1.

        The first pass finds each numeric column's range and rejects categorical columns, such as free text, whose
        approximate cardinality exceeds ``max_categories``. The second sums the min-max scaled values as fixed-point
        integers. Unlike floating-point sums, these do not depend on row order, so a refit produces bit-identical
        features and therefore the same trees.
        """
        stats = df.selectExpr(
            *(
                f"array(double(min({name})), double(max({name}))) AS {name}"
                for name in map(quoted, numeric_cols)
            ),
            *(
                f"hll_sketch_estimate(hll_sketch_agg({name})) AS {name}"
                for name in map(quoted, categorical_cols)
            ),
        ).first()
        if high_cardinality_cols := [
            name for name in categorical_cols if stats[name] > max_categories
        ]:
            raise TrainingDataError(
                f"more than {max_categories} categories in {', '.join(high_cardinality_cols)}"
            )

        mins = {name: stats[name][0] or 0.0 for name in numeric_cols}
        ranges = {
            name: ((stats[name][1] or 0.0) - mins[name]) or 1.0 for name in numeric_cols
        }
        aggregates = df.selectExpr(
            *(
                f"{_fixed_point_sums_sql(name, mins[name], ranges[name])} AS {quoted(name)}"
                for name in numeric_cols
            ),
            *(
                f"collect_set({name}) AS {name}"
                for name in map(quoted, categorical_cols)
            ),
        ).first()
        means, stddevs = {}, {}
        for name in numeric_cols:
            count, sum_x, sum_sq = (int(value or 0) for value in aggregates[name])
            mean = Fraction(sum_x, FIXED_POINT_SCALE * max(count, 1))
            mean_square = Fraction(sum_sq, FIXED_POINT_SCALE * max(count, 1))
            means[name] = mins[name] + ranges[name] * float(mean)
            stddevs[name] = (
                ranges[name] * math.sqrt(max(mean_square - mean**2, 0)) or 1.0
            )
        return cls(
            means,
            stddevs,
            {name: sorted(aggregates[name]) for name in categorical_cols},
            list(passed),
        )

    @property
    def slots(self) -> list[tuple[str, str | None]]:
        """The (input column, category) at each feature index. The category is None unless the feature is one-hot."""
        one_hot = [
            (name, category)
            for name, values in self.categories.items()
            for category in values
        ]
        return [
            *((name, None) for name in self.means),
            *one_hot,
            *((name, None) for name in self.passed),
        ]

    def _slot(self, name: str, category: str | None) -> str:
        if name in self.passed:
            return f"double({quoted(name)})"
        if category is None:
            return f"({quoted(name)} - {literal(self.means[name])}) / {literal(self.deviations[name])}"
        return f"double({quoted(name)} <=> {literal(category)})"

    def standardized(self, name: str) -> Column:
        """Standardize a numeric column with its fitted mean and standard deviation."""
        return F.expr(self._slot(name, None))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` column. Null and unseen categories are encoded as all zeros."""
        return df.withColumn(
            FEATURES,
            F.expr(f"array({', '.join(self._slot(*slot) for slot in self.slots)})"),
        )


def _fixed_point_sums_sql(name: str, min_value: float, value_range: float) -> str:
    scaled = f"(({quoted(name)} - {literal(min_value)}) / {literal(value_range)})"
    sum_x, sum_sq = (
        f"sum(CAST(bigint({term} * {FIXED_POINT_SCALE}D) AS DECIMAL(28, 0)))"
        for term in (scaled, f"{scaled} * {scaled}")
    )
    return f"struct(count({quoted(name)}), {sum_x}, {sum_sq})"
