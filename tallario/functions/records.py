"""Expressions for a record's identifier, level and outcome. Keys must already be normalized."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallario.study import CHILD, HOUSEHOLD, STUNTING_CUTOFF, WOMAN


def child_key(
    household_col: str = "hhid", woman_col: str = "caseid", index_col: str = "ninio_idx"
) -> Column:
    """Build the ``household-line-index`` key, where line is the last part of the mother's key. Null if any part is."""
    space, dash = F.lit(" "), F.lit("-")
    return F.concat(
        F.replace(household_col, space),
        dash,
        F.substring_index(woman_col, " ", -1),
        dash,
        index_col,
    )


def record_level(woman_col: str = "caseid", index_col: str = "ninio_idx") -> Column:
    """Return the most granular level (household, woman or child) for which the record has a key."""
    return (
        F.when(F.isnull(woman_col), HOUSEHOLD)
        .when(F.isnull(index_col), WOMAN)
        .otherwise(CHILD)
    )


def is_stunted(
    z_score_col: str = "haz_score", cutoff: float = STUNTING_CUTOFF
) -> Column:
    """Return whether the z-score is strictly below the cutoff, or null if the child was not measured."""
    return F.col(z_score_col) < cutoff


def stunting_flag(
    z_score_col: str = "haz_score",
    cutoff: float = STUNTING_CUTOFF,
    unmeasured: int | None = None,
) -> Column:
    """Return ``is_stunted`` as 1 or 0, defaulting to ``unmeasured`` for a null z-score."""
    flag = is_stunted(z_score_col, cutoff).cast("int")
    return flag if unmeasured is None else F.coalesce(flag, F.lit(unmeasured))
