"""Test that skew-aware ranking and join operators match their standard Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallario.operators import joins, ranking
from tallario.workspace import literal_table
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share one key and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'crowded' WHEN id % 50 != 1 THEN string(id % 40) END AS key"
    return spark.range(900, numPartitions=5).selectExpr(
        key_expr, "id", "id * 7 % 11 AS amount"
    )


def test_first_per_key_keeps_entire_row_and_null_keys(spark):
    rows = [("a", 2, "later"), ("a", 1, None), (None, 4, "later"), (None, 3, "first")]
    df = literal_table(spark, rows, "key string, src_row int, cell string")
    assert collect_sorted_rows(ranking.first_per_key(df, ["key"])) == [
        (None, 3, "first"),
        ("a", 1, None),
    ]


def test_first_per_key_drops_duplicates_before_shuffle(lopsided):
    pre_shuffle_plan = physical_plan(
        ranking.first_per_key(lopsided, ["key"], ["id"])
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_each_level_is_deduplicated_on_its_own_keys(spark):
    rows = [
        (1, "home", "h", "x"),
        (2, "home", "h", "y"),
        (3, "person", "h", "x"),
        (4, "person", "h", "y"),
    ]
    df = literal_table(
        spark,
        [*rows, (5, "person", "h", "y")],
        "src_row int, level string, a string, b string",
    )
    keys = {"home": ["a"], "person": ["a", "b"]}
    assert collect_sorted_rows(
        ranking.deduplicate_per_level(df, "level", keys), "src_row"
    ) == [(1,), (3,), (4,)]
    assert collect_sorted_rows(
        ranking.deduplicate_per_level(df.drop("level"), "level", keys), "src_row"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("rows_per_window", [70, 10_000])
def test_running_totals_match_single_window(lopsided, by, rows_per_window):
    order = [F.desc("amount"), "id"]
    window = Window.partitionBy(*by)
    expected_df = lopsided.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy(*order)),
            "total_amount": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        ranking.with_running_totals(lopsided, by, order, ["amount"], rows_per_window),
        expected_df,
    )


def test_ranks_are_consecutive_across_ranges(lopsided):
    hot_key_df = ranking.with_group_rank(
        lopsided, ["key"], ["id"], rows_per_window=70
    ).filter("key = 'crowded'")
    assert collect_sorted_rows(hot_key_df, "id", "rank", "group_size") == [
        (3 * i, i + 1, 300) for i in range(300)
    ]


def test_only_skewed_keys_are_detected(lopsided):
    assert joins.find_skewed_keys(lopsided, "key", rows_per_salt=100) == {"crowded": 3}


@pytest.mark.parametrize("how", ["right", "full"])
@pytest.mark.parametrize("crowded", [{}, {"crowded": 4, "7": 500, "39": 2}])
def test_join_parents_matches_unsalted_joins(spark, lopsided, how, crowded):
    parent_keys = ["crowded", "childless", None, *map(str, range(30))]
    parents_df = literal_table(
        spark, [(key, f"of {key}") for key in parent_keys], "key string, parent string"
    )
    facts_df = literal_table(
        spark,
        [("crowded", 1), ("childless", 2), ("39", 3), ("unknown", 4)],
        "key string, fact int",
    )
    expected_df = lopsided.join(parents_df, "key", how).join(facts_df, "key", "left")
    assert_same_rows(
        joins.join_parents(
            lopsided,
            parents_df,
            joins.SaltingSpec("key", ["id"], crowded),
            how,
            facts_df,
        ),
        expected_df,
    )


def test_join_salted_on_both_sides_matches_unsalted_join(lopsided):
    right_df = lopsided.filter("id < 60").select("key", F.col("id").alias("other"))
    left_spec = joins.SaltingSpec("key", ["id"], {"crowded": 4, "7": 2})
    right_spec = joins.SaltingSpec("key", ["other"], {"crowded": 3})
    assert_same_rows(
        joins.salted_join(lopsided, right_df, left_spec, right_spec),
        lopsided.join(right_df, "key"),
    )


def test_skewed_key_is_partitioned_by_salt(spark, lopsided):
    parents_df = literal_table(spark, [("crowded",)], "key string")
    plan = physical_plan(
        joins.join_parents(
            lopsided,
            parents_df,
            joins.SaltingSpec("key", ["id"], {"crowded": 4}),
            "full",
        )
    )
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 2 and all("_salt" in line for line in shuffles)


def test_broadcast_hint_is_applied_only_within_row_limit(lopsided):
    def has_broadcast_hint(max_rows):
        return (
            "broadcast"
            in joins.broadcast_if_small(lopsided, max_rows)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint(900) and not has_broadcast_hint(899)


def test_rows_are_repeated_by_count_column(spark):
    counts = [(0,), (1,), (4,), (5,), (11,)]
    df = literal_table(spark, counts, "times bigint").withColumn(
        "expected", F.col("times")
    )
    repeated_df = joins.repeat_rows(df, "times", repeats_per_row=4)
    assert collect_sorted_rows(repeated_df.groupBy("expected").count()) == [
        (1, 1),
        (4, 4),
        (5, 5),
        (11, 11),
    ]
