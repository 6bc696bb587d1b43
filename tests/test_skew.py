from random import Random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.skew import (
    SALT_BUCKETS_PER_PARTITION,
    find_skewed_keys,
    salted_join,
)
from tests.comparison import assert_rows, plan_of, collect_row_counts

NUM_PARTITIONS = 24


@pytest.fixture(autouse=True)
def without_help_from_spark(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        }
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_skewed_right_key_across_partitions(spark):
    staff_df = spark.range(30_000).selectExpr("id AS worker")
    titles_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS worker", "'Clerk' AS title"
    )
    unsalted_df = staff_df.join(titles_df, "worker", "left")
    salted_df = salted_join(staff_df, titles_df, ["worker"])
    assert collect_row_counts(salted_df) == collect_row_counts(unsalted_df)
    assert (
        largest_partition_fraction(unsalted_df) > 1 / 4
        and largest_partition_fraction(salted_df) < 2 / NUM_PARTITIONS
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_for_skewed_and_null_keys(table, how):
    rng = Random(0)

    def make_rows(*hot_keys):
        cold_keys = [(rng.randrange(40), rng.choice(["a", None])) for _ in range(100)]
        return [(*key, rng.randrange(3)) for key in [*hot_keys * 150, *cold_keys]]

    shared_key, null_key = (1, "a"), (None, None)
    left_df = table(
        make_rows(shared_key, null_key, (2, "a"), (50, "a")),
        "k long, lanes string, v long",
    )
    right_df = table(
        make_rows(shared_key, null_key, (3, "a"), (60, "a")),
        "k long, lanes string, w long",
    )
    join_keys = ["k", "lanes"]
    salted_df = salted_join(left_df, right_df, join_keys, how)
    assert salted_df.columns == ["k", "lanes", "v", "w"]
    assert collect_row_counts(salted_df) == collect_row_counts(
        left_df.join(right_df, join_keys, how)
    )


def test_skewed_key_count_is_bounded(spark):
    num_buckets = SALT_BUCKETS_PER_PARTITION * NUM_PARTITIONS
    df = spark.range(num_buckets * 1000)
    assert find_skewed_keys(df.selectExpr(f"id % {num_buckets} AS k"), ["k"]).isEmpty()
    assert_rows(
        find_skewed_keys(df.selectExpr("id % 2 AS k"), ["k"]),
        enumerate([num_buckets // 2] * 2),
    )


def test_salted_join_skips_salting_without_skewed_keys(spark):
    joined_df = salted_join(
        spark.range(3), spark.range(0).withColumn("v", F.lit(1)), ["id"]
    )
    assert_rows(joined_df, [(0, None), (1, None), (2, None)])
    assert "lane" not in plan_of(joined_df)
    with pytest.raises(ValueError, match="'left' or 'inner'"):
        salted_join(joined_df, joined_df, ["id"], "full")
