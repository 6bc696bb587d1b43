import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators import constraints, joins, mutations, ordering, ranking
from tests.comparison import assert_rows, plan_of, collect_row_counts


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordinals_do_not_depend_on_partitioning(table, settings, partitions):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    keys = [-(2**63), -5, 0, *range(100, 400, 3), *range(2**63 - 50, 2**63)]
    df = table([(key,) for key in reversed(keys)], "key long").repartition(partitions)
    numbered_df = ordering.with_ordinal(df, "key", "n", after=10)
    assert_rows(numbered_df, [(key, i) for i, key in enumerate(keys, 11)])
    assert "windowspecdefinition(_range" in plan_of(numbered_df)


def test_with_ordinal_handles_empty_input(table):
    assert_rows(ordering.with_ordinal(table([], "key long"), "key", "n"), [])


def test_sampled_range_bounds_are_balanced_and_all_rows_are_numbered(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "LARGEST_UNSAMPLED_BYTES", 0)
    df = spark.range(1, 100_001).selectExpr("id", "id * id * id AS key")
    bounds = ordering.compute_range_bounds(df, F.col("key"), 10)
    assert [bound ** (1 / 3) for bound in bounds] == pytest.approx(
        range(10_000, 100_000, 10_000), abs=8000
    )
    assert ordering.with_ordinal(df, "key", "n").filter("n = id").count() == 100_000


def test_running_totals(table):
    weights = [i % 4 for i in range(200)]
    df = table(enumerate(weights), "key long, weight long")
    totals_df = ordering.with_running_totals(df, "key", {"total": F.col("weight")})
    assert_rows(totals_df.drop("weight"), enumerate(accumulate(weights)))


def test_preceding_row_aggregates_span_range_partitions(table):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 1, 2, seq]), seq, rng.choice([None] * 20 + [f"v{seq}"]))
        for seq in range(600)
    ]
    expected, state_by_key = [], {}
    for key, seq, value in rows:
        count, last_value = state_by_key.get(key, (0, None))
        expected.append((key, seq, value, count, last_value))
        state_by_key[key] = (count + 1, value or last_value)
    df = table(rows, "key long, seq long, value string")
    sum_exprs = {"count": F.lit(1)}
    last_exprs = {"last": F.col("value")}
    assert_rows(
        ordering.with_earlier(df, "key", "seq", sum_exprs, last_exprs), expected
    )


def test_keep_first_keeps_whole_rows_and_limits_before_shuffle(table):
    df = table(
        [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")],
        "k string, o long, v string",
    )
    deduplicated_df = ranking.keep_first(df, ["k"], ["o"])
    assert_rows(deduplicated_df, [("a", 1, None), (None, 3, "z")])
    assert "row_number(), 1, Partial" in plan_of(deduplicated_df)


def test_top_k_breaks_ties_and_max_filter_keeps_them(table):
    df = table(
        [("b", 5), ("a", 5), ("c", 2), ("d", 4), ("e", None)], "k string, n long"
    )
    assert_rows(ranking.top_k_rows(df, [F.desc("n"), "k"], 1), [(1, "a", 5)])
    assert_rows(ranking.filter_max_rows(df, "n"), [("a", 5), ("b", 5)])
    assert_rows(ranking.filter_above_average(df, "n"), [("a", 5), ("b", 5)])
    assert_rows(ranking.filter_below_average(df, "n"), [("c", 2)])


def test_lookup_is_null_safe_and_distinguishes_null_from_empty_string(table):
    df = table([(None,), ("",), ("x",)], "k string")
    lookup_df = table([(None, 1), ("", 2)], "k string, id long")
    assert_rows(
        joins.lookup(df, lookup_df, ["k"], "left"), [(None, 1), ("", 2), ("x", None)]
    )
    assert_rows(joins.find_new_rows(df, lookup_df, ["k"]), [("x",)])


def test_group_totals_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    totals_df = joins.with_group_totals(df, ["k"], size=F.count("*"))
    summary_df = totals_df.agg(F.sum("size"), F.max("v"))
    assert summary_df.collect()[0][0] == 20_000**2 + 40_000
    assert "skew=true" in plan_of(summary_df)


def test_update_uses_original_values_and_reports_unchanged_matches(table):
    df = table([(1, 2), (3, 3), (None, 4), (9, 9)], "a long, b long")
    update = mutations.update_where(
        df, F.col("a") < 5, {"a": F.col("b"), "b": F.col("a")}
    )
    assert_rows(update.table, [(2, 1), (3, 3), (None, 4), (9, 9)])
    assert collect_row_counts(update.changes).keys() == {
        ((1, 2), (2, 1)),
        ((3, 3), (3, 3)),
    }


def test_delete_keeps_rows_where_condition_is_null(table):
    deletion = mutations.delete_where(
        table([(1,), (9,), (None,)], "a long"), F.col("a") < 5
    )
    assert_rows(deletion.table, [(9,), (None,)])
    assert_rows(deletion.changes, [((1,), None)])


def test_conform_to_schema_matches_columns_by_name(table):
    schema = StructType.fromDDL("a long, b string, c date")
    assert_rows(
        mutations.conform_to_schema(table([("x", "7")], "b string, a string"), schema),
        [(7, "x", None)],
    )
    with pytest.raises(ValueError, match="no column z"):
        mutations.conform_to_schema(table([], "z long"), schema)


def test_add_column_rejects_duplicate_name(table):
    with pytest.raises(ValueError, match="already"):
        mutations.add_column(table([], "Price double"), "price", "double")


def test_first_failure_respects_rule_order_and_treats_null_as_passing(table):
    reason = constraints.first_failure(
        {"small": F.col("a") < 5, "odd": F.col("a") % 2 == 1}
    )
    df = table([(1,), (7,), (8,), (None,)], "a long").select("a", reason)
    assert_rows(df, [(1, "small"), (7, "odd"), (8, None), (None, None)])


@pytest.fixture
def people(table):
    # Synthetic names and email addresses.
    rows = [
        (1, "ann", 10, "a@b.c"),
        (2, "ann", 10, "nope"),
        (3, None, 99, None),
        (4, "😀😀", None, ""),
    ]
    return table(rows, "id long, name string, team long, email string")


@pytest.mark.parametrize(
    "run, violations, failed_ids",
    [
        (
            lambda df: constraints.check_not_null(df, "id", ["name", "email"]),
            [(3, "name"), (3, "email")],
            [3],
        ),
        (
            lambda df: constraints.check_primary_key(df, ["name", "team"]),
            [
                ("ann", 10, "repeated_key", 2),
                (None, 99, "null_key", 1),
                ("😀😀", None, "null_key", 1),
            ],
            [1, 2, 3, 4],
        ),
        (
            lambda df: constraints.check_foreign_key(
                df, "team", df.selectExpr("id * 10")
            ),
            [(99, 1)],
            [3],
        ),
        (
            lambda df: constraints.check_domains(
                df,
                "id",
                [
                    constraints.max_length("name", 2),
                    constraints.allowed_set("email", [""]),
                ],
            ),
            [
                (1, "name", "max_length", "ann"),
                (1, "email", "allowed_set", "a@b.c"),
                (2, "name", "max_length", "ann"),
                (2, "email", "allowed_set", "nope"),
            ],
            [1, 2],
        ),
        (
            lambda df: constraints.check_email(df, "id", "email"),
            [(2, "nope", "Invalid email address"), (4, "", "Invalid email address")],
            [2, 4],
        ),
    ],
    ids=["not_null", "primary_key", "foreign_key", "domains", "email"],
)
def test_check_reports_violations_and_splits_rows(people, run, violations, failed_ids):
    result = run(people)
    assert_rows(result.violations, violations)
    assert sorted(row.id for row in result.failed.collect()) == failed_ids
    assert collect_row_counts(result.passed) + collect_row_counts(
        result.failed
    ) == collect_row_counts(people)
