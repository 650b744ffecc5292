import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    expr,
    spark_partition_id,
    struct,
)

from tests.builders import make_dimensions, make_sale
from tests.comparison import get_final_plan, rows
from tillhouse.operators.constraints import (
    ConstraintViolation,
    raise_on_violations,
    count_duplicate_keys,
    violations,
)
from tillhouse.operators.labels import normalize_labels, vocabulary
from tillhouse.operators.lookup import KeyDistribution, lookup, mark_orphans
from tillhouse.operators.merge import add_totals, first_per_key, overwrite_columns
from tillhouse.operators.numbering import assign_row_numbers
from tillhouse.operators.periods import with_streak_ids
from tillhouse.operators.ranking import with_descending_cumulative_sums, dense_rank_by
from tillhouse.schema import FACT_SALES
from tillhouse.session import create_literal_dataframe
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.sources.size import get_source_bytes

ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Yield a skewed DataFrame: 50% of rows have key 1, 25% have a null key, and other keys have three rows each."""
    key = expr(
        "CASE id % 4 WHEN 2 THEN NULL WHEN 3 THEN id div 12 + 2 ELSE 1 END"
    ).alias("key")
    with ScratchSpace(spark) as scratch:
        yield scratch.store(spark.range(0, ROW_COUNT, 1, 32).select("id", key))


@pytest.fixture
def names(spark):
    return spark.range(1, 9_000).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.fixture
def many_tasks(configure, no_broadcast):
    """Use 32 shuffle partitions and disable AQE so they are not coalesced or split."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.files.maxPartitionBytes", 2**20)


def max_partition_rows(df: DataFrame) -> int:
    partition_stats_df = (
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max(struct("*")))
    )
    return max(row[1] for row in partition_stats_df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_salts_hot_keys_without_changing_result(skewed, names, many_tasks, how):
    unsalted_df = skewed.join(names, "key", how)
    salted_df = lookup(skewed, names, "key", how)
    assert rows(salted_df) == rows(unsalted_df)
    assert (
        max_partition_rows(unsalted_df) >= ROW_COUNT / 2
        and max_partition_rows(salted_df) < ROW_COUNT / 8
    )


def test_lookup_broadcasts_table_only_within_threshold(skewed, names, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", get_source_bytes(names))
    assert "Exchange hashpartitioning" not in get_final_plan(
        lookup(skewed, names, "key")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 1_000)
    assert "SortMergeJoin" in get_final_plan(lookup(skewed, names, "key"))


def test_small_batch_lookup_does_not_shuffle_large_table(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1_000)
    result_df = lookup(
        create_literal_dataframe(spark, zip([3, 3, -1, None]), "id long"),
        skewed,
        "id",
        "left",
    )
    assert rows(result_df) == [(None, None), (-1, None), (3, 2), (3, 2)]
    assert "Exchange hashpartitioning" not in get_final_plan(result_df)


def test_medium_batch_lookup_matches_plain_join_without_semi_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 4_000)
    lookup_df = spark.range(100_000).selectExpr("id AS key", "id * 2 AS double")
    batch_df = spark.range(-50, 950).selectExpr("int(nullif(id, 0) * 7) AS key")
    result_df = lookup(batch_df, lookup_df, "key", "left")
    assert rows(result_df) == rows(batch_df.join(lookup_df, "key", "left"))
    assert "LeftSemi" not in get_final_plan(result_df)


def test_lookup_uses_runtime_bloom_filter_without_losing_matches(
    spark, skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 4_000)
    configure(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    result_df = lookup(spark.range(2_000).filter("id % 4 = 1"), skewed, "id", "left")
    assert rows(result_df) == [(n, 1) for n in range(1, 2_000, 4)]
    plan = get_final_plan(result_df)
    assert "might_contain" in plan and "LeftSemi" not in plan


@pytest.mark.parametrize("threshold", [2**20, 50_000, -1])
def test_mark_orphans_is_independent_of_broadcast_threshold(
    skewed, names, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    marked_df = mark_orphans(skewed, names, "key", "is_orphan", skewed)
    assert rows(marked_df, "id", "is_orphan") == rows(
        skewed.selectExpr("id", "key IS NULL OR key >= 9000")
    )


@pytest.mark.parametrize("keep", ["true", "key IS NULL OR key > 1", "key > 1"])
def test_mark_first_flags_one_row_per_key_with_balanced_partitions(
    skewed, many_tasks, keep
):
    input_df = skewed.filter(keep)
    marked_df = KeyDistribution(input_df, "key").mark_first(
        input_df, [desc("id")], "first"
    )
    assert rows(marked_df.filter("first"), "key", "id") == rows(
        input_df.dropna().groupBy("key").agg(F.max("id"))
    )
    assert (
        marked_df.count() == input_df.count()
        and max_partition_rows(marked_df) < ROW_COUNT / 8
    )


def test_mark_first_flags_one_row_among_exact_duplicates(skewed, many_tasks):
    duplicates_df = skewed.filter("key = 1").select("key")
    marked_df = KeyDistribution(duplicates_df, "key").mark_first(
        duplicates_df, ["key"], "first"
    )
    assert (
        marked_df.filter("first").count() == 1
        and max_partition_rows(marked_df) < ROW_COUNT / 8
    )


def test_first_per_key_deduplicates_before_shuffle(skewed):
    deduplicated_df = first_per_key(skewed, ["key"], ["id"])
    assert rows(deduplicated_df, "key", "id") == rows(
        skewed.groupBy("key").agg(F.min("id"))
    )
    assert "row_number(), 1, Partial" in get_final_plan(deduplicated_df)


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark, many_tasks):
    ids = [f"{random.Random(n).choice('aé𝒳Z')}{n}" for n in range(500)]
    numbered_df = assign_row_numbers(
        create_literal_dataframe(spark, zip(ids), "id string"), ["id"], "n", after=40
    )
    assert rows(numbered_df, "n", "id") == list(enumerate(sorted(ids), start=41))


@pytest.fixture
def amounts(spark):
    rng = random.Random(3)
    values = [
        Decimal(rng.randint(-(10**digits), 10**digits)) / 100
        for digits in range(1, 19)
        for _ in range(60)
    ]
    adjacent_values = [Decimal(10**17) + Decimal(n) / 100 for n in range(5)]
    return create_literal_dataframe(
        spark,
        enumerate(values + adjacent_values * 2 + [None, None]),
        "id int, v decimal(22,2)",
    )


def test_dense_rank_matches_global_window(amounts):
    expected_df = amounts.withColumn(
        "rank", dense_rank().over(Window.orderBy(desc_nulls_last("v")))
    )
    assert rows(dense_rank_by(amounts, "v", "rank")) == rows(expected_df)


def test_cumulative_sums_match_global_window(amounts):
    non_null_df = amounts.dropna()
    inclusive_sum = F.sum("v").over(Window.orderBy(desc("v"))).alias("through")
    exclusive_sum = (inclusive_sum - F.sum("v").over(Window.partitionBy("v"))).alias(
        "above"
    )
    expected_df = non_null_df.select(
        "id",
        exclusive_sum,
        inclusive_sum,
        F.sum("v").over(Window.partitionBy()).alias("overall"),
    )
    assert rows(
        with_descending_cumulative_sums(non_null_df, "v"), *expected_df.columns
    ) == rows(expected_df)


def test_dense_rank_uses_skew_join_for_tied_rows(skewed, configure, no_broadcast):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    assert "skew=true" in get_final_plan(dense_rank_by(skewed, "key", "rank"))


def test_only_listed_columns_are_overwritten_even_with_null(spark):
    existing_df = create_literal_dataframe(
        spark, [(1, "a", "x"), (2, "b", "y")], "k int, listed string, other string"
    )
    updates_df = create_literal_dataframe(
        spark, [(1, None, "changed"), (3, "c", "z")], existing_df.schema
    )
    assert rows(overwrite_columns(existing_df, updates_df, "k", ["listed"])) == [
        (1, None, "x"),
        (2, "b", "y"),
    ]


def test_add_totals_preserves_column_types(spark):
    existing_df = create_literal_dataframe(
        spark, [("a", Decimal(1)), (None, Decimal(2))], "k string, v decimal(22,2)"
    )
    totals_df = add_totals(existing_df, existing_df.filter("k IS NULL"), ["k"])
    assert totals_df.dtypes == existing_df.dtypes and rows(totals_df) == [
        (None, "4.00"),
        ("a", "1.00"),
    ]


def test_recurring_value_starts_new_streak(spark):
    series_df = create_literal_dataframe(
        spark, [(1, n, v) for n, v in enumerate("aabba")], "k int, n int, v string"
    )
    streaks_df = with_streak_ids(series_df, ["k"], ["n"], "v")
    assert [streak_id for _, streak_id in rows(streaks_df, "n", "stretch")] == [
        1,
        1,
        2,
        2,
        3,
    ]


def test_labels_normalize_to_min_existing_spelling_falling_back_to_min_incoming(spark):
    existing_df = create_literal_dataframe(
        spark, [("web ", "APP"), ("Web ", None)], "a string, b string"
    )
    incoming_rows = [(1, "WEB", "web"), (2, "app", None), (3, "App", "app")]
    incoming_df = create_literal_dataframe(
        spark, incoming_rows, "n int, a string, b string"
    )
    normalized_df = normalize_labels(
        incoming_df, vocabulary(existing_df, incoming_df, ["a", "b"]), ["a", "b"]
    )
    assert rows(normalized_df, "n", "a", "b") == [
        (1, "Web ", "web"),
        (2, "App", None),
        (3, "App", "APP"),
    ]


def test_detects_violations_of_every_constraint_type(snapshot_of):
    invalid_sales = [
        make_sale(1),
        make_sale(1, sale_id="x" * 21),
        make_sale(2, sale_id="t1 "),
        make_sale(3, channel=None, store_key=9),
    ]
    tables = snapshot_of(**make_dimensions(), fact_sales=invalid_sales)
    violations_df = violations(tables["fact_sales"], FACT_SALES, tables)
    assert rows(violations_df) == [
        ("foreign_key", "store_key", 1),
        ("max_length", "sale_id", 1),
        ("not_null", "channel", 1),
        ("primary_key", "sale_key", 2),
        ("unique", "sale_id", 2),
    ]
    with pytest.raises(ConstraintViolation, match="2 rows break unique on sale_id"):
        raise_on_violations(violations_df, FACT_SALES)


def test_count_duplicate_keys_scales_partitions_to_row_count_before_aggregating(
    skewed, no_broadcast, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.grouping.ROWS_PER_TASK", ROW_COUNT // 40)
    sale_id = expr("if(id < 3, 't7 ', 'T' || id)").alias("sale_id")
    violations_df = count_duplicate_keys(
        skewed.select(col("key").alias("sale_key"), sale_id), FACT_SALES
    )
    count_after_shuffle_pattern = r"partial_count.*\n.*ShuffleQueryStage.*\n.*hashpartitioning\(value#\w+, (?:(_salt)#\w+, )?(\d+)\)"
    num_partitions = str(max(40, skewed.sparkSession.sparkContext.defaultParallelism))
    plan = get_final_plan(violations_df)
    assert re.findall(count_after_shuffle_pattern, plan) == [
        ("_salt", num_partitions),
        ("", num_partitions),
    ]
    assert plan.count("partial_count") == 2
    assert rows(violations_df) == [
        ("primary_key", "sale_key", ROW_COUNT * 3 // 4),
        ("unique", "sale_id", 4),
    ]
