"""Test data skipping: selective price lookups scan a fraction of a table, and results are exact for any list size."""

import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.book.watch import LevelWatchList, trace_stored_levels, parse_watch_list
from bookwright.functions.amounts import is_amount
from bookwright.functions.times import open_end
from bookwright.jobs import history_table
from bookwright.sources.scratch import materialize
from bookwright.sources.skipping import KeyFilter
from bookwright.sources.store import TableStore
from tests.compare import get_executed_plan
from tests.rows import create_input_df, update, values

N_VERSIONS = 1_200_000
WATCHED_LEVELS = [
    ("T1", None, "17.0"),
    ("T1", "ask", "0950"),
    ("T4", "BID", "90000"),
    ("T9", None, "1"),
]


def _create_watch(spark, entries: list[tuple]) -> LevelWatchList:
    return LevelWatchList(
        materialize(parse_watch_list(create_input_df(spark, "watch_levels", entries)))
    )


def _count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows its file scans output after Parquet data skipping."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TableStore:
    """Create a stored history with six tickers, 100,000 prices per ticker and two versions per price."""
    versions_df = spark.range(N_VERSIONS, numPartitions=3).select(
        F.expr("'T' || id DIV 200000 AS ticker"),
        F.lit("BID").alias("side"),
        F.expr("CAST(id DIV 2 % 100000 AS decimal(18,8)) AS px_00"),
        F.col("id").alias("lastupdateid"),
        F.lit(1).cast("decimal(18,8)").alias("qx_00"),
        F.timestamp_seconds("id").alias("scd_from_date"),
        F.when(F.col("id") % 2 == 0, F.timestamp_seconds(F.col("id") + 1))
        .otherwise(open_end())
        .alias("scd_to_date"),
    )
    return history_table.store_history(
        versions_df, str(tmp_path_factory.mktemp("history"))
    )


def test_history_lookup_uses_partition_pruning_page_skipping_and_bloom_filters(
    spark, store
):
    history_df = history_table.read(store)
    store_dir = store.folder.path.removeprefix("file:")
    matched_df = _create_watch(spark, WATCHED_LEVELS).typed_rows(history_df)
    assert values(matched_df, "ticker", "px_00") == [
        ("T1", 17),
        ("T1", 17),
        ("T4", 90_000),
        ("T4", 90_000),
    ]
    assert _count_scanned_rows(matched_df) < N_VERSIONS / 10
    plan = get_executed_plan(matched_df)
    assert re.search(r"PartitionFilters: \[[^\]]*ticker", plan) and re.search(
        r"PushedFilters: .*In\(px_00", plan
    )

    # Min/max statistics cannot exclude this price because it lies between two stored prices.
    assert (
        _count_scanned_rows(
            _create_watch(spark, [("T1", None, "17.5")]).typed_rows(history_df)
        )
        < 10
    )
    column_chunks = duckdb.sql(
        f"FROM parquet_metadata('{store_dir}/*_history/**/*.parquet') WHERE path_in_schema = 'px_00'"
    )
    assert column_chunks.aggregate(
        "bool_and(bloom_filter_offset IS NOT NULL)"
    ).fetchall() == [(True,)]
    book_df = (
        history_df.withColumnRenamed("scd_from_date", "ts_e")
        .drop("scd_to_date")
        .limit(0)
    )
    assert (
        trace_stored_levels(
            book_df, history_df, create_input_df(spark, "watch_levels", WATCHED_LEVELS)
        ).count()
        == 4
    )


def test_pushed_filter_matches_raw_prices_in_every_format(spark):
    price_variants = [
        "10",
        "10.0",
        "10.00000000",
        "010",
        "0000000010.000",
        "0.5",
        "00.50",
        "0",
        "0.00000001",
    ]
    other_prices = ["100", "1", "10.01", "0.05", "1e1", "10.", None]
    updates_df = materialize(
        create_input_df(
            spark,
            "l2_updates",
            [
                update(1, price, "1", side="Bid")
                for price in price_variants + other_prices
            ],
        )
    )
    matched_df = _create_watch(
        spark, [("A", None, price) for price in ("10.00", "0.5", "00", "0.00000001")]
    ).raw_rows(updates_df)
    assert values(matched_df.filter(is_amount(F.col("price"))), "price") == [
        (price,) for price in sorted(price_variants)
    ]
    assert re.search(r"PushedFilters: .*In\(price", get_executed_plan(matched_df))


@pytest.mark.parametrize(
    ("max_keys", "most_passing"), [(500, 200), (60, 1000), (10, 2000)]
)
def test_key_filter_loses_selectivity_above_max_keys_without_false_negatives(
    spark, max_keys, most_passing
):
    df = spark.range(2000).selectExpr(
        "string(id % 100) AS ticker", "id DIV 100 AS price", "id"
    )
    keys_df = df.filter("id % 100 < 50 AND price IN (id % 10, 10 + id % 10)")
    filtered_df = df.filter(
        KeyFilter(keys_df, "ticker", "price", max_keys).by_both_keys(
            F.col("price").isin
        )
    )
    assert (
        keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() == most_passing
    )


def test_large_watch_list_returns_exact_matches(spark):
    df = spark.range(3000).selectExpr(
        "'A' AS ticker", "'BID' AS side", "CAST(id AS decimal(18,8)) AS px_00"
    )
    matched_df = _create_watch(
        spark, [("A", None, str(price)) for price in range(0, 3000, 3)]
    ).typed_rows(df)
    assert values(matched_df, "px_00") == [
        (Decimal(price),) for price in range(0, 3000, 3)
    ]


def test_lookup_of_many_consecutive_prices_uses_range_filters(spark, store):
    levels = [
        (f"T{ticker}", 40_000 + offset) for ticker in range(6) for offset in range(200)
    ]
    levels += [("T0", 0), ("T5", 99_999)]
    watch_list = _create_watch(
        spark, [(ticker, "BID", str(price)) for ticker, price in levels]
    )
    matched_df = watch_list.typed_rows(history_table.read(store))
    assert values(matched_df, "ticker", "px_00") == sorted(levels * 2)
    assert _count_scanned_rows(matched_df) < N_VERSIONS / 5


@pytest.mark.parametrize(("max_keys", "n_passing"), [(2, 2 * 9020), (10, 2 * 42)])
def test_range_filters_cover_all_keys_and_exclude_large_gaps(
    spark, max_keys, n_passing
):
    columns = (
        "string(id % 3) AS ticker",
        "id DIV 3 AS step",
        "CAST(id DIV 3 * 0.00000001 AS decimal(18,8)) AS price",
    )
    df = spark.range(30_000).selectExpr(*columns)
    keys_df = df.filter(
        "ticker < '2' AND (step < 2 OR step BETWEEN 500 AND 519 OR step BETWEEN 9000 AND 9019)"
    )
    filtered_df = df.filter(
        KeyFilter(keys_df, "ticker", "price", max_keys).by_keys_or_ranges(
            F.col("price").isin
        )
    )
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() == n_passing
