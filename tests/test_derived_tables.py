"""Tests for the daily archive, trade tape repair, research table and daily load review, using handcrafted data."""

import json
import random

import pyarrow.dataset as ds
import pytest

from bookwright import cli
from bookwright.jobs import archive, collect, history_table, load, research, run_log
from bookwright.operators.intervals import keep_top_ranked_overlaps
from bookwright.sources.store import TableStore
from bookwright.sources.tables import read_tables
from tests.compare import assert_matches_sql
from tests.rows import (
    timestamp_at,
    message,
    epoch_millis,
    snapshot_row,
    update,
    values,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def _count_rows_on_disk(folder) -> int:
    return ds.dataset(folder).count_rows()


def test_top_ranked_overlaps_match_brute_force(spark):
    rng = random.Random(7)
    min_long = -(2**63)
    max_long = 2**63 - 1
    starts = [(rng.choice("AB"), rng.randrange(-3000, 3000)) for _ in range(500)]
    intervals = [
        (key, low, low + rng.choice([-1, 0, 1, 2, 3, 7, 8, 30, 200]))
        for key, low in starts
    ]
    intervals += [
        ("C", max_long, max_long),
        ("C", min_long, min_long),
        ("C", min_long + 1, max_long - 1),
        ("C", 5, 5),
    ]
    intervals += [("D", min_long, max_long), ("D", 0, 0), ("D", None, 3)]
    ranked_rows = [(*interval, rank) for rank, interval in enumerate(intervals)]
    valid_rows = [row for row in ranked_rows if row[1] is not None and row[1] <= row[2]]
    outranked = {
        a[3]
        for a in valid_rows
        for b in valid_rows
        if a[0] == b[0] and b[3] < a[3] and a[1] <= b[2] and b[1] <= a[2]
    }
    intervals_df = spark.createDataFrame(
        ranked_rows, "key string, low bigint, high bigint, rank bigint"
    )
    top_ranked_df = keep_top_ranked_overlaps(
        intervals_df, intervals_df, ["key"], "low", "high", "rank"
    )
    assert values(top_ranked_df, "rank") == [
        (rank,) for rank in range(len(ranked_rows)) if rank not in outranked
    ]


def test_tape_repair_fills_each_gap_once_and_rerun_overwrites_output(spark, tmp_path):
    trades = [
        ("trade", {"t": trade_id, "q": "1"})
        for trade_id in (1, 2, 2, 4, 11, 20, 30, 31)
    ]
    # Cases: interior gap, overlap, leading gap, no remaining quantity, no gap, inverted range, no matching trades.
    ranges = [(1, 5, "7.00000001"), (5, 7, "3"), (10, 11, "2"), (20, 21, "1")]
    ranges += [(30, 31, "9"), (45, 40, "1"), (41, 43, "2")]
    aggregates = [
        ("aggTrade", {"a": a, "f": first, "l": last, "q": q})
        for a, (first, last, q) in enumerate(ranges)
    ]
    rows = [
        message(seq, feed, seq, p="2", m=True, **payload)
        for seq, (feed, payload) in enumerate(trades + aggregates * 2)
    ]
    data_dir = write_tables(tmp_path / "data", feed_messages=rows)
    target = tmp_path / "out"
    for _ in range(2):
        cli.main(["repair-tape", "--data", data_dir, "--target", str(target)])
    tape_df = TableStore(spark, str(target)).read(research.TAPE).drop("trade_date")
    filled_df = tape_df.filter("origin = 'aggregate'").selectExpr(
        "trade_id", "n_trades", "string(qx_00)"
    )
    assert values(filled_df) == [
        (3, 2, "4.00000001"),
        (10, 1, "1.00000000"),
        (41, 3, "2.00000000"),
    ]
    assert_matches_sql(tape_df, data_dir, "trade_tape_repair")
    assert _count_rows_on_disk(target / research.TAPE) == 10


def test_research_table_forward_fills_without_lookahead(spark, tmp_path):
    def funding_row(seq: int, seconds: int, mark_price: str) -> tuple:
        return (
            seq,
            "A",
            timestamp_at(seconds),
            json.dumps(
                {"Mark Price": mark_price, "Index Price": "1", "Funding Rate": "-0.1"}
            ),
        )

    order = {"S": "SELL", "p": "3", "q": "5", "z": "2", "T": epoch_millis(61)}
    data_dir = write_tables(
        tmp_path / "data",
        feed_messages=[
            message(1, "trade", 0, t=1, p="7", q="1", m=False),
            message(2, "trade", 30 * SECONDS_PER_DAY, t=2, p="8", q="1", m=True),
            *(message(seq, "forceOrder", 61, o=order) for seq in (3, 4)),
        ],
        funding_messages=[
            funding_row(1, -20 * SECONDS_PER_DAY, "1"),
            funding_row(2, 60, "2"),
            funding_row(3, 60, "3"),
        ],
        l2_updates=[
            update(1, "5", "1", -SECONDS_PER_DAY),
            update(2, "6", "1", -SECONDS_PER_DAY),
            *(update(3, px, "0", 60) for px in "56"),
        ],
    )
    cli.main(["research-table", "--data", data_dir, "--target", str(tmp_path / "out")])
    research_df = (
        TableStore(spark, str(tmp_path / "out"))
        .read(research.MINUTES)
        .drop("trade_date")
    )
    rows = values(
        research_df,
        "minute_start",
        "n_trades",
        "close_px",
        "bid_px",
        "mark_px",
        "liquidated_usd",
    )
    metrics_by_minute = {start: tuple(metrics) for start, *metrics in rows}
    assert len(rows) == 120
    assert [
        metrics_by_minute[timestamp_at(seconds)]
        for seconds in (-60, 0, 60, 30 * SECONDS_PER_DAY - 60)
    ] == [
        (0, None, 6, 1, 0),
        (1, 7, 6, 1, 0),
        (0, 7, None, 2, 6),
        (0, 7, None, 2, 0),
    ]
    assert_matches_sql(research_df, data_dir, "minute_research_table")


def test_archive_deduplicates_by_message_without_modifying_collector_store(
    spark, tmp_path
):
    rows = [
        message(1, "depth", 0, u=7, b=[["5", "1"], ["5", "1"]], a=[["6", "1"]]),
        message(2, "depth", 0, delay=SECONDS_PER_DAY, u=7, b=[["9", "9"]], a=[]),
        *(
            message(seq, "trade", 0, delay=seq * 3600, t=1, p=str(seq), q="1", m=True)
            for seq in (3, 4)
        ),
    ]
    data_dir = write_tables(tmp_path / "data", feed_messages=rows)
    target = tmp_path / "archive"
    inputs = read_tables(
        spark, data_dir, "feed_messages", "book_responses", "thresholds"
    )
    collector_store = collect.backfill(*inputs, str(tmp_path / "feeds"), "v")
    paths_before = sorted((tmp_path / "feeds").rglob("*"))
    for _ in range(2):
        cli.main(
            [
                "archive-feeds",
                "--collected",
                str(tmp_path / "feeds"),
                "--target",
                str(target),
            ]
        )
    archive_store = TableStore(spark, str(target))
    assert values(archive_store.read("depth").drop("receipt_date")) == values(
        collector_store.read("depth").filter("seq = 1")
    )
    assert [_count_rows_on_disk(target / feed) for feed in ("depth", "trade")] == [3, 1]
    assert_matches_sql(
        archive.compute_daily_counts(collector_store, archive_store),
        data_dir,
        "daily_feed_archive",
    )
    with pytest.raises(ValueError, match="target of its own"):
        archive.archive_feeds(collector_store, str(tmp_path / "feeds"))
    assert sorted((tmp_path / "feeds").rglob("*")) == paths_before


def test_days_load_chronologically_and_every_file_is_logged(spark, tmp_path):
    rows = [
        update(2, "5", "2", 0, "l2_c"),
        update(3, "5", "2", 1, "l2_c"),
        update(2, "5", "2", 0, "l2_b"),
        update(4, "6", "1", SECONDS_PER_DAY, "l2_b"),
        *[update(5, "5", "bad", 0, "l2_a")] * 2,
    ]
    target = str(tmp_path / "store")
    review_dir = str(tmp_path / "review")
    for tickers in ("A", "AB"):
        snapshots = [snapshot_row(1, "5", "1", ticker=ticker) for ticker in tickers]
        data_dir = write_tables(
            tmp_path / tickers, l2_snapshots=snapshots, l2_updates=rows
        )
        cli.main(["load-days", "--data", data_dir, "--target", target])
    cli.main(["review-files", "--target", target, "--output", review_dir])
    expected = [
        ("l2_a", 3, 0, 0, 0, 0, 1),
        ("l2_b", 2, 2, 1, 1, 0, 0),
        ("l2_c", 1, 2, 1, 1, 1, 0),
    ]
    assert values(spark.read.parquet(review_dir)) == expected

    store = TableStore(spark, target)
    log_df = run_log.read_log(spark, target)
    assert history_table.read(store).count() == store.read(load.SEEDS).count() + 2 == 4
    runs = values(
        run_log.build_run_report(log_df),
        "first_log_id",
        "n_files",
        "n_inserted",
        "n_errors",
        "finished",
    )
    seed_run = (0, 0, 0, True)
    assert [run[1:] for run in runs] == [
        seed_run,
        (1, 1, 0, True),
        (1, 1, 0, True),
        (1, 0, 1, True),
        seed_run,
    ]
    log_entries = values(log_df, "log_id", "message")
    assert len(dict(log_entries)) == len(log_entries)
    assert [message for _, message in log_entries[2:7]] == [
        "run started",
        "READING-IN: l2_c",
        "Processed lastupdateid 2: 1 rows inserted, 1 rows updated",
        "Processed lastupdateid 3: 0 rows inserted, 0 rows updated",
        "run finished",
    ]
