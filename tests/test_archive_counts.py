"""Tests for message deduplication and daily row counts in the archive."""

from bookwright.jobs import archive, collect
from tests.compare import get_executed_plan
from tests.rows import create_input_df, message, values


def test_ranks_only_duplicate_messages_and_counts_without_sorting(
    spark, tmp_path, monkeypatch
):
    ranked_seqs = []
    original_first_per_key = archive.first_per_key

    def spy_first_per_key(df, *args):
        ranked_seqs.extend(values(df, "seq"))
        return original_first_per_key(df, *args)

    monkeypatch.setattr(archive, "first_per_key", spy_first_per_key)
    deliveries = [(1, 0, 7), (2, 1, 8), (3, 4000, 7), (4, 4001, 9)]
    trades = [
        message(seq, "trade", seconds, t=trade_id, p="1", q="2", m=True)
        for seq, seconds, trade_id in deliveries
    ]
    inputs = (
        create_input_df(spark, "feed_messages", trades),
        create_input_df(spark, "book_responses", []),
        create_input_df(spark, "thresholds", []),
    )
    collected = collect.backfill(*inputs, str(tmp_path / "collected"), "v1")
    counts_df = archive.compute_daily_counts(
        collected, archive.archive_feeds(collected, str(tmp_path / "archive"))
    )
    assert values(
        counts_df, "n_rows", "n_batches", "n_kept", "first_seq", "last_seq"
    ) == [(4, 2, 3, 1, 4)]
    assert ranked_seqs == [(1,), (3,)]
    plan = get_executed_plan(counts_df)
    assert "ObjectHashAggregate" not in plan and "Sort" not in plan
