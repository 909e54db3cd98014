"""Tests for reconciling a stored history with the authoritative history and applying corrections."""

from bookwright.book import history
from bookwright.book.history import HISTORY_COLUMNS
from bookwright.jobs import history_table
from bookwright.session import configure
from tests.compare import get_executed_plan
from tests.rows import create_input_df, update, values


def _build_history(spark, quantities: dict[int, str]):
    rows = [
        update(update_id, "10", quantity, update_id)
        for update_id, quantity in quantities.items()
    ]
    ticker_b_rows = [
        update(1, "10", "1", 1, ticker="B"),
        update(2, "10", "2", 2, ticker="B"),
    ]
    return history.rebuild_history(
        create_input_df(spark, "l2_snapshots", []),
        create_input_df(spark, "l2_updates", rows + ticker_b_rows),
    )


def test_repair_applies_corrections_without_rejoining_history(
    spark, tmp_path, monkeypatch
):
    plans = []
    apply_corrections = history.apply_corrections

    def spy_apply_corrections(*dfs):
        plans.append(get_executed_plan(apply_corrections(*dfs)))
        return apply_corrections(*dfs)

    monkeypatch.setattr(history, "apply_corrections", spy_apply_corrections)
    expected_df = _build_history(configure(spark), {1: "4", 2: "5", 3: "6", 4: "6"})
    store = history_table.store_history(
        _build_history(spark, {1: "4", 2: "5", 4: "6"}), str(tmp_path)
    )
    changes_df = history_table.repair(store, expected_df)
    assert values(changes_df, "lastupdateid", "change_type") == [
        (2, "update"),
        (3, "insert"),
        (4, "delete"),
    ]
    assert values(history_table.read(store)) == values(expected_df, *HISTORY_COLUMNS)
    (plan,) = plans
    assert "LeftAnti" not in plan and "Exchange hashpartitioning" not in plan
