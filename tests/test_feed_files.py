"""Tests for exporting and importing the collector's Feather files. Invalid files and rows are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import feather

from bookwright import cli
from bookwright.jobs import feed_files, run_log
from bookwright.sources.store import TableStore
from tests.rows import (
    timestamp_at,
    to_feather_bytes,
    message,
    epoch_millis,
    values,
    write_tables,
)

BOOK_RESPONSE = '{"lastUpdateId":5,"asks":[["11","1"]],"bids":[["10.50","2"]]}'
LIQUIDATION_ORDER = {
    "S": "SELL",
    "p": "10",
    "q": "9",
    "z": "4.0",
    "T": epoch_millis(0),
    "o": "LIMIT",
    "ap": "9.9",
    "X": "FILLED",
}
MESSAGES = [
    message(2, "depth", 1, u=8, b=[["7", "1"]], a=[]),
    message(1, "depth", 2, u=7, a=[["6", "1"]], b=[["5.0", "1"], ["4", "0"]]),
    message(3, "depth", 3, ticker="a", u=1, b=[["1", "1"]], a=[]),
    message(4, "depth", 40, u=9, b=[], a=[]),
    message(5, "trade", 700, t=1, p="2.50", q="2", m=True),
    message(6, "aggTrade", 0, a=3, p="100.0", q="1", m=False),
    message(
        7,
        "kline",
        0,
        k={
            "t": epoch_millis(0),
            "T": epoch_millis(59.999),
            "i": "1m",
            **dict(zip("ohlcv", "23145")),
        },
    ),
    message(8, "forceOrder", 0, o=LIQUIDATION_ORDER),
]


def test_feed_files_round_trip_with_collector_names_and_schemas(
    spark, tmp_path, capsys
):
    responses = [
        (seq, "A", timestamp_at(1.5), "rest", 200, BOOK_RESPONSE) for seq in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        feed_messages=MESSAGES,
        book_responses=responses,
        thresholds=[("A", 100)],
    )
    export_dir = str(tmp_path / "export")
    import_dir = str(tmp_path / "tables")
    for _ in range(2):
        cli.main(
            [
                "export-feeds",
                "--data",
                data_dir,
                "--target",
                export_dir,
                "--version",
                "v_1",
                "--batch-seconds",
                "30",
            ]
        )
    folder = Path(capsys.readouterr().out.split()[-1].removeprefix("file:"))
    files = {
        path.stem: feather.read_table(path) for path in folder.parent.rglob("*.feather")
    }
    assert len(list(folder.parent.rglob("*.feather"))) == len(files) == 8

    depth = files["depth_a_20241103_0550_v-1_30_41"].to_pydict()
    assert list(zip(depth["Side"], depth["Price"])) == [
        ("BID", "5.0"),
        ("BID", "4"),
        ("ASK", "6"),
        ("BID", "7"),
    ]
    assert files["depth_a_20241103_0550_v-1_30_61"]["Ticker"].to_pylist() == ["a"]
    assert (
        files["order_book_a_20241103_0550_v-1_01_2"]["ts_p_est"].to_pylist()
        == ["2024-11-03 01:50:01,500"] * 2
    )
    assert files["aggTrade_a_20241103_0550_v-1_30_41"]["Price"].to_pylist() == ["100.0"]
    assert files["forceOrder_a_20241103_0550_v-1_30_41"].to_pylist() == [
        {
            "Ticker": "A",
            "Side": "SELL",
            "Price": 10.0,
            "Quantity": 9.0,
            "LastUpdateId": epoch_millis(0),
            "Val_USD": 40.0,
        }
        | {"o": "LIMIT", "f": None, "ap": "9.9", "X": "FILLED", "l": None, "z": "4.0"}
        | {
            "ts_p_est": "2024-11-03 01:50:00.250000",
            "ts_e_est": "2024-11-03 01:50:00.000000",
        }
    ]
    log_messages = set(
        values(
            run_log.read_log(spark, export_dir).filter("source_file IS NOT NULL"),
            "message",
        )
    )
    assert log_messages == {
        (f"Wrote {len(table)} rows to {stem}.feather",) for stem, table in files.items()
    }

    trade_table = files["trade_a_20241103_0602_v-1_00_41"]
    invalid_rows = [
        trade_table.to_pylist()[0] | override
        for override in ({"Price": "1e3"}, {"ts_e_est": "soon"}, {"Ticker": None})
    ]
    (folder / "kline_a_1.feather").write_bytes(to_feather_bytes(trade_table))
    cli.main(
        [
            "import-feeds",
            "--folder",
            str(folder),
            "--target",
            import_dir,
            "--ticker",
            "A",
        ]
    )
    (folder / "trade_b_1.feather").write_bytes(
        to_feather_bytes(pa.Table.from_pylist(invalid_rows, trade_table.schema))
    )
    cli.main(["import-feeds", "--folder", str(folder), "--target", import_dir])

    store = TableStore(spark, import_dir)
    assert values(
        feed_files.compute_imported_totals(store).groupBy().sum("n_rows")
    ) == [(sum(map(len, files.values())),)]
    earlier_ts = timestamp_at(700) - timedelta(hours=1)
    assert values(store.read("trade"), "price", "px_00", "ts_e", "is_ambiguous") == [
        ("2.50", 2.5, earlier_ts, True)
    ]
    assert values(store.read("order_book").select("ts_p").distinct()) == [
        (timestamp_at(1.5),)
    ]
    assert values(store.read(feed_files.REJECTED_ROWS), "reason") == [
        ("bad_amount",),
        ("bad_time",),
        ("null_value",),
    ]
    errors_df = run_log.read_log(spark, import_dir).filter("log_level = 'ERROR'")
    assert (
        values(errors_df, "message")
        == [("Skipped kline_a_1.feather: Column open is missing",)] * 2
    )
