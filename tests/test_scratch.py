"""Tests for the storage format of materialized intermediate results."""

import pyarrow.parquet as pq

from bookwright.feeds.messages import decode
from bookwright.sources.scratch import materialize
from tests.rows import create_input_df, message


def test_price_levels_round_trip_without_dictionary_encoding(spark):
    rows = [
        message(seq, "depth", seq, u=seq, b=[["1.5", "2"]] * 20, a=[])
        for seq in range(50)
    ]
    decoded_df = decode(create_input_df(spark, "feed_messages", rows)).coalesce(1)
    materialized_df = materialize(decoded_df)
    (file_uri,) = materialized_df.inputFiles()
    columns = (
        pq.read_metadata(file_uri.removeprefix("file://"))
        .row_group(0)
        .to_dict()["columns"]
    )
    has_dictionary = {
        column["path_in_schema"]: column["has_dictionary_page"] for column in columns
    }
    assert (has_dictionary["ticker"], has_dictionary["depth.bids.list.element"]) == (
        True,
        False,
    )
    assert (
        materialized_df.orderBy("seq").collect() == decoded_df.orderBy("seq").collect()
    )
