"""Compute return correlations and cluster correlated tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.amounts import relative_change
from bookwright.market.bars import with_previous_close
from bookwright.operators.components import connected_components
from bookwright.operators.correlation import pairwise_correlations
from bookwright.sources.scratch import materialize


def return_correlations(
    bars: DataFrame, min_minutes: int = 3, min_correlation: float | None = None
) -> DataFrame:
    """Correlate one-minute returns for each ticker pair with at least ``min_minutes`` overlapping observations.

    If ``min_correlation`` is set, pairs below it are pruned before any rows are generated for them.
    """
    returns = with_previous_close(bars).select(
        F.col("ticker").alias("series"),
        F.col("bar_start").alias("time"),
        relative_change(F.col("close_px"), F.col("previous_close")).alias("value"),
    )
    pairs = pairwise_correlations(
        returns, min_shared=min_minutes, min_correlation=min_correlation
    )
    return pairs.withColumnsRenamed(
        {"a": "ticker_a", "b": "ticker_b", "n": "n_minutes"}
    )


def ticker_clusters(
    bars: DataFrame, min_minutes: int = 20, min_correlation: float = 0.5
) -> DataFrame:
    """Cluster tickers into the connected components of the return correlation graph."""
    closes = materialize(bars.select("ticker", "bar_start", "close_px"))
    correlated_pairs = return_correlations(closes, min_minutes, min_correlation)
    edges = materialize(
        correlated_pairs.select(
            F.col("ticker_a").alias("a"), F.col("ticker_b").alias("b")
        )
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    clusters = connected_components(
        closes.select(F.col("ticker").alias("node")).distinct(), edges
    )
    return clusters.join(degrees, "node", "left").select(
        F.col("node").alias("ticker"),
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
        F.zeroifnull("count").alias("n_links"),
    )
