"""Cluster minute bars into market regimes with k-means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.functions.amounts import BASIS_POINTS, safe_divide
from bookwright.market.bars import relative_range
from bookwright.operators.kmeans import fit_predict_clusters, standardise_features
from bookwright.sources.scratch import materialize


def cluster_regimes(bars: DataFrame, n_regimes: int = 4) -> DataFrame:
    """Cluster bars by trade count, price range and buy volume share. Regime ids are arbitrary."""
    features = {
        "activity": F.log("n_trades"),
        "price_range": F.log1p(BASIS_POINTS * relative_range()),
        "buy_share": safe_divide(F.col("buy_volume"), F.col("volume")),
    }
    bar_features = (
        bars.filter("open_px > 0 AND volume > 0")
        .withColumns(features)
        .select("ticker", "bar_start", *features)
    )
    minutes = materialize(bar_features)
    return minutes.withColumn(
        "regime",
        fit_predict_clusters(
            minutes, standardise_features(minutes, list(features)), n_regimes
        ),
    )
