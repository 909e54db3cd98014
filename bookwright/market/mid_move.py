"""Predict the direction of the next mid-price move from top-of-book features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.book.quotes import is_uncrossed_quote
from bookwright.functions.amounts import clamp, safe_divide
from bookwright.operators.sequences import (
    accumulate,
    id_ordering,
    last_known,
    next_known,
    previous,
)
from bookwright.sources.scratch import materialize

# All features are in [-1, 1] regardless of price and lot size, so a single model works for every ticker.
FEATURES = (
    "imbalance",
    "imbalance_cubed",
    "imbalance_change",
    "last_move",
    "fresh_move",
)

# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 15.0


def build_examples(quotes: DataFrame) -> DataFrame:
    """Build the ``went_up`` label and lookahead-free features for uncrossed quotes with a later mid-price move."""
    bid_qty = F.col("bid_qty")
    ask_qty = F.col("ask_qty")
    imbalance = F.col("imbalance")
    ordering = id_ordering(["ticker"], "lastupdateid")
    uncrossed_quotes = quotes.filter(is_uncrossed_quote()).select(
        "ticker",
        "lastupdateid",
        F.to_date("ts_e").alias("day"),
        (F.col("bid_px") + F.col("ask_px")).alias("twice_mid"),
        safe_divide(bid_qty - ask_qty, bid_qty + ask_qty).alias("imbalance"),
    )
    with_moves = accumulate(
        materialize(uncrossed_quotes),
        ordering,
        mid_before=previous("twice_mid"),
        imbalance_before=previous(imbalance),
    ).withColumn(
        "move", F.nullifzero(F.signum(F.col("twice_mid") - F.col("mid_before")))
    )
    labelled = accumulate(
        materialize(with_moves),
        ordering,
        last_move=last_known("move"),
        next_move=next_known("move"),
    )
    return labelled.filter(F.isnotnull("next_move")).select(
        "ticker",
        "lastupdateid",
        "day",
        (F.col("next_move") > 0).alias("went_up"),
        imbalance,
        F.pow(imbalance, 3).alias("imbalance_cubed"),
        F.zeroifnull((imbalance - F.col("imbalance_before")) / 2).alias(
            "imbalance_change"
        ),
        F.zeroifnull("last_move").alias("last_move"),
        F.zeroifnull("move").alias("fresh_move"),
    )


def fit_logistic_regression(training: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression. Requires both classes."""
    vectors = training.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("went_up").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-6).fit(vectors)
    # Round the coefficients so that results are reproducible regardless of floating-point summation order.
    weighted_features = (
        F.col(name) * round(float(weight), 5)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    log_odds = sum(weighted_features, F.lit(round(model.intercept, 5)))
    return 1 / (1 + F.exp(-clamp(log_odds, _MAX_LOG_ODDS)))


def score_last_day(quotes: DataFrame) -> DataFrame:
    """Train on all days but the last, and predict ``p_up`` for each example in the held-out last day."""
    labelled = materialize(build_examples(quotes))
    class_date_ranges = (
        labelled.groupBy("went_up")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .collect()
    )
    last_day = max((row.last for row in class_date_ranges), default=None)
    is_test = F.col("day") == F.lit(last_day)
    can_train = len(class_date_ranges) == 2 and all(
        row.first < last_day for row in class_date_ranges
    )
    p_up = (
        fit_logistic_regression(labelled.filter(~is_test)) if can_train else F.lit(0.5)
    )
    return labelled.filter(is_test).select(
        "ticker", "lastupdateid", "went_up", p_up.alias("p_up")
    )
