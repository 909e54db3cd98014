"""A quality classifier trained on trusted documents and the unlabelled corpus, without negative examples.

The score depends only on the text: its structural signals, and how many of its words and letter trigrams are rare in a
bounded sample of the trusted documents (`ngrams`). The rest of training uses every document. One aggregation builds a
histogram per signal, which is discretised into the levels that best separate trusted documents from the corpus.
A second counts the documents in each combination of levels. The risk depends only on these counts, and there are at
most 2^23 of them regardless of corpus size. Scoring is a column expression.

The model can only learn low-quality patterns that are common in the corpus, so an extra term flags a text as an outlier
if any signal is far outside the trusted range. Its prior weight reflects the low probability that a good document is
such an outlier.
"""

import warnings
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.checks import all_of
from bookwright.llm.batches import with_temp_column
from bookwright.llm.joins import join_results, document_key, split_by_bloom_filter
from bookwright.llm.ngrams import Vocabulary, learn_vocabulary
from bookwright.llm.positive_unlabelled import Grid, estimate_prior, minimise_risk
from bookwright.llm.text_statistics import measure, quality_signals, text_statistics
from bookwright.sources.scratch import materialize

MIN_SCORE = 0.7

_LEVELS = 4
# These signals have only two levels. A pseudocount of common n-grams keeps a few words from making the ratio extreme.
_NGRAM_SIGNALS = {
    "rare_words": ("n_rare_words", "n_words", 10),
    "rare_trigrams": ("n_rare_trigrams", "word_chars", 50),
}
# Histogram bins grow geometrically from this value, so each signal has at most a few hundred bins.
_SMALLEST_SIGNAL = 2**-10
_BINS_PER_DOUBLING = 8
# Splits with a log-likelihood gain below this threshold are treated as noise.
_MIN_SPLIT_GAIN = 5.0
# Outliers lie outside the trusted range by a factor of two. The factor widens below about this many trusted documents.
_MIN_SUPPORT = 30
# The trusted range extends up to at least this bin (a ratio of about 5%), even if no trusted document reaches it.
_HARMLESS_BIN = 45


@dataclass(frozen=True)
class Levels:
    """Per-signal discretisation: the bins at which a new level starts, and the inclusive range of non-outlier bins."""

    cuts: dict[str, list[int]]
    fences: dict[str, tuple[int, int]]

    def of(self, bins: dict[str, Column]) -> list[Column]:
        """Return the level of each signal, followed by a flag that is 1 if any signal is an outlier and 0 otherwise."""
        levels = [
            sum(((bins[name] >= cut).cast("int") for cut in cuts), F.lit(0))
            for name, cuts in self.cuts.items()
        ]
        return [
            *levels,
            (
                ~all_of(
                    bins[name].between(*bounds) for name, bounds in self.fences.items()
                )
            ).cast("int"),
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, with ``weights`` for each of the ``levels`` and the estimated class ``prior``."""

    vocabulary: Vocabulary
    levels: Levels
    weights: list[list[float]]
    prior: float

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is good, given its `text_statistics` under the model's vocabulary."""
        if not self.weights:
            return F.lit(1.0)
        margin = sum(
            F.lit(weights)[level]
            for weights, level in zip(self.weights, self.levels.of(_bins(statistics)))
        )
        return 1 / (1 + F.exp(-margin))


def fit_and_score(
    documents: DataFrame, trusted: DataFrame, prior: float | None = None
) -> tuple[QualityModel, DataFrame]:
    """Fit a model on a corpus and its trusted ``doc_id`` values, computing each text's statistics only once.

    Returns the model and each document's ``doc_id``, `document_key` and ``score``. ``prior`` is the fraction of good
    documents in the corpus, and is estimated if omitted. Null, unknown and duplicate trusted ids have no effect.
    A small trusted set gives conservative scores. With no trusted documents, all scores are 1 and a warning is issued.
    """
    trusted_ids = materialize(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    vocabulary = learn_vocabulary(
        documents, trusted_ids.join(documents, "doc_id", "left_semi")
    )
    doc_stats = materialize(measure(documents, vocabulary, *document_key()))
    binned = doc_stats.select(
        "doc_id",
        *(value.alias(name) for name, value in _bins(F.col("statistics")).items()),
    )
    model = _fit(
        materialize(binned.join(trusted_ids, "doc_id", "left").drop("doc_id")),
        vocabulary,
        prior,
    )
    return model, doc_stats.withColumn("score", model.score(F.col("statistics"))).drop(
        "statistics"
    )


def keep_like_trusted(
    documents: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the documents that `fit_and_score` scores at least ``min_score``. Few of them are shuffled."""
    _, scored = fit_and_score(documents, trusted)
    rejected = materialize(
        scored.filter(F.col("score") < min_score).select("rank", "tag")
    )
    maybe_rejected, accepted = split_by_bloom_filter(documents, rejected)
    return join_results(maybe_rejected, rejected, "left_anti").union(accepted)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the model's ``score``, from 0 to 1, to each document. Null and empty texts are scored like any other."""
    doc_stats, temp_col = with_temp_column(documents, text_statistics(model.vocabulary))
    return doc_stats.withColumn("score", model.score(F.col(temp_col))).drop(temp_col)


def _fit(
    examples: DataFrame, vocabulary: Vocabulary, prior: float | None
) -> QualityModel:
    bins = {name: F.col(name) for name in examples.columns if name != "trusted"}
    signal_ids, bin_ids, positives, unlabelled = _count_by_key(
        examples, F.posexplode(F.array(*bins))
    )
    if not (n_trusted := positives[signal_ids == 0].sum()):
        warnings.warn(
            "No document is trusted, so the quality model accepts all", stacklevel=3
        )
        return QualityModel(vocabulary, Levels({}, {}), [], 1.0)
    levels = Levels({}, {})
    tolerance = round(_BINS_PER_DOUBLING * np.log2(2 + 2 * _MIN_SUPPORT / n_trusted))
    for signal_id, name in enumerate(bins):
        mask = signal_ids == signal_id
        n_levels = 2 if name in _NGRAM_SIGNALS else _LEVELS
        levels.cuts[name] = _find_best_splits(
            bin_ids[mask], positives[mask], unlabelled[mask], n_levels
        )
        trusted_bins = bin_ids[mask & (positives > 0)].tolist()
        levels.fences[name] = (
            min(trusted_bins) - tolerance,
            max(*trusted_bins, _HARMLESS_BIN) + tolerance,
        )

    cell = reduce(
        lambda acc, level: acc.cast("bigint") * _LEVELS + level,
        reversed(levels.of(bins)),
    )
    cells, positives, unlabelled = _count_by_key(examples, cell.alias("cell"))
    feature_ids = np.arange(len(bins) + 1)
    terms = _LEVELS * feature_ids + cells[:, None] // _LEVELS**feature_ids % _LEVELS
    prior_weights = np.zeros((len(feature_ids), _LEVELS))
    prior_weights[-1, 1] = -np.log1p(n_trusted)
    grid = Grid(terms, prior_weights.size, positives, unlabelled, prior_weights.ravel())
    prior = estimate_prior(grid) if prior is None else prior
    return QualityModel(
        vocabulary,
        levels,
        minimise_risk(grid, prior).reshape(-1, _LEVELS).tolist(),
        prior,
    )


def _bins(statistics: Column) -> dict[str, Column]:
    signals = quality_signals(statistics)
    for name, (rare_field, total_field, pseudocount) in _NGRAM_SIGNALS.items():
        signals[name] = statistics[rare_field] / (statistics[total_field] + pseudocount)
    return {name: _bin(signal) for name, signal in signals.items()}


def _bin(signal: Column) -> Column:
    return F.floor(_BINS_PER_DOUBLING * F.log2(1 + signal / _SMALLEST_SIGNAL)).cast(
        "int"
    )


def _count_by_key(examples: DataFrame, key: Column) -> list[np.ndarray]:
    """Collect the sorted distinct key values with their trusted and total document counts."""
    keyed = examples.select("trusted", key)
    key_cols = keyed.columns[1:]
    counts = keyed.groupBy(key_cols).agg(F.count("trusted"), F.count("*")).toArrow()
    return [
        column.to_numpy()
        for column in counts.sort_by([(name, "ascending") for name in key_cols]).columns
    ]


def _find_best_splits(
    bins: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, n_levels: int
) -> list[int]:
    """Greedily split a histogram at the points where the rate of trusted documents changes most.

    One side of a split must have less than half the overall rate. All good documents are equally likely to be trusted,
    so only a deficit of trusted documents is evidence about quality; a surplus is noise.
    """
    trusted_cumsum, total_cumsum = (
        np.append(0, np.cumsum(counts)) for counts in (positives, unlabelled)
    )

    def trusted_rate(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (trusted_cumsum[stop] - trusted_cumsum[start]) / (
            total_cumsum[stop] - total_cumsum[start]
        )

    def log_likelihood(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        rate = trusted_rate(start, stop)
        per_document = sum(p * np.log(np.maximum(p, 1e-300)) for p in (rate, 1 - rate))
        return per_document * (total_cumsum[stop] - total_cumsum[start])

    edges = np.array([0, len(bins)])
    while len(edges) <= n_levels and len(
        splits := np.setdiff1d(np.arange(len(bins)), edges)
    ):
        start, stop = (
            edges[np.searchsorted(edges, splits) - 1],
            edges[np.searchsorted(edges, splits)],
        )
        gains = (
            log_likelihood(start, splits)
            + log_likelihood(splits, stop)
            - log_likelihood(start, stop)
        )
        gains[
            np.minimum(trusted_rate(start, splits), trusted_rate(splits, stop))
            >= trusted_rate(0, len(bins)) / 2
        ] = 0
        if gains.max() < _MIN_SPLIT_GAIN:
            break
        edges = np.union1d(edges, splits[gains.argmax()])
    # If a split falls in a gap in the histogram, place it at the midpoint of the gap.
    return [int(bins[edge - 1] + bins[edge] + 1) // 2 for edge in edges[1:-1]]
