"""Helpers for joining separately computed results back to their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.batches import get_shuffle_partitions, unique_column_name
from bookwright.sources.scratch import materialize

# The Bloom filter uses one 64-bit word per key up to this limit, which caps its broadcast size at about 50 MB.
_MAX_FILTER_WORDS = 2**20
_SALTS_PER_TASK = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_rank() -> Column:
    """Return the document sort key: ``doc_id``, with null mapped to the smallest bigint."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))


def document_key() -> list[Column]:
    """Return the join key (``rank``, ``tag``), which distinguishes documents even with duplicate or null ids."""
    return [
        document_rank().alias("rank"),
        F.xxhash64(F.col("text").cast("string")).alias("tag"),
    ]


def join_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents with results that have one row per `document_key`."""
    key_cols = {name: unique_column_name(documents, name) for name in ("rank", "tag")}
    keyed_df = documents.withColumns(dict(zip(key_cols.values(), document_key())))
    return keyed_df.join(
        results.withColumnsRenamed(key_cols), list(key_cols.values()), how
    ).drop(*key_cols.values())


def join_sparse_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join materialized results that match few documents, shuffling only documents that pass a Bloom filter."""
    candidates_df, unmatched_df = split_by_bloom_filter(documents, results)
    return join_results(candidates_df, results).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def split_by_bloom_filter(
    documents: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for the materialized results and definite misses that can skip the join.

    The filter sets one bit per key. Its size is capped, so false positives grow beyond roughly ten million keys.
    """
    n_words = min(results.count() + 1, _MAX_FILTER_WORDS)
    word_col = unique_column_name(documents, "word")
    bits_col = unique_column_name(documents, "bits")

    def get_word_and_mask(*key: Column | str) -> tuple[Column, Column]:
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(*key), F.lit(64))
        )
        return F.pmod(F.xxhash64(*key), F.lit(n_words)), mask

    result_word, result_mask = get_word_and_mask("rank", "tag")
    document_word, document_mask = get_word_and_mask(*document_key())
    filter_df = materialize(
        results.groupBy(result_word.alias(word_col)).agg(
            F.bit_or(result_mask).alias(bits_col)
        )
    )
    probed_df = documents.join(
        F.broadcast(filter_df), document_word == F.col(word_col), "left"
    )
    might_match = F.zeroifnull(bits_col).bitwiseAND(document_mask) != 0
    return probed_df.filter(might_match).drop(word_col, bits_col), probed_df.filter(
        ~might_match
    ).drop(word_col, bits_col)


def salted_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join ``lookup_df``, which has one row per key, using null-safe equality. ``rows`` is read twice.

    Rows are salted by the ``spread_by`` columns, and each lookup row is replicated once per salt seen for its key.
    A skewed key is therefore spread across all tasks, while a rare key is not replicated.
    """
    key_col = unique_column_name(rows, "key")
    salt_col = unique_column_name(rows, "salt")
    n_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumns(
        {
            key_col: F.struct(*join_keys),
            salt_col: F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)),
        }
    )
    replicated_df = (
        salted_df.select(key_col, salt_col)
        .distinct()
        .join(
            lookup_df.withColumn(key_col, F.struct(*join_keys)).drop(*join_keys),
            key_col,
        )
    )
    return salted_df.join(replicated_df, [key_col, salt_col], "left").drop(
        key_col, salt_col
    )


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the shuffle files immediately instead of at garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
