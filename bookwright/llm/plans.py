"""Query plans that apply the operators to the tables in a data directory, as functions of ``(spark, data_dir)``.

Most return one row per document, with digests in place of rewritten texts, so that runs are cheap to compare.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.bpe import encode_texts, load_codec
from bookwright.llm.chat import (
    TURNS_PER_PART,
    format_conversations,
    parse_turns,
    extract_loss_span_texts,
)
from bookwright.llm.decontamination import mark_contamination
from bookwright.llm.digests import digest_id_lists
from bookwright.llm.html_extraction import extract_main_text
from bookwright.llm.joins import salted_left_join
from bookwright.llm.line_dedup import dedup_lines
from bookwright.llm.pii import find_personal_data
from bookwright.llm.prefix_trie import PrefixTrie
from bookwright.llm.quality_classifier import MIN_SCORE, fit_and_score
from bookwright.llm.quality_rules import fails_base_check, fit_rules
from bookwright.llm.simhash import near_duplicate_groups
from bookwright.llm.substring_dedup import dedup_substrings
from bookwright.llm.tables import is_held_out, read_table, training_labels
from bookwright.llm.text_statistics import measure
from bookwright.llm.vector_codes import encode_vectors, fit_codebooks
from bookwright.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"

_COUNTED_KINDS = ["email", "ip", "card", "phone"]


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which benchmark items match."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document duplicates from earlier ones and a digest of the remaining words."""
    deduped = dedup_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _digest(normalized_text).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("token_ids")


def tokenize(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the `token_digests` columns plus ``token_ids``. The default tokenizer is read from ``$TOKENIZER_DIR``."""
    path = (
        tokenizer_path
        or f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
    )
    return encode_texts(
        documents, load_codec(documents.sparkSession, path), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _digest("decoded").alias("decoded_sha256"),
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on documents labelled good, excluding the 25% holdout labels."""
    trusted = training_labels(spark, data_dir).filter("is_good")
    _, scored = fit_and_score(read_table(spark, data_dir, "documents"), trusted)
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, keep/drop decision and reason, using rules fitted outside the 25% holdout."""
    doc_stats = materialize(measure(read_table(spark, data_dir, "documents")))
    statistics = F.col("statistics")
    decision = fit_rules(doc_stats, training_labels(spark, data_dir)).verdict(
        statistics
    )
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return doc_stats.select(
        "doc_id",
        *(statistics[name].alias(name) for name in count_fields),
        fails_base_check(statistics).alias("base_failed"),
        decision["kept"].alias("kept"),
        decision["reason"].alias("reason"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common PII types."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        _digest(format_spans(filter_by_kind(*_COUNTED_KINDS))).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def describe_chats(events: DataFrame) -> DataFrame:
    """Format a chat log, parse it back, and compute digests of each conversation's turns and loss-span text."""
    # SHA-256 needs the whole string, so the parts of long conversations are reassembled, but only for the digests.
    beyond_first_part = events.filter(
        f"turn IS NULL OR turn NOT BETWEEN 0 AND {TURNS_PER_PART - 1}"
    )
    long_ids = materialize(
        beyond_first_part.select(F.col("conv_id").alias("long_id")).distinct()
    )
    short_convs, long_convs = (
        _round_trip_conversations(
            events.join(long_ids, F.expr("conv_id <=> long_id"), how)
        )
        for how in ("left_anti", "left_semi")
    )
    conversations = short_convs.select("conv_id", F.array("part").alias("parts")).union(
        long_convs.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")))
    )
    serialized_turns = F.flatten("parts.turns")
    loss_text = F.array_join(F.flatten("parts.trained"), "")
    return conversations.select(
        "conv_id",
        F.size(serialized_turns).cast("bigint").alias("n_turns"),
        _digest(F.array_join(serialized_turns, "")).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        _digest(loss_text).alias("loss_sha256"),
        F.expr(
            "aggregate(parts.n_chars, 0L, (total, n) -> total + n) AS formatted_chars"
        ),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text, its length, and the characters removed as repeated or based on markup."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_repeated_chars", "n_marked_chars"
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's counts, treating bytes as tokens, and a digest of the ids of conversations ending there."""
    return trie.nodes.join(
        digest_id_lists(trie.ends, "node", "conv_id"), "node", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", _digest(F.lit(""))).alias("ends_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's hex code, quantization error, total error for its label, and codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "label", "code", "error")
    )
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return salted_left_join(
        encoded, label_errors, ["label"], spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _round_trip_conversations(events: DataFrame) -> DataFrame:
    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    part = F.struct(
        "part",
        F.transform(parse_turns(F.col("text")), serialize_turn).alias("turns"),
        extract_loss_span_texts(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").alias("n_chars"),
    )
    return format_conversations(events).select("conv_id", part.alias("part"))


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)
