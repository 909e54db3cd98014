"""Turn raw documents into tokens for training: filter by quality, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the
full output of the previous stage. All stages but the last preserve their input columns. Edge-case rows are handled
as described in `bookwright.llm`, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.decontamination import drop_contaminated
from bookwright.llm.line_dedup import dedup_lines
from bookwright.llm.plans import tokenize
from bookwright.llm.quality_classifier import keep_like_trusted
from bookwright.llm.simhash import drop_near_duplicates
from bookwright.llm.tables import read_table, training_labels
from bookwright.session import create_session
from bookwright.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter the documents with a quality classifier trained on them, using those labelled good as positives."""
    return keep_like_trusted(docs, training_labels(spark, sf_dir).filter("is_good"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from each document, and recompute ``n_chars`` if that column is present."""
    deduplicated = dedup_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and token count, with digests of the ids and of the decoded text."""
    return tokenize(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--target", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(create_session(), args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
