"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "rank",
    "tag",
    "_rank_0",
    "_TAG_0",
    "_record_0",
    "shard",
    "node",
    "first",
    "hash",
    "is_good",
    "a.b",
]

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tor", "an", "el", "ré", "ün", "pa", "do"]
_STOP_WORDS = ["the", "of", "and", "a", "to", "in"]


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passage."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(
            word.capitalize() if position % 9 == 0 else word + "." * (position % 9 == 8)
        )
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls, whitespace, multibyte characters, very long text, and duplicate rows and IDs."""
    shared_passage = generate_prose(1, 30)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c\n"),
        (4, "one"),
        (5, "ÉCOLE 😀 école\xa0x\N{LINE SEPARATOR}y \x00 \x1c z\u0085"),
        (None, shared_passage),
        (None, generate_prose(2)),
        (None, None),
        (6, f"{shared_passage}\n{generate_prose(3)}"),
        (6, f"{shared_passage}\n{generate_prose(3)}"),
        (7, f"{generate_prose(4)}\r\n  {shared_passage}\t\n"),
        (7, f"{shared_passage}\n{shared_passage}"),
        (-8, generate_prose(3)),
        (2**62, shared_passage),
        (
            9,
            "\n".join(generate_prose(seed, 2000) for seed in range(100, 200))
            + "\n"
            + shared_passage,
        ),
        (10, "x" * 70_000),
    ]


def make_df(
    spark: SparkSession, rows: list[tuple], table: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, table)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def keeps_clashing_columns(df: DataFrame) -> bool:
    return set(df.select([f"`{name}`" for name in CLASHING_COLUMNS]).collect()) == {
        ("mine",) * len(CLASHING_COLUMNS)
    }


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=SCHEMAS[table].names
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_same_rows(actual: DataFrame | list, expected: list) -> None:
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_reprs, expected_reprs = (
        sorted(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    mismatches = [
        (left[:300], right[:300])
        for left, right in zip(actual_reprs, expected_reprs)
        if left != right
    ]
    assert (len(actual_reprs), mismatches[:3]) == (len(expected_reprs), [])


def _to_arrow_table(rows: list[tuple], table: str) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table].names, row)) for row in rows], SCHEMAS[table]
    )
