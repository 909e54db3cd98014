"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

1. Each page is converted to a token stream (`page_streams`). Pages of a host with identical streams are deduplicated.
2. A suffix array over a host's concatenated streams counts the distinct pages that contain each long substring.
3. Text covered by such a substring is boilerplate if it appears on most of the host's pages. In slots with mostly
   repeated text, such as rotating adverts and teasers, two pages are enough. Unique text is kept.
4. A final markup-based filter removes boilerplate that repetition cannot detect, such as reader comments, one-off
   adverts, or the menus of a single-page host.

Small hosts share a task. Large hosts are partitioned across several suffix arrays, with counts summed per substring and
per slot, so the result is independent of the partitioning. Only tokens are shuffled at this stage. The boilerplate
masks (one bit per phrase) are then attached to the pages in a single join, along with each page's outline (the offsets
of its content blocks), so each page is parsed only once and its text is never materialized in between.
"""

from collections.abc import Iterator
from contextvars import copy_context
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bookwright.llm.arrays import to_list_array, sizes_to_offsets
from bookwright.llm.batches import (
    Columns,
    add_columns,
    flat_map_rows,
    map_groups,
    get_shuffle_partitions,
)
from bookwright.llm.joins import salted_left_join, materialize_and_release
from bookwright.llm.markup import Block, Role, block_text, page_blocks
from bookwright.llm.page_streams import TOKEN, Repeats, Streams, phrases, token_stream
from bookwright.sources.scratch import materialize, scratch_scope

MIN_CHARS = 40
GROUP_TOKENS = 500_000

# A slot is dynamic if it appears on at least this many pages and at least this fraction of its text is repeated.
_DYNAMIC_SLOT_MIN_PAGES = 5
_DYNAMIC_SLOT_REPEAT_RATIO = 0.8
# Keep host splits smaller than a group so that hash partitioning produces balanced groups.
_SPLITS_PER_GROUP = 4

_PAGE_KEY = ["rank", "tag"]
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


def extract_main_text(
    pages: DataFrame, min_chars: int = MIN_CHARS, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, keeping its integer ``page_id`` and its ``url``.

    Blocks are separated by a blank line, with HTML entities decoded and whitespace collapsed. ``n_repeated_chars``
    counts visible characters removed as repeats of at least ``min_chars``, and ``n_marked_chars`` counts those removed
    by the markup-based filter.

    Null HTML yields empty text. A page whose URL has no host is treated as its own host. Duplicate rows and ids are
    preserved. Each page is loaded fully into memory, taking about ten times its size. Other columns are ignored.
    """
    if min_chars < 1:
        raise ValueError("A repeat needs at least one character")
    keyed_pages = pages.select("page_id", "url", F.col("html").alias("text"), *_keys())
    outer_context = copy_context()
    with scratch_scope():
        classified = outer_context.run(
            materialize_and_release,
            _classify_boilerplate(keyed_pages, min_chars, group_tokens),
        )
    extracted = add_columns(
        _join_on_page(keyed_pages, classified),
        _extract_main_text_batch,
        "text string",
        "outline",
        "is_boilerplate",
    )
    return extracted.select(
        "page_id", "url", "text", "n_repeated_chars", "n_marked_chars"
    )


def _keys() -> list[Column]:
    """Return the ``host`` hash and page key (``rank``, ``tag``), which identifies pages with duplicate or null ids too."""
    hostname = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    return [
        F.xxhash64(F.coalesce(hostname, "html")).alias("host"),
        F.coalesce(F.col("page_id").cast("bigint"), F.lit(-(2**63))).alias("rank"),
        F.xxhash64(hostname, "html").alias("tag"),
    ]


def _join_on_page(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Shuffle hash join on the page key, without sorting ``wide``. ``narrow`` grows with the input, so is not broadcast."""
    return wide.join(narrow.hint("shuffle_hash"), _PAGE_KEY)


def _classify_boilerplate(
    keyed_pages: DataFrame, min_chars: int, group_tokens: int
) -> DataFrame:
    """Return the ``outline``, per-phrase boilerplate mask and removed character counts for each page key."""
    schema = "rank bigint, tag bigint, host bigint, digest binary, n_tokens bigint, stream binary, outline binary"
    streams = materialize(
        flat_map_rows(keyed_pages, _tokenize, schema, *_PAGE_KEY, "host")
    )
    grouped = _join_on_page(
        streams.select(*_PAGE_KEY, "stream"),
        _partition_distinct_pages(streams, group_tokens),
    )
    page_support = materialize_and_release(
        _with_support(grouped, _counts_across_groups(grouped, min_chars), min_chars)
    )

    def classify_group(group: pa.Table, dynamic_slots: pa.Table) -> pa.Table:
        group_streams = Streams(group["stream"].to_pylist())
        slots = dynamic_slots["slot"].to_numpy().view(np.uint64)
        is_boilerplate = group_streams.boilerplate(
            _flatten_support(group), group["host_pages"].to_numpy(), slots
        )
        is_content = group_streams.is_phrase & (group_streams.roles != Role.FURNITURE)
        phrase_flags = is_boilerplate[is_content]
        offsets = sizes_to_offsets(
            np.bincount(group_streams.pages[is_content], minlength=len(group))
        )
        masks = [
            np.packbits(phrase_flags[start:stop]).tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.table(
            {
                "digest": group["digest"],
                "is_boilerplate": pa.array(masks, pa.binary()),
                "n_repeated_chars": group_streams.text_lengths(group_streams.is_phrase)
                - group_streams.text_lengths(~is_boilerplate),
                "n_marked_chars": group_streams.text_lengths(
                    ~is_boilerplate & ~is_content
                ),
            }
        )

    cogrouped = page_support.groupBy("group").cogroup(
        _find_dynamic_slots(page_support).groupBy("group")
    )
    schema = "digest binary, is_boilerplate binary, n_repeated_chars bigint, n_marked_chars bigint"
    outlines = streams.select(*_PAGE_KEY, "digest", "outline").distinct()
    return salted_left_join(
        outlines,
        cogrouped.applyInArrow(classify_group, schema),
        ["digest"],
        spread_by=_PAGE_KEY,
    ).drop("digest")


def _partition_distinct_pages(streams: DataFrame, group_tokens: int) -> DataFrame:
    """Deduplicate pages by stream and assign each a ``group``, adding its host's page count and ``is_split`` flag."""
    first_page = F.min(F.struct(*_PAGE_KEY)).alias("page")
    distinct_pages = materialize_and_release(
        streams.groupBy("host", "digest", "n_tokens")
        .agg(first_page)
        .select("*", "page.*")
    )
    n_tokens = distinct_pages.agg(F.sum("n_tokens")).first()[0] or 1
    n_groups = max(
        ceil(n_tokens / group_tokens), get_shuffle_partitions(streams.sparkSession)
    )
    n_splits = F.ceil(
        F.sum("n_tokens") / (n_tokens / n_groups / _SPLITS_PER_GROUP)
    ).alias("n_pieces")
    hosts = distinct_pages.groupBy("host").agg(
        F.count("*").alias("host_pages"), n_splits
    )
    split_id = F.pmod(F.xxhash64("digest"), "n_pieces")
    return materialize_and_release(
        salted_left_join(distinct_pages, hosts, ["host"], spread_by=["digest"]).select(
            *_PAGE_KEY,
            "digest",
            "host_pages",
            (F.col("n_pieces") > 1).alias("is_split"),
            F.pmod(F.xxhash64("host", split_id), F.lit(n_groups)).alias("group"),
        )
    )


def _counts_across_groups(grouped: DataFrame, min_chars: int) -> DataFrame:
    """Return the total ``n_pages`` for each ``substring`` found in multiple groups, with one row per ``group``."""

    def count_substrings(group: pa.Table) -> pa.Table:
        repeats = Repeats(
            Streams(_deduplicate_rows(group)["stream"].to_pylist()), min_chars
        )
        group_ids = pa.repeat(group["group"][0], len(repeats.n_pages))
        return pa.table(
            {
                "group": group_ids,
                "substring": repeats.hashes(),
                "n_own": repeats.n_pages,
            }
        )

    schema = "group bigint, substring bigint, n_own bigint"
    counts = map_groups(
        grouped.filter("is_split").groupBy("group"), count_substrings, schema
    )
    totals = counts.withColumn(
        "n_pages", F.sum("n_own").over(Window.partitionBy("substring"))
    )
    return materialize_and_release(totals.filter("n_pages > n_own").drop("n_own"))


def _with_support(
    grouped: DataFrame, cross_group_counts: DataFrame, min_chars: int
) -> DataFrame:
    """Add each token's ``support``. Only slot symbols are needed downstream, so all other symbols are zeroed."""

    def compute_support(group: pa.Table, totals: pa.Table) -> pa.Table:
        group = _deduplicate_rows(group)
        streams = Streams(group["stream"].to_pylist())
        repeats = Repeats(streams, min_chars)
        global_counts = totals["n_pages"].take(
            pc.index_in(repeats.hashes(), totals["substring"].combine_chunks())
        )
        support = repeats.support(
            np.maximum(global_counts.fill_null(0).to_numpy(), repeats.n_pages)
        )
        result = group.select(["group", "digest", "host_pages"])
        result = result.append_column(
            "stream",
            pa.array(
                map(_mask_phrase_symbols, group["stream"].to_pylist()), pa.binary()
            ),
        )
        return result.append_column("support", to_list_array(streams.lengths, support))

    schema = "group bigint, digest binary, host_pages bigint, stream binary, support array<bigint>"
    return (
        grouped.groupBy("group")
        .cogroup(cross_group_counts.groupBy("group"))
        .applyInArrow(compute_support, schema)
    )


def _find_dynamic_slots(page_support: DataFrame) -> DataFrame:
    """Find slots whose text is nearly all repeated across the host, with one row per ``group`` containing the slot."""

    def aggregate_slots(group: pa.Table) -> pa.Table:
        streams = Streams(group["stream"].to_pylist())
        group_slots = pa.table({"slot": np.unique(streams.slots).view(np.int64)})
        totals = group_slots.join(
            pa.table(streams.slot_totals(_flatten_support(group))),
            "slot",
            use_threads=False,
        )
        return totals.append_column("group", pa.repeat(group["group"][0], len(totals)))

    schema = (
        "slot bigint, n_pages bigint, n_chars bigint, n_repeated bigint, group bigint"
    )
    sums = {
        name: F.sum(name).over(Window.partitionBy("slot"))
        for name in ("n_pages", "n_chars", "n_repeated")
    }
    slots = map_groups(
        page_support.groupBy("group"), aggregate_slots, schema
    ).withColumns(sums)
    is_dynamic = (F.col("n_pages") >= _DYNAMIC_SLOT_MIN_PAGES) & (
        F.col("n_repeated") >= _DYNAMIC_SLOT_REPEAT_RATIO * F.col("n_chars")
    )
    return materialize_and_release(slots.filter(is_dynamic).select("group", "slot"))


def _tokenize(
    pages: pa.Array, ranks: pa.Array, tags: pa.Array, hosts: pa.Array
) -> Columns:
    streams, outlines = [], []
    for blocks, host in zip(map(page_blocks, pages.to_pylist()), hosts.to_pylist()):
        streams.append(token_stream(blocks, host))
        outlines.append(_pack_block_bounds(blocks))
    n_tokens = [len(stream) // TOKEN.itemsize for stream in streams]
    return (
        ranks,
        tags,
        hosts,
        list(map(xxh3_128_digest, streams)),
        n_tokens,
        streams,
        outlines,
    )


def _pack_block_bounds(blocks: list[Block]) -> bytes:
    """Pack each block's bounds as a length-prefixed list, skipping ``Role.FURNITURE`` blocks."""
    content_bounds = (block.bounds for block in blocks if block.role != Role.FURNITURE)
    return np.array(
        [value for bounds in content_bounds for value in (len(bounds), *bounds)], "<u4"
    ).tobytes()


def _iter_block_texts(page: str, outline: bytes) -> Iterator[str]:
    values = iter(np.frombuffer(outline, "<u4").tolist())
    return (block_text(page, list(islice(values, n_bounds))) for n_bounds in values)


def _deduplicate_rows(group: pa.Table) -> pa.Table:
    """Keep the first row per digest, since exact duplicates in the input survive the join on the page key."""
    return group.take(
        pc.index_in(group["digest"].unique(), group["digest"].combine_chunks())
    )


def _mask_phrase_symbols(stream: bytes) -> bytes:
    tokens = np.frombuffer(stream, TOKEN).copy()
    tokens["symbol"][tokens["role"] == 0] = 0
    return tokens.tobytes()


def _flatten_support(group: pa.Table) -> np.ndarray:
    return pc.list_flatten(group["support"]).to_numpy()


def _extract_main_text_batch(
    pages: pa.Array, outlines: pa.Array, verdicts: pa.Array
) -> Columns:
    return [
        list(
            map(
                _extract_page_text,
                pages.to_pylist(),
                outlines.to_pylist(),
                verdicts.to_pylist(),
            )
        )
    ]


def _extract_page_text(page: str, outline: bytes, verdict: bytes) -> str:
    texts = _iter_block_texts(page, outline)
    if any(verdict):
        phrase_flags = iter(np.unpackbits(np.frombuffer(verdict, np.uint8)).tolist())
        texts = (
            " ".join(
                phrase
                for phrase, is_boilerplate in zip(phrases(text), phrase_flags)
                if not is_boilerplate
            )
            for text in texts
        )
    return "\n\n".join(filter(None, texts))
