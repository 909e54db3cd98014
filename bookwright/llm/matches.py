"""Find regex matches and their offsets using only Spark built-in functions, without a shuffle."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an array of non-negative integers, starting from zero.

    Appending to an array copies it, so long arrays are scanned in blocks, each seeded with the preceding total.
    """

    def scan(block: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

        return F.slice(
            F.aggregate(block, F.array(initial), accumulate), 1, F.size(block)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return F.flatten(F.zip_with(blocks, scan(block_totals, F.lit(0)), scan))

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, or none for null text. ``pattern`` must not match the empty string.

    Each match has a ``value``, zero-based ``start`` and ``end`` offsets in code points, and up to `CONTEXT_CHARS` of
    context ``before`` and ``after`` it. ``gap`` is the distance from the previous match. Offsets are cumulative sums
    of match and gap lengths, so the cost does not scale with text length times match count.
    """

    def build_matches(values: Column, gaps: Column, chunks: Column) -> Column:
        def build_match(previous_end: Column, index: Column) -> Column:
            start = previous_end + gaps[index]
            end = start + F.length(values[index])
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                gaps[index].alias("gap"),
                values[index].alias("value"),
                _substring_from_chunks(
                    chunks, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
                ).alias("before"),
                _substring_from_chunks(chunks, end, end + CONTEXT_CHARS).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, index: gaps[index] + F.length(value)
        )
        return F.transform(exclusive_scan(offset_deltas, add), build_match)

    def locate_matches(values: Column) -> Column:
        gap_lengths = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        matches = let(
            gap_lengths,
            lambda gaps: let(
                _split_into_chunks(text),
                lambda chunks: build_matches(values, gaps, chunks),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def contains_any_word(text: Column, words: str) -> Column:
    """Check for any of the whitespace-separated ``words``, case-insensitively and with no adjacent ASCII letter."""
    return text.rlike(f"(?i)(?<![a-z])(?:{'|'.join(words.split())})(?![a-z])")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its uppercased ``kind`` in brackets. Overlapping spans are merged into one replacement."""

    def replace_spans(chunks: Column, sorted_spans: Column) -> Column:
        def build_segment(span: Column, previous_end: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(
                    _substring_from_chunks(chunks, previous_end, span["start"]), label
                ),
            )

        segments = F.zip_with(
            sorted_spans, exclusive_scan(sorted_spans["end"], F.greatest), build_segment
        )
        return F.concat_ws(
            "",
            segments,
            _substring_from_chunks(
                chunks, F.array_max(sorted_spans["end"]), F.size(chunks) * _BLOCK_SIZE
            ),
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        return F.when(
            F.size(sorted_spans) > 0,
            let(
                _split_into_chunks(text),
                lambda chunks: replace_spans(chunks, sorted_spans),
            ),
        ).otherwise(text)

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(F.sort_array(sortable_spans), redact_sorted_spans)


def _split_into_chunks(text: Column) -> Column:
    """Split text into fixed-size chunks, since Spark can only reach a string offset by scanning from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    first_chunk, last_chunk = (
        F.floor(offset / _BLOCK_SIZE).cast("int") for offset in (start, end)
    )
    return F.array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    ).substr(start % _BLOCK_SIZE + 1, end - start)
