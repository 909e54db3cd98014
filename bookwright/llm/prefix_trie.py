"""Build a prefix trie of conversations and compute the savings from prefix sharing, using only built-in functions.

A node is a distinct prefix of turns, and its members are the conversations with that prefix. Each turn's position, role
and text are hashed to a 128-bit id, after which the text is no longer needed. Conversations are split into blocks: rows
with one turn id per column. ``ROLLUP`` over these columns aggregates all prefixes of all blocks at once, and
``grouping_id`` gives each prefix's length. Subsequent blocks are also keyed by the node where the previous block
ended. A node's id is the XOR of its turn ids, so those keys are a running aggregate and need no iteration.

Subtree totals need no recursion either. Each node is owned by its member with the smallest id, and a conversation owns
every node from its first owned node to its end. One rollup finds that first node. A second sums, per node, what its
members share and own from that node onwards.

Rollups partially aggregate before the shuffle, and conversations are scanned in chunks, so neither the root nor a very
long conversation is concentrated in a single task.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bookwright.llm.joins import salted_left_join
from bookwright.operators.frames import union_by_name
from bookwright.operators.sequences import (
    DENSE_ID_BITS,
    Fold,
    accumulate,
    id_ordering,
    following,
    row_number,
    running_sum,
)
from bookwright.sources.scratch import materialize

BLOCK_TURNS = 8

_HASH_HALVES = ("high", "low")
_BLOCK_KEY = ["conv_id", "block"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has an id ``node``, a ``depth``, its smallest member ``conv_id``, its ``parent`` and the corresponding
    ``parent_conv_id`` (both null for the root), and ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``. The
    last two are subtree totals that include the node itself: the number of leaf nodes, and the UTF-8 bytes saved by
    storing each node's text once instead of once per member.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> PrefixTrie:
    """Build a trie from rows with integer ``conv_id`` and ``turn`` columns, a ``role`` and a ``text``.

    ``conv_ids`` may list additional conversations, which have no turns and belong only to the root. Null turn numbers
    sort first, and a null role or text is treated as empty. Every row counts as a turn, including duplicates; ties on
    turn number are broken by a content hash. Rows with a null ``conv_id`` and extra columns are ignored. If there are
    no conversations, the trie has no nodes, not even a root.
    """
    if not 1 <= block_turns <= 60:
        raise ValueError("A block must have from 1 to 60 columns")
    slots = range(block_turns)
    blocks = materialize(_group_into_blocks(_numbered_steps(turns, conv_ids), slots))
    nodes = materialize(_subtree_totals(_with_ownership(blocks, slots), slots))
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    ends = blocks.filter(~F.col("continues")).select(
        "conv_id", _node_id(*_turn_columns(slots)).alias("node")
    )
    return PrefixTrie(
        salted_left_join(nodes, parents, ["parent"], spread_by=["node"]), ends
    )


def _numbered_steps(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Compute each turn's ``depth``, ``digest`` and ``n_bytes``, adding a root step at depth 0 per conversation."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    min_turn = F.lit(-(2**63))
    digests = materialize(
        turns.select(
            F.col("conv_id").cast("bigint"),
            F.coalesce(F.col("turn").cast("bigint"), min_turn).alias("turn"),
            F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
            .substr(1, 16)
            .alias("digest"),
            F.octet_length(text).cast("bigint").alias("n_bytes"),
        )
    )
    all_ids = union_by_name(
        df.select(F.col("conv_id").cast("bigint"))
        for df in (digests, conv_ids)
        if df is not None
    )
    roots = all_ids.distinct().withColumns({"turn": min_turn, "n_bytes": F.lit(0)})
    steps = union_by_name([digests, roots]).filter(F.isnotnull("conv_id"))
    numbered = accumulate(
        steps,
        id_ordering(["conv_id"], "turn", "digest", bursty=True),
        depth=row_number(),
    )
    return numbered.withColumn("depth", F.col("depth") - 1)


def _group_into_blocks(steps: DataFrame, slots: range) -> DataFrame:
    """Return a row per ``block``: turn columns, their ``sizes``, the preceding ``anchor`` node, and ``continues``."""
    halves = {half: F.xxhash64(F.lit(half), "depth", "digest") for half in _HASH_HALVES}
    step = F.struct("depth", F.struct(*_HASH_HALVES).alias("id"), "n_bytes")
    blocks = (
        steps.withColumns({**halves, "block": F.expr(f"depth DIV {len(slots)}")})
        .groupBy(_BLOCK_KEY)
        .agg(
            F.sort_array(F.collect_list(step)).alias("steps"),
            *(F.bit_xor(half).alias(half) for half in _HASH_HALVES),
        )
    )
    folds = {half: _exclusive_prefix_xor(half) for half in _HASH_HALVES}
    anchored = accumulate(
        blocks,
        id_ordering(["conv_id"], "block", bits=DENSE_ID_BITS),
        next=following("block"),
        **folds,
    )
    return anchored.select(
        *_BLOCK_KEY,
        F.struct(*_HASH_HALVES).alias("anchor"),
        *(
            F.get("steps.id", slot).alias(name)
            for slot, name in zip(slots, _turn_columns(slots))
        ),
        F.col("steps.n_bytes").alias("sizes"),
        F.isnotnull("next").alias("continues"),
    )


def _roll_up(blocks: DataFrame, slots: range, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per node, with the ``slot`` of its last turn in the block. Later turn columns are null."""
    turn_cols = _turn_columns(slots)
    slot = (len(slots) - 1 - F.bit_count(F.grouping_id())).alias("slot")
    prefixes = blocks.rollup("block", "anchor", *turn_cols).agg(
        slot, F.min("conv_id").alias("conv_id"), *aggregates
    )
    # Spark pushes this filter below the aggregate, so prefixes extending past a conversation's end are not shuffled.
    return prefixes.filter(F.isnotnull(F.get(F.array(*turn_cols), "slot")))


def _with_ownership(blocks: DataFrame, slots: range) -> DataFrame:
    """Add each block's first owned slot (``first_own``) and suffix sums of owned leaves and shared turns and bytes."""
    max_length = F.max(F.size("sizes") + F.col("continues").cast("int")).alias("reach")
    ownership = (
        _roll_up(blocks, slots, max_length)
        .groupBy(_BLOCK_KEY)
        .agg(
            F.min("slot").alias("first_own"),
            F.count_if(F.col("reach") == F.col("slot") + 1).alias("n_leaves"),
        )
    )
    joined = materialize(
        blocks.join(ownership, _BLOCK_KEY, "left").fillna(
            {"first_own": len(slots), "n_leaves": 0}
        )
    )
    n_shared = F.least("first_own", F.size("sizes"))
    return accumulate(
        joined.withColumn("from_end", -F.col("block")),
        id_ordering(["conv_id"], "from_end", bits=DENSE_ID_BITS),
        n_leaves=running_sum("n_leaves"),
        shared_turns=running_sum(n_shared),
        shared_bytes=running_sum(_bytes_before(n_shared, slots)),
    )


def _subtree_totals(blocks: DataFrame, slots: range) -> DataFrame:
    def n_children(slot: int) -> Column:
        has_next_turn = F.size("sizes") + F.col("continues").cast("int") > slot + 1
        return F.count_if(has_next_turn & (F.col("shared_turns") <= slot + 1))

    def saved_bytes(slot: int) -> Column:
        return F.sum(
            F.greatest(
                F.col("shared_bytes") - _bytes_before(F.lit(slot), slots), F.lit(0)
            )
        )

    slot_aggs = [
        F.array(*map(agg_fn, slots)).alias(agg_fn.__name__)
        for agg_fn in (n_children, saved_bytes)
    ]
    turn_cols = _turn_columns(slots)
    depth = F.col("block") * len(slots) + F.col("slot")
    return _roll_up(
        blocks,
        slots,
        F.count("*").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"),
        *slot_aggs,
    ).select(
        _node_id(*turn_cols).alias("node"),
        F.when(
            depth > 0, _node_id(*turn_cols, F.get(F.array(*turn_cols), "slot"))
        ).alias("parent"),
        depth.alias("depth"),
        "conv_id",
        "n_convs",
        F.get("n_children", "slot").alias("n_children"),
        "n_leaves",
        F.get("saved_bytes", "slot").alias("saved_bytes"),
    )


def _turn_columns(slots: range) -> list[str]:
    return [f"turn_{slot}" for slot in slots]


def _bytes_before(limit: Column, slots: range) -> Column:
    return sum(
        F.when(limit > slot, F.zeroifnull(F.get("sizes", slot))).otherwise(0)
        for slot in slots
    )


def _node_id(*turn_ids: Column | str) -> Column:
    """XOR ``anchor`` with the turn ids to get a node id. Nulls are ignored, and an id passed twice cancels out."""
    ids = [F.col(col) if isinstance(col, str) else col for col in ("anchor", *turn_ids)]
    halves = (
        reduce(lambda a, b: a.bitwiseXOR(b), (F.zeroifnull(col[half]) for col in ids))
        for half in _HASH_HALVES
    )
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _exclusive_prefix_xor(value_col: str) -> Fold:
    def xor_preceding(name: str, window: WindowSpec) -> Column:
        return F.bit_xor(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return Fold(
        value_col, lambda name, _: F.bit_xor(name), xor_preceding, xor_preceding
    )
