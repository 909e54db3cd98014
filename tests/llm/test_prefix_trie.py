"""Tests for the conversation prefix trie against a brute-force reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bookwright.llm.digests import digest_id_lists
from bookwright.llm.plans import describe_trie
from bookwright.llm.prefix_trie import build_trie
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, make_df, with_clashing_columns


def _make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 3 * i - 5, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_df(spark, rows, "conversations")


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_branches_at_every_depth_match_brute_force(splitting_spark, block_turns):
    rng = random.Random(block_turns)
    conversations = {50: [("user", "a")] * 130}
    turn_pool = [("user", "a"), ("assistant", "a"), ("user", "é😀"), ("user", "")]
    for conv_id in rng.sample(range(-100, 50), 90):
        parent = rng.choice(list(conversations.values()))
        conversations[conv_id] = parent[: rng.randint(0, len(parent))] + rng.choices(
            turn_pool, k=rng.randrange(4)
        )
    conv_ids_df = splitting_spark.createDataFrame(
        [(conv_id,) for conv_id in [*conversations, 7000]], "conv_id bigint"
    )
    trie = build_trie(
        _make_turns_df(splitting_spark, conversations), conv_ids_df, block_turns
    )
    assert_same_rows(
        describe_trie(trie), brute_force.trie_nodes({**conversations, 7000: []})
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 2**62, "user", long_text),
        (None, 0, "u", ""),
    ]
    rows += [(3, 0, "ab", "c"), (4, 0, "a", "bc"), (5, 0, "a", "bc"), (5, 0, "a", "bc")]
    rows += [(6, 0, "u", "p"), (6, 1, "u", "q"), (7, 0, "u", "q"), (7, 1, "u", "p")]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: brute_force.rank(row[1])
    ):
        conversations[conv_id].append((role or "", text or ""))
    del conversations[None]
    extra_cols = {
        name: F.lit("mine") for name in ("depth", "block", "digest", "turn_0", "anchor")
    }
    turns_df = with_clashing_columns(make_df(spark, rows, "conversations")).withColumns(
        extra_cols
    )
    assert_same_rows(
        describe_trie(build_trie(turns_df)), brute_force.trie_nodes(conversations)
    )


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "p"),
        (1, 0, "user", "q"),
        (2, 9, "user", "q"),
        (2, 9, "user", "p"),
    ]
    trie = build_trie(make_df(spark, rows, "conversations"))
    assert_same_rows(
        trie.ends.join(trie.nodes.drop("conv_id"), "node").select("conv_id", "n_convs"),
        [(1, 2), (2, 2)],
    )


def test_empty_input_produces_empty_trie(spark):
    assert describe_trie(build_trie(make_df(spark, [], "conversations"))).isEmpty()


def test_long_id_list_is_hashed_in_chunks(splitting_spark):
    ids_df = splitting_spark.range(-50_000, 50_000, 7).withColumn(
        "key", F.expr("binary(string(id = 1))")
    )
    other_ids = ",".join(
        str(number) for number in range(-50_000, 50_000, 7) if number != 1
    )
    expected = [
        ("false", brute_force.sha256(other_ids)),
        ("true", brute_force.sha256("1")),
    ]
    assert_same_rows(
        digest_id_lists(ids_df, "key", "id").selectExpr("string(key)", "sha256"),
        expected,
    )
