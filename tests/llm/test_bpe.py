"""Tests that token IDs and decoded texts match the reference tokenizer regardless of chunk boundaries."""

import os
import random
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from bookwright.llm import bpe, plans
from bookwright.llm.batches import broadcast
from bookwright.llm.bpe import (
    assemble,
    decode_tokens,
    encode_shared_chunks,
    encode_texts,
    list_chunks,
    load_codec,
)
from bookwright.llm.chunking import Chunks
from bookwright.llm.codec import Codec
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    generate_prose,
    read_rows,
    with_clashing_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\N{EM SPACE}",
    "\x85",
    "\x1c",
    "the",
    "Un",
    "believable",
    "'s",
]
FRAGMENTS += ["'ll", "İ", "ΟΣ", "😀", "12", "!?", "<|endoftext|>", "<|"]
# Characters that Unicode normalisation composes, reorders or decomposes.
FRAGMENTS += [*unicodedata.normalize("NFD", "ệ각"), "\N{DEVANAGARI LETTER QA}"]


def tokenizer_path(name: str = plans.TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module", params=[plans.TOKENIZER_FILE, BYTE_LEVEL])
def tokenizer_and_codec(request) -> tuple[Tokenizer, Codec]:
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, Codec(tokenizer.to_str())


def test_plan_matches_reference_tokenizer(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(plans.token_digests(spark, corpus_dir), expected)


@settings(max_examples=150, deadline=None)
@given(seed=st.integers(), extra=st.lists(st.text(max_size=4), max_size=8))
def test_repairs_chunk_boundaries_for_any_cached_subset(
    tokenizer_and_codec, seed, extra
):
    (tokenizer, codec), rng = tokenizer_and_codec, random.Random(seed)
    texts = [
        "".join(
            rng.choices(rng.sample(FRAGMENTS + extra, 8), k=rng.choice([0, 3, 400]))
        )
        for _ in range(4)
    ]
    chunks = Chunks(pa.array(texts), 48)
    raw_chunks = [
        chunks.data[start:end].tobytes()
        for start, end in zip(chunks.offsets, chunks.offsets[1:])
    ]
    cache = {
        digest: codec.encode(chunk)
        for digest, chunk in zip(chunks.digests, raw_chunks)
        if rng.random() < 0.6
    }
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert assemble(chunks, cache, codec).to_pylist() == expected


def test_shared_passage_is_encoded_once_and_long_word_is_not_split(spark):
    passage = generate_prose(0, 3000)
    word = random.Random(0).randbytes(20_000).hex()
    documents = make_df(
        spark,
        [
            (1, passage),
            (2, f"{generate_prose(1)} {passage}"),
            (3, generate_prose(2, 3000)),
            (4, word),
            (5, word),
        ],
    )
    codec = broadcast(spark, load_codec(spark, tokenizer_path()))
    passage_digests = set(Chunks(pa.array([passage]), 512).digests)
    occurrences = list_chunks(documents, codec, 512)
    shared_digests = [
        row.digest
        for row in encode_shared_chunks(documents, occurrences, codec, 512).collect()
    ]
    assert (
        set(shared_digests) <= passage_digests
        and len(shared_digests) == len(set(shared_digests)) >= len(passage_digests) - 3
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 5000])
def test_reuses_chunks_beyond_broadcast_limit(spark, max_broadcast_bytes, monkeypatch):
    def assemble_with_reuse_check(chunks, cache, codec):
        assert sum(digest not in cache for digest in chunks.digests) <= 2 * len(
            set(chunks.rows)
        )
        return assemble(chunks, cache, codec)

    monkeypatch.setattr(bpe, "assemble", assemble_with_reuse_check)
    rows = [(doc_id, generate_prose(0, 3000)) for doc_id in (1, 1, 2, None)] + [
        (3, "other"),
        (4, None),
    ]
    documents = with_clashing_columns(make_df(spark, rows))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = encode_texts(
        documents,
        load_codec(spark, tokenizer_path()),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_same_rows(encoded.select("doc_id", "token_ids"), expected)


def test_byte_level_encoding_round_trips(spark):
    rows = [
        (1, None),
        (2, "".join(FRAGMENTS) * 20),
        (2, "".join(FRAGMENTS) * 20),
        (None, generate_prose(0)),
    ]
    codec = load_codec(spark, tokenizer_path(BYTE_LEVEL))
    decoded = decode_tokens(
        encode_texts(
            with_clashing_columns(make_df(spark, rows)), codec, chunk_bytes=64
        ),
        codec,
    )
    assert_same_rows(
        decoded.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert keeps_clashing_columns(decoded)


def test_decoding_skips_invalid_token_ids(tokenizer_and_codec):
    tokenizer, codec = tokenizer_and_codec
    token_ids = pa.array([None, [], [70, -1, None, 10**6, 71]], pa.list_(pa.int32()))
    assert codec.decode_many(token_ids).to_pylist() == [
        "",
        "",
        tokenizer.decode([70, 71]),
    ]


def test_rejects_tokenizer_with_cross_word_merges():
    tokenizer = Tokenizer(BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    with pytest.raises(ValueError, match="span words"):
        Codec(tokenizer.to_str())
