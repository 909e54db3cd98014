"""Tests for vectorised word splitting, batch slicing and broadcast serialisation."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from bookwright.llm.arrays import slice_by_weight
from bookwright.llm.batches import broadcast
from bookwright.llm.words import Words
from tests.llm.brute_force import split_words


@given(
    st.lists(
        st.none() | st.text("ab\x00é😀 \t\n\x1c", max_size=40) | st.text(), max_size=6
    )
)
def test_words_match_regex_split_without_hash_collisions(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    decoded = [
        word.decode()[:-1]
        for word in words.phrases(np.arange(len(words)), 1).to_pylist()
    ]
    assert (decoded, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(words.hashes()))
        == len(set(decoded))
        == len(set(zip(decoded, words.hashes())))
    )
    assert words.texts_without(np.zeros(len(words), bool)).to_pylist() == [
        text or "" for text in texts
    ]


def test_slices_respect_weight_limit_unless_single_element_exceeds_it():
    assert list(slice_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_broadcast_is_usable_without_library_installed(spark):
    words_broadcast = broadcast(spark, Words(pa.array(["one two"])))
    payload = Path(words_broadcast._path).read_bytes()
    script = "import pickle, sys; sys.modules['bookwright'] = None; print(len(pickle.load(sys.stdin.buffer).hashes()))"
    assert (
        subprocess.run(
            [sys.executable, "-c", script],
            input=payload,
            capture_output=True,
            check=True,
        ).stdout
        == b"2\n"
    )
