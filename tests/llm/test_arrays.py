import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from editpulse.llm import arrays, tiles
from tests.llm.corpora import min_reachable_nodes

TEXTS = st.lists(st.text("ab \n\0é", max_size=30), min_size=1, max_size=6)


def assert_same_partition(hashes, values):
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts):
    tokenized = [re.findall(r"[^ \n]+", text) for text in texts]
    hashes, counts = arrays.hash_words(pa.array(["cut off", *texts])[1:])
    assert counts.tolist() == [len(words) for words in tokenized]
    assert_same_partition(hashes, [word for words in tokenized for word in words])

    shingles = [
        tuple(words[i : i + 3])
        for words in tokenized
        for i in range(max(len(words) - 2, 1))
    ]
    assert_same_partition(arrays.hash_shingles(hashes, counts, 3)[0], shingles)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
@settings(deadline=None)
def test_local_root_is_smallest_node_in_connected_component(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert tiles.find_local_roots(20, src, dst).tolist() == min_reachable_nodes(
        20, edges
    )
