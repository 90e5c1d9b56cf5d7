import hashlib
import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from editpulse.llm import bpe, queries
from editpulse.llm.chunks import ChunkCache
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    edge_case_rows,
    read_stored_rows,
    table,
    with_clashing_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000\u0301aAeΣİ1.<",
    "'s",
    "  ",
    "\n\n",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@cache
def both_forms(name):
    path = bpe.get_vocabulary_path(name)
    return bpe.Vocabulary(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_entries():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [123]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([1, 1, 2, 3, 1, 2], merges) == [11, 23, 12]
    assert bpe.merge_symbols([], merges) == []


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@settings(deadline=None, max_examples=400)
def test_encode_and_decode_match_tokenizers_library(name, texts):
    vocabulary, reference = both_forms(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert vocabulary.decode(encoded).to_pylist() == reference.decode_batch(
        expected, False
    )


def test_full_cache_evicts_newest_chunks_and_returns_correct_ids():
    cache_misses = []
    chunk_cache = ChunkCache(
        lambda chunk: cache_misses.append(chunk) or [ord(chunk)], capacity=4
    )
    for batch in ("abab", "bcdef", "fa"):
        ids = chunk_cache.ids_of(pa.array(batch, pa.large_string()))
        assert ids.to_pylist() == [[ord(chunk)] for chunk in batch]
    assert "".join(cache_misses) == "abcdeff"


def test_edge_case_rows_round_trip(spark):
    path = bpe.get_vocabulary_path(BYTE_LEVEL)
    encoded = bpe.encode(with_clashing_columns(table(spark, edge_case_rows())), path)
    decoded = bpe.decode(with_clashing_columns(encoded), path)
    assert_same_rows(
        decoded, [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    )


def test_decode_ignores_null_arrays_and_unknown_ids(spark):
    schema = "doc_id long, token_ids array<int>"
    df = table(spark, [(1, None), (2, [0, None, -4, 10**6, 1])], schema)
    assert_same_rows(
        bpe.decode(df, bpe.get_vocabulary_path(WORD_LEVEL)), [(1, ""), (2, '! "')]
    )


def test_empty_input_returns_no_rows(spark):
    encoded = bpe.encode(
        table(spark, []), bpe.get_vocabulary_path(WORD_LEVEL), with_decoded=True
    )
    assert (encoded.columns, encoded.count()) == (["doc_id", "token_ids", "decoded"], 0)


def test_rejects_unsupported_vocabulary():
    config = json.loads(
        Path(bpe.get_vocabulary_path(WORD_LEVEL)).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="supported"):
        bpe.Vocabulary(json.dumps(config))


def test_token_digests_query_hashes_ids_and_decoded_text(spark, sample_dir):
    _, reference = both_forms(WORD_LEVEL)

    def compute_digests(doc_id, text):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    expected = [
        compute_digests(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)
