import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from editpulse.llm import bpe, packing, queries
from editpulse.llm.packing import PackingRules, pack_best_fit
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    edge_case_rows,
    read_stored_rows,
    table,
    with_clashing_columns,
)


def expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(bpe.get_vocabulary_path(queries.VOCABULARY))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece = ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_valid_sequences(placements, rules):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(np.less_equal(usage, rules.capacity))
    return len(sequences)


@given(
    st.lists(st.integers(1, 20), max_size=60),
    st.integers(1, 6),
    st.integers(400, 1024),
    st.sampled_from(["residual_norm", "dot_product"]),
)
@settings(deadline=None)
def test_packing_never_exceeds_capacity(lengths, documents, attention, choose_by):
    rules = PackingRules(32, documents, attention, (1, 1, 1), choose_by)
    count_valid_sequences(
        zip(*pack_best_fit(np.array(lengths, int), rules), lengths), rules
    )


def test_capacities_and_weights_affect_sequence_assignment():
    def assign_sequences(**kwargs):
        return pack_best_fit(np.array([7, 4, 4, 2]), PackingRules(tokens=10, **kwargs))[
            0
        ].tolist()

    assert assign_sequences() == [0, 1, 1, 1]
    assert assign_sequences(documents=2) == [0, 1, 1, 0]
    assert assign_sequences(documents=2, attention=50) == [0, 1, 1, 2]
    assert assign_sequences(weights=(0, 0, 1)) == [0, 1, 1, 0]
    assert assign_sequences(
        documents=4, weights=(1, 1, 1), choose_by="dot_product"
    ) == [0, 1, 1, 0]


def test_rejects_invalid_rules_and_oversized_pieces():
    with pytest.raises(ValueError, match="positive"):
        PackingRules(documents=0)
    with pytest.raises(ValueError, match="1 to 3 tokens"):
        pack_best_fit(np.array([4]), PackingRules(tokens=8, attention=9))


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark):
    rules = PackingRules(tokens=700, documents=4, attention=512**2)
    docs = with_clashing_columns(table(spark, edge_case_rows()))
    pieces = packing.tokenize_and_split(
        docs, bpe.get_vocabulary_path(queries.VOCABULARY), rules
    )
    packed = packing.pack(with_clashing_columns(pieces), rules, pool_pieces=50).cache()
    assert_same_rows(
        packed.select(pieces.columns), list(expected_pieces(edge_case_rows(), 512))
    )
    count_valid_sequences(
        collect_rows(packed.select("sequence_id", "offset", "length")), rules
    )

    sequences = dict(
        collect_rows(packing.assemble_sequences(packed).drop("ids", "lengths"))
    )
    for sequence_id, offset, tokens in collect_rows(
        packed.select("sequence_id", "offset", "tokens")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(tokens)


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(n, 0, 100 + n % 3) for n in range(200)]
    schema = "doc_id long, piece int, length long"
    packed, packed_reversed = (
        packing.pack(table(spark, x, schema)) for x in (rows, rows[::-1])
    )
    assert_same_rows(packed, packed_reversed)


def test_pieces_with_invalid_length_get_null_placement(spark):
    rows = [(1, 0, 2048), (2, 0, 2049), (3, 0, 0), (4, None, None)]
    packed = packing.pack(table(spark, rows, "doc_id long, piece int, length long"))
    assert_same_rows(
        packed, [(*rows[0], 0, 0), *((*row, None, None) for row in rows[1:])]
    )


def test_empty_input_returns_no_rows(spark):
    pieces = packing.tokenize_and_split(
        table(spark, []), bpe.get_vocabulary_path(queries.VOCABULARY)
    )
    assert packing.assemble_sequences(packing.pack(pieces)).count() == 0


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir).toArrow()
    pieces = list(
        expected_pieces(
            read_stored_rows(sample_dir, "documents", "doc_id", "text"), 2048
        )
    )
    assert_same_rows(
        packed.select(range(5)), [(*row[:4], zlib.crc32(row[4])) for row in pieces]
    )
    placements = collect_rows(packed.select(["sequence_id", "offset", "length"]))
    lower_bound = math.ceil(sum(row[3] for row in pieces) / 2048)
    assert count_valid_sequences(placements, PackingRules()) <= 1.01 * lower_bound
