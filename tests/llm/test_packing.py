"""Test sequence packing invariants and exact round trips of token ids."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    PIECE_COLUMNS,
    expected_pieces,
    random_text,
    validate_sequence_lengths,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tillbook.llm.packing.genetic import GeneticPacker
from tillbook.llm.packing.islands import EvolutionConfig, _migrate, pack_pieces
from tillbook.llm.packing.pieces import assemble_sequences, tokenize_into_pieces
from tillbook.llm.queries import PACKING_TOKENIZER, packed_pieces, read_corpus_table


def test_sample_is_split_correctly_and_packed_near_optimally(spark, sample):
    packed_df = packed_pieces(spark, sample)
    data = rows(read_corpus_table(spark, sample, "documents"), "doc_id", "text")
    assert_same_rows(rows(packed_df, *PIECE_COLUMNS), expected_pieces(data, 2_048))
    sequence_lengths = validate_sequence_lengths(packed_df, 2_048)
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2_048 + 1


def test_evolution_improves_on_suboptimal_best_fit_decreasing(spark):
    # Best-fit decreasing pairs the 40s, and then needs a bin for every three 30s.
    pieces_df = table(spark, [(40,)] * 12 + [(30,)] * 24, "length long")
    greedy_df = pack_pieces(
        pieces_df, 100, evolution=EvolutionConfig(1, 1, children=0, epochs=1)
    )
    assert len(validate_sequence_lengths(greedy_df, 100)) == 14
    assert len(validate_sequence_lengths(pack_pieces(pieces_df, 100), 100)) == 12


def test_offspring_are_valid_packings_and_best_cost_never_increases():
    rng = np.random.default_rng(0)
    lengths = np.sort(rng.integers(1, 101, 300))[::-1]
    packer = GeneticPacker(lengths, 100, rng)
    population = packer.founders(4)
    for parent_a, parent_b in zip(population * 10, population[::-1] * 10):
        for child in (packer.crossover(parent_a, parent_b), packer.mutate(parent_a)):
            bin_loads = np.bincount(child, lengths)
            assert 0 < bin_loads.min() and bin_loads.max() <= 100
    assert packer.cost(packer.evolve(population, 4, 50)[0]) <= min(
        map(packer.cost, population)
    )


def test_only_elite_individuals_migrate_to_next_island(spark):
    individuals_df = table(spark, [(0, 0), (0, 1), (2, 0)], "island int, rank int")
    assert sorted(rows(_migrate(individuals_df, 3))) == [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_multi_pool_packing_is_deterministic_and_assigns_each_piece_once(spark):
    rng = random.Random(0)
    data = [(n, rng.randint(1, 64)) for n in range(400)] + [(None, 7)] * 200
    pieces_df = table(spark, data, "doc_id long, length long")
    pieces_df = with_conflicting_columns(
        pieces_df, "pool", "offset", "sequence_id", "serial", "bin"
    )
    packed_df, rerun_df = (pack_pieces(pieces_df, 64, pool_size=100) for _ in range(2))
    assert packed_df.columns == pieces_df.columns
    assert_same_rows(rows(packed_df, "doc_id", "length"), data)
    assert_same_rows(rows(packed_df), rows(rerun_df))
    assert (
        len(validate_sequence_lengths(packed_df, 64))
        <= 1.1 * sum(length for _, length in data) / 64
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    data = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (None, "a b"),
        (3, "a " * 15),
        (4, "a " * 16),
    ]
    data.append((5, random_text(0, 20_000)))
    docs = with_conflicting_columns(table(spark, data), "length", "ids")
    packed_df = pack_pieces(tokenize_into_pieces(docs, PACKING_TOKENIZER, 16), 16)
    expected = list(expected_pieces(data, 16))
    assert_same_rows(rows(packed_df, *PIECE_COLUMNS), expected)
    actual = [
        (doc_id, zlib.crc32(np.array(ids[start:stop], "<u4")))
        for _, ids, doc_ids, offsets in rows(assemble_sequences(packed_df))
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], None])
    ]
    assert_same_rows(actual, [(piece[0], piece[-1]) for piece in expected])


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(tokenize_into_pieces(table(spark, []), PACKING_TOKENIZER)).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(None,), (0,), (9,), (8,)], "length long"), 8)
