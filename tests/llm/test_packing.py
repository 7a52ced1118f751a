import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from riskloom.llm import queries
from riskloom.llm.packing import (
    attention_costs,
    best_fit,
    build_sequences,
    pack_documents,
)
from riskloom.llm.tokens import Tokenizer
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpus import make_documents, prose, with_conflicting_columns

COSTS = attention_costs([16, 32, 64], break_even=256)
SCHEMA = "doc_id bigint, n_tokens bigint"


@pytest.fixture(scope="module")
def encode():
    """Return a reference encoder that loads the same vocabulary with Hugging Face tokenizers."""
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def assert_valid_packing(placements, capacities):
    """Assert each sequence has no gaps and the smallest capacity that fits; return total capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk.sequence_offset):
        assert chunk.sequence_offset == sum(
            c.n_tokens for c in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        used_tokens = sum(chunk.n_tokens for chunk in chunks)
        min_capacity = min(
            capacity for capacity in capacities if capacity >= used_tokens
        )
        assert {(chunk.sequence_tokens, chunk.capacity) for chunk in chunks} == {
            (used_tokens, min_capacity)
        }
    return sum(chunks[0].capacity for chunks in sequences.values())


def pack_sizes(sizes, costs):
    return [
        (bin_.capacity, [sizes[i] for i in bin_.items])
        for bin_ in best_fit(sizes, costs)
    ]


def test_best_fit_places_item_in_tightest_bin():
    assert pack_sizes([14, 9, 9, 2], {20: 1}) == [(20, [14]), (20, [9, 9, 2])]


def test_best_fit_selects_capacity_by_cost_and_shrinks_underfilled_bins():
    assert pack_sizes([5, 5, 5, 5], {8: 8, 16: 16}) == [(16, [5, 5, 5]), (8, [5])]
    assert pack_sizes([5, 5, 5, 5], {8: 8, 16: 30}) == [(8, [5])] * 4
    assert pack_sizes([3], {4: 9, 8: 2}) == [(8, [3])]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 64), max_size=40))
def test_multiple_capacities_never_cost_more_than_largest_alone(sizes):
    sizes.sort(reverse=True)
    bins = best_fit(sizes, COSTS)
    assert sorted(i for bin_ in bins for i in bin_.items) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in bin_.items) <= bin_.capacity for bin_ in bins)
    assert sum(COSTS[bin_.capacity] for bin_ in bins) <= COSTS[64] * len(
        best_fit(sizes, {64: 1})
    )


def test_every_token_is_placed_once_regardless_of_partitioning(spark):
    rng = random.Random(12)
    rows = [(doc_id, rng.randint(1, 70)) for doc_id in range(300)]
    rows += [
        (300, 1000),
        (301, 128),
        (302, 0),
        (303, None),
        (304, -1),
        (None, 9),
        *[(7, 5)] * 150,
    ]
    lengths_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "rank", "shard", "at"
    )
    placements = pack_documents(lengths_df, COSTS, shard_pieces=100).collect()
    assert_valid_packing(placements, COSTS)
    placed_tokens = Counter(
        (p.doc_id, p.token_start + offset)
        for p in placements
        for offset in range(p.n_tokens)
    )
    assert placed_tokens == Counter(
        (doc_id, offset) for doc_id, n_tokens in rows for offset in range(n_tokens or 0)
    )
    repartitioned_placements = pack_documents(
        lengths_df.repartition(5), COSTS, shard_pieces=100
    ).collect()
    assert Counter(repartitioned_placements) == Counter(placements)
    assert pack_documents(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_packed_sequences_round_trip_document_tokens(spark, encode):
    rng = random.Random(13)
    texts = [
        None,
        "",
        "é😀 <|endoftext|>  \n it's",
        *(prose(rng, n) for n in (1, 2, 5, 900)),
    ]
    tokenizer = Tokenizer()
    tokens_df = make_documents(spark, enumerate(texts)).withColumn(
        "token_ids", tokenizer.ids("text")
    )
    placements_df = pack_documents(
        tokens_df.withColumn("n_tokens", tokenizer.count("text")), COSTS
    )
    sequences = build_sequences(placements_df, tokens_df, tokenizer.free_id).collect()
    tokens_by_sequence = {row.sequence_id: row.token_ids for row in sequences}
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(placements_df.collect()):
        token_ids = tokens_by_sequence[chunk.sequence_id]
        assert token_ids[chunk.sequence_tokens :] == [50256] * (
            chunk.capacity - chunk.sequence_tokens
        )
        tokens_by_doc[chunk.doc_id] += token_ids[chunk.sequence_offset :][
            : chunk.n_tokens
        ]
    assert [tokens_by_doc[doc_id] for doc_id in range(len(texts))] == list(
        map(encode, texts)
    )


def test_counts_tokens_in_very_long_word(spark):
    long_word_df = spark.range(1).select(repeat(lit("ab"), 1_000_000).alias("text"))
    assert (
        400_000 < long_word_df.select(Tokenizer().count("text")).first()[0] <= 1_000_000
    )


def test_query_packs_all_tokens_with_little_padding(spark, small_data, encode):
    placements = queries.packed_sequences(spark, small_data).collect()
    total_capacity = assert_valid_packing(placements, attention_costs())
    token_counts = Counter()
    for chunk in placements:
        token_counts[chunk.doc_id] += chunk.n_tokens
    docs = read_table(spark, small_data, "documents").collect()
    assert token_counts == Counter({doc.doc_id: len(encode(doc.text)) for doc in docs})
    assert token_counts.total() / total_capacity > 0.93
    assert len({chunk.capacity for chunk in placements}) > 1
