import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    spanning_links,
)
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpus import make_documents, prose, with_conflicting_columns, words

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        tokens[i : i + 3] for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_components(fingerprints, max_distance=2):
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints, a, b, max_distance)
    ]
    roots = {key: key for key in fingerprints}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def is_within_hamming_distance(fingerprints, a, b, max_distance):
    return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a b",
        "A\x0bb\r\nC",
        "É\xa0é \x1c x y",
        "a a a a b",
    ]
    texts.append(" ".join(words(random.Random(6), 200_000)))
    rows = (
        make_documents(spark, enumerate(texts))
        .select("doc_id", simhash("text"))
        .collect()
    )
    assert [value % 2**64 for _, value in sorted(rows)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(max_distance=3, segments=8, tile_rows=16),
        SimHashSettings(max_distance=1, segments=2, tile_rows=8),
    ],
)
def test_spanning_links_yield_same_components_as_brute_force(spark, settings):
    rng = random.Random(7)
    unsigned = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(250):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(58, 64)]), rng.randint(1, 4)
        )
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in flipped_bits))
    signed = {value - (value >> 63 << 64) for value in unsigned}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in signed], "fingerprint bigint"
    )
    roots = dict(
        connected_components(spanning_links(fingerprints_df, settings)).collect()
    )
    expected = brute_force_components(
        {value: value for value in signed}, settings.max_distance
    )
    assert {value: roots.get(value, value) for value in signed} == expected


def test_grouping_and_deduplication_handle_nulls_and_duplicate_ids(spark):
    rng = random.Random(8)
    base_text, second_text, third_text = (prose(rng, 300) for _ in range(3))
    rows = [
        (5, base_text),
        (5, base_text),
        (3, base_text.upper() + " x"),
        (None, base_text),
        (7, second_text),
        (7, third_text),
    ]
    rows += [(8, None), (9, ""), (None, "only this one"), (None, "only this one")]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "first", "document"
    )
    groups = [
        (row.doc_id, row.component_id) for row in near_duplicate_groups(docs).collect()
    ]
    expected = [(5, 3), (5, 3), (3, 3), (None, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert sorted(groups, key=repr) == sorted(expected + [(None, None)] * 2, key=repr)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    deduped_rows = sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=repr
    )
    assert deduped_rows == sorted([rows[2], *rows[4:7], rows[8]], key=repr)


def test_heavily_duplicated_row_is_kept_once(spark):
    ids_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    deduped_df = drop_near_duplicates(
        ids_df.selectExpr("doc_id", "printf('text %d', doc_id) AS text")
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        0,
        *(n for n in range(3000) if n % 3),
    ]


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data):
    docs = read_table(spark, small_data, "documents").collect()
    fingerprints = {doc.doc_id: plain_fingerprint(doc.text) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints).items()
    ]
    assert sorted(queries.near_duplicate_groups(spark, small_data).collect()) == sorted(
        expected
    )
