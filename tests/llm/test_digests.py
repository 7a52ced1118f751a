import math
import random
import zlib
from itertools import combinations

from riskloom.llm.digests import (
    BUCKETS,
    MAX_DIFFERENCE,
    digest_distance,
    digest_similarity,
    quartile_digest,
)
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import make_documents, prose


def plain_digest(text):
    data = (text or "").encode()
    padded, counts = bytes(4) + data, [0] * BUCKETS
    for offset, byte in enumerate(data):
        for salt, (first, second) in enumerate(
            combinations(padded[offset : offset + 4], 2), start=1
        ):
            hashed = (
                (salt << 24 | first << 16 | second << 8 | byte) * 0x85EBCA6B % 2**32
            )
            counts[(hashed ^ hashed >> 13) * 0xC2B2AE35 % 2**32 * BUCKETS >> 32] += 1
    q1, q2, q3 = (sorted(counts)[BUCKETS * quartile // 4 - 1] for quartile in (1, 2, 3))
    codes = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    header = [zlib.crc32(data) % 256, round(4 * math.log2(len(data) + 1))]
    header += [16 * q1 // (q3 or 1), 16 * q2 // (q3 or 1)]
    return bytes(header).hex() + f"{int(codes, 4):0{BUCKETS // 2}x}"


def compute_pair_measure(spark, pairs, measure):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    df = create_local_df(spark, rows, "n int, a string, b string")
    return [value for _, value in sorted(df.select("n", measure).collect())]


def test_digest_matches_reference_implementation(spark):
    rng = random.Random(10)
    texts = [None, "", "a", "é😀", "x" * 500, prose(rng, 3), prose(rng, 700)]
    result = make_documents(spark, enumerate(texts)).select(
        "doc_id", quartile_digest("text")
    )
    assert [digest for _, digest in sorted(result.collect())] == list(
        map(plain_digest, texts)
    )
    assert make_documents(spark, []).select(quartile_digest("text")).collect() == []


def test_similarity_decreases_with_edit_size_regardless_of_position(spark):
    rng = random.Random(11)
    text, other = prose(rng, 60), prose(rng, 60)
    edit_sizes = [0, 30, 600, 1800, len(text)]
    measure = digest_similarity(quartile_digest("a"), quartile_digest("b"))
    for edit in (
        lambda n: other[:n] + text[n:],
        lambda n: text[: len(text) - n] + other[:n],
    ):
        scores = compute_pair_measure(
            spark, [(text, edit(size)) for size in edit_sizes], measure
        )
        assert scores[0] == 1 and scores[1] > 0.9 and scores[-1] >= 0
        assert all(previous > current for previous, current in zip(scores, scores[1:]))


def test_distance_is_symmetric_bounded_and_null_for_invalid_digests(spark):
    def make_digest(header="00000000", body=""):
        return header + body.ljust(BUCKETS // 2, "0")

    cases = {
        make_digest(): 0,
        make_digest(body="1b"): 0 + 1 + 2 + 6,
        make_digest(header="ff020100"): 1 + 8 + 4,
        make_digest(body="f" * (BUCKETS // 2)): MAX_DIFFERENCE,
        "00": None,
        "no digest": None,
        None: None,
    }
    pairs = [(make_digest(), other) for other in cases]
    assert compute_pair_measure(spark, pairs, digest_distance("a", "b")) == list(
        cases.values()
    )
    assert compute_pair_measure(spark, pairs, digest_distance("b", "a")) == list(
        cases.values()
    )
