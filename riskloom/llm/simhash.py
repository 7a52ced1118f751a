"""SimHash near-duplicate detection, using a grid index over per-segment bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments'
popcounts. Flipping a bit moves the point by one step, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints. Each point is assigned to all
grid cells within half the maximum distance. Any two points in range therefore share a cell, where
their exact Hamming distance is checked.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskloom.llm.components import connected_components
from riskloom.llm.frames import join_lookup, document_key, unused_column_prefix
from riskloom.llm.texts import map_text
from riskloom.sources.scratch import materialise

BITS = 64
SEED = 42

# Split into chunks of about 1 MB at word boundaries, to avoid large word lists for long texts.
_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate matching and for the grid index.

    `segments` and `tile_rows` affect performance but not the result. With 32 segments and a
    distance of 2, a fingerprint is assigned to about 49 cells and collides with one in 10^10
    unrelated fingerprints; with 16 segments, it is 31 cells and one in 10^6. Cells with more than
    `tile_rows` fingerprints are split into tiles, and each pair of tiles is compared independently.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if self.segments not in (2, 4, 8, 16, 32):
            raise ValueError("segments must be 2, 4, 8, 16 or 32")
        if self.shingle_words < 1 or self.tile_rows < 1 or self.max_distance < 0:
            raise ValueError("Sizes must be positive, and max_distance at least 0")

    @property
    def segment_bits(self) -> int:
        return BITS // self.segments


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, including duplicates. Text shorter than one shingle
    is treated as a single shingle. Null text and text without words have fingerprint 0.
    """
    return map_text(
        partial(_compute_simhash, shingle_words=shingle_words), text, "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for each (`doc_id`, `text`) row.

    `component_id` is the smallest `doc_id` in the connected component of matching fingerprints, and
    is null only if every id in the component is null. Null and empty texts are matched like any
    other text. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    grouped = join_lookup(
        fingerprints, _find_canonical_documents(fingerprints, settings), "fingerprint"
    )
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row, with all its columns, from each group in `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls last and ties broken by text hash. A hash
    join against the retained keys avoids sorting the texts. Only rows with identical id and text,
    which share a key, need a sort to be deduplicated.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    temp_col = unused_column_prefix(docs)
    canonical_keys = (
        _find_canonical_documents(fingerprints, settings)
        .selectExpr("first AS document")
        .distinct()
    )
    key_counts = fingerprints.groupBy("document").agg(F.count("*").alias(temp_col))
    canonical_counts = materialise(
        key_counts.join(canonical_keys, "document", "left_semi")
    )
    canonical_docs = join_lookup(
        docs,
        canonical_counts.hint("shuffle_hash"),
        {"document": document_key()},
        "inner",
    )
    deduplicated = (
        canonical_docs.filter(col(temp_col) > 1)
        .withColumn(temp_col, document_key())
        .dropDuplicates([temp_col])
    )
    return (
        canonical_docs.filter(col(temp_col) == 1)
        .drop(temp_col)
        .union(deduplicated.drop(temp_col))
    )


def spanning_links(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges (`a`, `b`) that span each connected component of distinct `fingerprint`s.

    The components are the same as if every pair within `max_distance` were linked. A cell contains
    only distinct fingerprints with nearly identical segment counts, so even a very large cluster of
    near duplicates is spread over many cells. Oversized cells are compared tile by tile, and each
    tile emits fewer edges than it has members, regardless of how many of its pairs match.
    """
    cell_size = F.count("*").over(Window.partitionBy("cell"))
    cell_entries = _assign_grid_cells(fingerprints, settings).withColumn(
        "population", cell_size
    )
    n_tiles = ceil(col("population") / settings.tile_rows)
    tiled = cell_entries.filter("population > 1").select(
        "cell",
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_tiles).alias("tile"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other"),
    )
    tile_pairs = tiled.groupBy(
        "cell", least("tile", "other"), greatest("tile", "other")
    )
    members = tile_pairs.agg(collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return members.mapInArrow(
        partial(_link_tiles, settings=settings), "a bigint, b bigint"
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint = simhash("text", settings.shingle_words).alias("fingerprint")
    return materialise(docs.select(document_key().alias("document"), fingerprint))


def _find_canonical_documents(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Map each `fingerprint` to its group's `first` document, deduplicating before the search."""
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    roots = connected_components(spanning_links(distinct, settings))
    with_roots = join_lookup(distinct, roots, {"node": col("fingerprint")})
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return join_lookup(with_roots, canonical_keys, "root").select(
        "fingerprint", "first"
    )


def _assign_grid_cells(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return (`fingerprint`, `cell`) for each cell in range. Cell ids encode coordinates as digits."""
    width = settings.segment_bits
    strides = [(width + 1) ** segment for segment in range(settings.segments)]
    cell_expr = " + ".join(
        f"bit_count(shiftrightunsigned(fingerprint, {segment * width}) & {2**width - 1}) * {stride}L"
        for segment, stride in enumerate(strides)
    )
    neighbour_offsets = ", ".join(
        f"({stride}L, {step})" for stride in strides for step in (-1, 1)
    )
    entries = fingerprints.selectExpr("fingerprint", f"{cell_expr} AS cell")
    for hop in range((settings.max_distance + 1) // 2):
        entries = (
            entries.selectExpr(
                "*", f"inline(array((1L, 0), {neighbour_offsets})) AS (place, step)"
            )
            .filter(f"(cell DIV place) % {width + 1} + step BETWEEN 0 AND {width}")
            .selectExpr("fingerprint", "cell + step * place AS cell")
        )
        if hop:
            entries = entries.distinct()
    return entries


def _link_tiles(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _link_members(tile.values.to_numpy(), settings) for tile in batch["members"]
        ]
        if edges:
            yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])


def _link_members(members: np.ndarray, settings: SimHashSettings) -> np.ndarray:
    """Link each fingerprint to the smallest one in its connected component within the tile."""
    members = np.sort(members)
    bits = members.view(np.uint64)
    shifts = np.arange(0, BITS, settings.segment_bits, dtype=np.uint64)
    segments = (bits[:, None] >> shifts) & np.uint64(2**settings.segment_bits - 1)
    points = np.bitwise_count(segments).astype(np.int8)
    manhattan = np.abs(points[:, None] - points).sum(axis=2)
    left, right = np.nonzero(manhattan <= settings.max_distance)
    is_match = np.bitwise_count(bits[left] ^ bits[right]) <= settings.max_distance
    left, right = left[is_match], right[is_match]

    roots = np.arange(len(members))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        roots = roots[roots]
    edges = np.stack([members, members[roots]])
    return edges[:, edges[0] != edges[1]]


def _shingle_hashes(text: str, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, one chunk of text at a time."""
    words, has_shingle = [], False
    for chunk in _CHUNK_PATTERN.finditer(text.encode().lower()):
        words += chunk[0].split()
        count = len(words) - shingle_words + 1
        if count > 0:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count
            )
            words, has_shingle = words[count:], True
    if words and not has_shingle:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def _compute_simhash(text: str, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])
