"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Document chunks are placed longest first, each in the open sequence with the least remaining space
that fits it, regardless of that sequence's length. If none has room, a sequence is opened at the
cheapest length that fits the chunk. Finally, each sequence is shrunk to the cheapest length that
fits its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
)

from riskloom.llm.frames import join_lookup
from riskloom.operators.ranking import with_row_index
from riskloom.sources.scratch import materialise

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_ARROW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "capacity": pa.int32(),
        "sequence_tokens": pa.int32(),
        "sequence_offset": pa.int32(),
    }
)
_PLACEMENT_SCHEMA = """doc_id bigint, token_start bigint, n_tokens int,
    sequence_id bigint, capacity int, sequence_tokens int, sequence_offset int"""


@dataclass
class Bin:
    """A sequence being packed. `items` holds indices into the list of sizes."""

    capacity: int
    used: int = 0
    items: list[int] = field(default_factory=list)


def attention_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS, break_even: int = 32_768
) -> dict[int, float]:
    """Return the cost of training on one sequence of each length.

    Attention cost is quadratic in the length, and equals all other costs at length `break_even`.
    """
    return {length: length * (1 + length / break_even) for length in lengths}


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign every token of the documents (`doc_id`, `n_tokens`) to exactly one sequence.

    `costs` maps each allowed length to its cost and defaults to `attention_costs()`. Only documents
    exceeding the maximum length are split. Each output row describes a chunk (`n_tokens` tokens of
    `doc_id`, starting at `token_start`) and its placement: the `sequence_id`, that sequence's
    `capacity` and used `sequence_tokens`, and the chunk's `sequence_offset` within it.

    Chunks are sorted by size and distributed round-robin into shards of at most `shard_pieces`, so
    all shards have the same size distribution. Shards are packed independently. Ties are broken by
    `doc_id`, and the result does not depend on partitioning. Duplicate rows and null ids are packed
    normally. Rows whose `n_tokens` is null or below 1 are dropped. Other columns are ignored.
    """
    costs = dict(attention_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0 or shard_pieces < 1:
        raise ValueError("Lengths, their costs and shard_pieces must be positive")
    max_length = max(costs)
    chunks = (
        lengths.filter("n_tokens > 0")
        .selectExpr(
            "doc_id",
            "n_tokens",
            f"explode(sequence(0L, n_tokens - 1, {max_length})) AS at",
        )
        .selectExpr(
            "bigint(doc_id)",
            "at AS token_start",
            f"int(least(n_tokens - at, {max_length})) n_tokens",
        )
    )
    sort_cols = ["n_tokens", "doc_id", "token_start"]
    ranked, num_chunks = with_row_index(materialise(chunks), sort_cols, "rank")
    num_shards = max(1, math.ceil(num_chunks / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _place_pieces(shard, costs, num_shards)

    sharded = ranked.withColumn("shard", col("rank") % num_shards)
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def build_sequences(placements: DataFrame, tokens: DataFrame, pad_id: int) -> DataFrame:
    """Build the padded `token_ids` for each `sequence_id`, with its chunks' `doc_ids` and `offsets`.

    `tokens` holds the (`doc_id`, `token_ids`) of the packed documents. Duplicate rows are allowed,
    but rows with the same `doc_id` must have the same tokens.
    """
    documents = tokens.select("doc_id", "token_ids").dropDuplicates(["doc_id"])
    chunk_tokens = F.slice(
        "token_ids", col("token_start").cast("int") + 1, col("n_tokens")
    )
    chunk = struct("sequence_offset", "doc_id", chunk_tokens.alias("ids"))
    sequences = join_lookup(placements, documents, "doc_id").groupBy(
        "sequence_id", "capacity"
    )
    content = flatten("pieces.ids")
    padding = array_repeat(lit(pad_id), col("capacity") - F.size(content))
    return sequences.agg(sort_array(collect_list(chunk)).alias("pieces")).select(
        "sequence_id",
        concat(content, padding).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.sequence_offset").alias("offsets"),
    )


def best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> list[Bin]:
    """Return the lowest-cost packing found for `sizes`, which must be in descending order.

    Opening a longer sequence than a chunk needs can be cheaper overall if other chunks fill it.
    Packing therefore runs once with each allowed length as the minimum length for new sequences,
    and the result with the lowest total cost is returned.
    """
    packings = (
        _best_fit_from(sizes, costs, min_length) for min_length in sorted(costs)
    )
    return min(packings, key=lambda bins: sum(costs[bin_.capacity] for bin_ in bins))


def _best_fit_from(
    sizes: Sequence[int], costs: Mapping[int, float], min_length: int
) -> list[Bin]:
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))

    def find_cheapest_length(n_tokens: int) -> int:
        return next(length for length in lengths_by_cost if length >= n_tokens)

    bins: list[Bin] = []
    free_space: list[tuple[int, int]] = []
    for item_index, size in enumerate(sizes):
        best_position = bisect_left(free_space, (size, 0))
        if best_position < len(free_space):
            _, bin_index = free_space.pop(best_position)
        else:
            bin_index = len(bins)
            bins.append(Bin(find_cheapest_length(max(size, min_length))))
        target_bin = bins[bin_index]
        target_bin.items.append(item_index)
        target_bin.used += size
        if target_bin.used < target_bin.capacity:
            insort(free_space, (target_bin.capacity - target_bin.used, bin_index))
    for bin_ in bins:
        bin_.capacity = find_cheapest_length(bin_.used)
    return bins


def _place_pieces(
    shard: pa.Table, costs: Mapping[int, float], num_shards: int
) -> pa.Table:
    shard = shard.sort_by([("n_tokens", "descending"), ("rank", "ascending")])
    shard_id = shard["shard"][0].as_py()
    sizes = shard["n_tokens"].to_pylist()
    row_indices, placements = [], []
    for bin_index, bin_ in enumerate(best_fit(sizes, costs)):
        offset = 0
        for item_index in bin_.items:
            row_indices.append(item_index)
            placements.append(
                (shard_id + bin_index * num_shards, bin_.capacity, bin_.used, offset)
            )
            offset += sizes[item_index]
    result = shard.select(["doc_id", "token_start", "n_tokens"]).take(row_indices)
    for arrow_field, values in zip(
        _PLACEMENT_ARROW_SCHEMA, zip(*placements), strict=True
    ):
        result = result.append_column(arrow_field, pa.array(values, arrow_field.type))
    return result
