"""Exact top-k search by integer inner product, with a ball tree per shard.

Query blocks are run against the shards in waves of increasing size. Results are merged after each
wave, and each query's current kth score becomes its threshold for the next wave. Those shards can
then prune from the first tree node and return only candidates that beat the threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from riskloom.llm.ball_tree import HIGHEST, LOWEST, TopKSearch, build_tree
from riskloom.sources.scratch import materialise, staged

_HITS_SCHEMA = "query_row bigint, query_id bigint, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They affect performance but not the result.

    Each task holds one shard and one query block, each limited to roughly `task_components` vector
    components. There are at least `min_shards` shards, and each wave multiplies the total number of
    shards searched by `wave_growth`.
    """

    task_components: int = 2**22
    min_shards: int = 16
    wave_growth: int = 16
    leaf_rows: int = 128

    def __post_init__(self) -> None:
        if (
            min(
                self.task_components,
                self.min_shards,
                self.wave_growth - 1,
                self.leaf_rows,
            )
            < 1
        ):
            raise ValueError("Sizes must be positive, and wave_growth at least 2")

    def waves(self, n_shards: int) -> list[range]:
        """Return the range of shard ids searched in each wave."""
        wave_start = n_shards // self.wave_growth
        return (
            [*self.waves(wave_start), range(wave_start, n_shards)] if n_shards else []
        )


def quantise_vector(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(`scale` * x) as a double, preserving null, NaN and infinities."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return transform(vector, quantise_component)


def top_k_inner_product(
    queries: DataFrame, corpus: DataFrame, k: int, layout: SearchLayout = SearchLayout()
) -> DataFrame:
    """Return up to k top-scoring matches per query as (`query_id`, `rank`, `vec_id`, `score`).

    Both inputs need a `vec_id` and an integer-valued `vector`, such as the output of
    `quantise_vector`; other columns are ignored. A query never matches its own id, and ties are
    broken by the smaller `vec_id`. Rows with a null id, a null vector, or a null or non-finite
    component are excluded. Shorter vectors are zero-padded. Duplicate rows count as separate
    queries or candidates. Scores are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, query_count, query_dim = _prepare_vectors(queries)
    corpus, corpus_count, corpus_dim = _prepare_vectors(corpus)
    dim = max(query_dim, corpus_dim, 1)
    n_blocks = max(math.ceil(query_count * dim / layout.task_components), 1)
    n_shards = max(
        math.ceil(corpus_count * dim / layout.task_components), layout.min_shards
    )
    queries = queries.withColumn("block", pmod(F.hash("row"), lit(n_blocks)))
    corpus = corpus.withColumn("shard", pmod(F.hash("row"), lit(n_shards)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, dim, layout.leaf_rows)

    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    top_k = queries.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(
        0
    )
    for wave in layout.waves(n_shards):
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_row AS row", "score AS floor_score", "vec_id AS floor_id"
        )
        wave_queries = queries.join(thresholds, "row", "left").withColumn(
            "shard", _explode_range(wave)
        )
        wave_corpus = corpus.filter(col("shard").between(wave[0], wave[-1]))
        hits = (
            wave_corpus.select(
                "vec_id",
                "vector",
                "shard",
                _explode_range(range(n_blocks)).alias("block"),
            )
            .groupBy("shard", "block")
            .cogroup(wave_queries.groupBy("shard", "block"))
            .applyInArrow(search, _HITS_SCHEMA)
        )
        merged = hits.unionByName(top_k.drop("rank")).withColumn("rank", rank)
        top_k = staged(merged.filter(col("rank") <= k))
    return top_k.select("query_id", "rank", "vec_id", "score")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows with a stable `row` id, their count and the maximum vector dimension."""
    vectors = df.selectExpr("bigint(vec_id)", "CAST(vector AS array<double>)").filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity'))"
    )
    indexed = materialise(vectors.withColumn("row", monotonically_increasing_id()))
    count, max_dim = indexed.agg(F.count("*"), F.max(size("vector"))).first()
    return indexed, count, max_dim or 0


def _vectors_to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), dim))
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    if (matrix % 1).any():
        raise ValueError("Vectors must hold whole numbers; quantise them first")
    return matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, dim: int, leaf_rows: int
) -> pa.Table:
    hits = [np.empty((4, 0), np.int64)]
    if shard.num_rows and block.num_rows:
        ids = shard["vec_id"].to_numpy()
        points = _vectors_to_matrix(shard["vector"], dim)
        root = build_tree(points, leaf_rows)
        for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
            batch = block.slice(start, _QUERY_BATCH_SIZE)
            query_rows = batch["row"].to_numpy()
            query_ids = batch["vec_id"].to_numpy()
            search = TopKSearch(
                query_ids,
                _vectors_to_matrix(batch["vector"], dim),
                batch["floor_score"].fill_null(LOWEST).to_numpy(),
                batch["floor_id"].fill_null(HIGHEST).to_numpy(),
                k,
            )
            query_idx, hit_ids, scores = search.run(root, ids, points)
            hits.append(
                np.stack([query_rows[query_idx], query_ids[query_idx], hit_ids, scores])
            )
    return pa.table(list(np.hstack(hits)), ["query_row", "query_id", "vec_id", "score"])
