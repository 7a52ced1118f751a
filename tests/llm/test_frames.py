import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from riskloom.llm.components import connected_components
from riskloom.llm.frames import join_lookup
from riskloom.llm.texts import map_text
from riskloom.llm.tree_order import depth_first_order
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import configured, collect_by_key, values

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_join_lookup_is_null_safe_and_overwrites_only_lookup_columns(spark):
    df = with_conflicting_columns(
        create_local_df(spark, [(1,), (None,), (3,)], "key int"), "value", "_workkey"
    )
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], "key int, value string"
    )
    joined_df = join_lookup(df, lookup_df, "key")
    assert joined_df.columns == df.columns
    rows_by_key = collect_by_key(joined_df, "key")
    assert {key: row.value for key, row in rows_by_key.items()} == {
        1: "one",
        None: "none",
        3: None,
    }
    assert rows_by_key[1]["_workkey"] == rows_by_key[1]["a.b"] == "theirs"


def test_join_lookup_splits_skewed_key_across_partitions(spark):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 997) key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first"))
    with configured(spark, SKEW_JOIN_SETTINGS):
        joined_pdf = (
            join_lookup(df, lookup_df, "key")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(joined_pdf) == 90_000
    assert joined_pdf[joined_pdf.key == 0].task.value_counts().max() < 10_000


def test_map_text_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    texts_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, string(X'61FF')) AS t(n, text)"
    )
    result_df = texts_df.select(
        "n", map_text(repr, "text", "string").alias("shown")
    ).orderBy("n")
    assert values(result_df, "shown") == ["''", "'a\ufffd'"]


@pytest.mark.parametrize("shape", ["chain", "hub", "random", "none"])
def test_connected_components_match_label_propagation(spark, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 120)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "hub": [(nodes[0], node) for node in nodes],
        "random": [tuple(rng.choices(nodes, k=2)) for _ in range(70)] * 2,
        "none": [],
    }[shape]
    roots = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(
        create_local_df(spark, [*edges, (None, 1)], "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_long_chain_converges_to_single_component(spark):
    components_df = connected_components(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert components_df.groupBy("root").count().collect() == [(0, 20_000)]


@pytest.mark.parametrize("row_nodes", [0, 30, 100])
def test_depth_first_order_matches_recursive_traversal(spark, row_nodes):
    rng = random.Random(2)
    tree_sizes = {0: 1, 1: 20, 21: 70}
    rows = []
    for root, size in tree_sizes.items():
        rows.append((root, None, root, size))
        for node in range(root + 1, root + size):
            parent = rng.choice([root, node - 1, node - 1, rng.randrange(root, node)])
            rows.append((node, parent, root, size))
    parents = {node: parent for node, parent, *_ in rows}
    expected = {}

    def visit(node, depth, order):
        expected[node] = (len(order), depth)
        order.append(node)
        for child in (child for child, parent in parents.items() if parent == node):
            visit(child, depth + 1, order)

    for root in tree_sizes:
        visit(root, 0, [])
    nodes_df = create_local_df(
        spark, rows, "node bigint, parent bigint, root bigint, tree_size bigint"
    )
    order_df = depth_first_order(nodes_df, row_nodes)
    assert {
        node: (position, depth) for node, position, depth in order_df.collect()
    } == expected
