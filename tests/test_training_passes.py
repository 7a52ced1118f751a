"""Tests for scan counts and intermediate result sizes on large training sets."""

import numpy as np
import pytest

from riskloom.ml import blocks
from riskloom.operators import evaluation


def test_validation_aggregates_to_one_row_per_distinct_risk(spark):
    block = (
        0,
        np.tile([[0.2, 0.2, 0.7]], 100),
        np.tile(np.int8([0, 1, 1]), 100),
        np.arange(300),
    )
    blocks_rdd = spark.sparkContext.parallelize([block, block], 2)
    counts_df = blocks.count_labels_by_risk(
        spark, blocks_rdd, [lambda x: x[0], lambda x: 1 - x[0]]
    )
    assert counts_df.count() == 8
    auc_df = evaluation.roc_auc_from_counts(counts_df, "model_no", "risk")
    assert sorted(auc_df.collect()) == [(0, 400, 200, 0.75), (1, 400, 200, 0.25)]
