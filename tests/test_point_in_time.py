import statistics
from datetime import timedelta

import numpy as np
from pyspark.sql.functions import spark_partition_id

from riskloom.operators.point_in_time import with_point_in_time_features
from riskloom.schemas import PURCHASE_SCHEMA
from riskloom.sources.tables import create_local_df
from tests.builders import BASE_TIME
from tests.support import LARGE_DATA_SETTINGS, configured


def test_features_use_full_history_when_customer_spans_partitions(spark):
    rng = np.random.default_rng(8)
    amount_fns = {
        "busy": lambda hour: None if hour < 60 else 1e6 + rng.normal(),
        "steady": lambda hour: 0.1,
        "valueless": lambda hour: None,
    }
    customers = rng.choice(list(amount_fns), 400, p=[0.7, 0.25, 0.05]).tolist()
    hours = rng.integers(0, 150, 400).tolist()
    rows = [
        (c, BASE_TIME + timedelta(hours=h), amount_fns[c](h))
        for c, h in zip(customers, hours)
    ]
    with configured(spark, LARGE_DATA_SETTINGS):
        features_df = with_point_in_time_features(
            create_local_df(spark, rows, PURCHASE_SCHEMA)
        )
        results = features_df.withColumn("task", spark_partition_id()).collect()
    assert (
        len(results) == len(rows)
        and max(np.bincount([row.task for row in results])) < 80
    )
    for customer, as_of_time, _, *actual, _ in results:
        prior_rows = [row for row in rows if row[0] == customer and row[1] < as_of_time]
        non_null_values = [value for _, _, value in prior_rows if value is not None]
        elapsed_days = [(as_of_time - time).days for _, time, _ in prior_rows]
        expected = [
            len(non_null_values),
            sum(non_null_values),
            statistics.mean(non_null_values) if non_null_values else None,
            statistics.stdev(non_null_values) if len(non_null_values) > 1 else 0,
            min(elapsed_days, default=None),
            max(elapsed_days, default=None),
        ]
        np.testing.assert_allclose(np.array(actual, float), np.array(expected, float))


def test_empty_input_returns_empty_result(spark):
    assert with_point_in_time_features(
        create_local_df(spark, [], PURCHASE_SCHEMA)
    ).isEmpty()
