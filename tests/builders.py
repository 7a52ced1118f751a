"""Builders for small test DataFrames. All customers, transactions and requests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.ml.store import ModelStore
from riskloom.sources.tables import create_local_df

BASE_TIME = datetime(2024, 1, 1)

DEFAULT_TRANSACTION = {
    "batch_id": "B-1",
    "account_id": "A-1",
    "subscription_id": "S-1",
    "customer_id": "C-1",
    "currency_code": "XTS",
    "country_code": 999,
    "provider_id": "PV-1",
    "product_id": "PD-1",
    "product_category": "fares",
    "channel_id": "CH-1",
    "amount": 100.0,
    "transaction_value": 100.0,
    "transaction_start_time": BASE_TIME,
    "pricing_strategy": 2,
    "fraud_result": 0,
}

DEFAULT_RECORD = {
    "transaction_id": "T-1",
    "account_id": "A-1",
    "customer_id": "C-1",
    "amount": 250.0,
    "transaction_value": 250.0,
    "transaction_hour": 9,
    "transaction_day": 17,
    "transaction_month": 3,
    "transaction_year": 2024,
    "is_weekend": 1,
    "total_transaction_value": 2000.0,
    "avg_transaction_value": 250.0,
    "transaction_count": 8,
    "recency": 4,
    "frequency": 8,
    "monetary": 2000.0,
}

_WEIGHT_FIELDS = ", ".join(f"{name}: double" for name in schemas.SCORING_FEATURES)
_RUN_SCHEMA = (
    "run_id bigint, session_id bigint, experiment_name string, run_name string, status string, "
    "model_type string, ended_at timestamp_ntz, accuracy double, precision_score double, "
    "recall_score double, f1_score double, roc_auc double, intercept double, "
    f"weights struct<{_WEIGHT_FIELDS}>"
)


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_stream_file(
    directory: Path, name: str, rows: list[dict], schema: StructType
) -> None:
    """Atomically write one Parquet file to a directory, simulating a stream producer."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / f".{name}"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    temp_path.rename(directory / f"{name}.parquet")


def make_numeric_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Build a DataFrame of double columns."""
    rows = [
        [None if x is None else float(x) for x in row] for row in zip(*columns.values())
    ]
    return create_local_df(spark, rows, ", ".join(f"{name} double" for name in columns))


def make_transactions(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one transaction per dict in `overrides`, using defaults for unspecified fields."""
    rows = [
        {"transaction_id": f"T-{i}", **DEFAULT_TRANSACTION, **row}
        for i, row in enumerate(overrides)
    ]
    return make_df(spark, rows, schemas.TRANSACTION_SCHEMA)


def make_delivery(delivery_id: int, transaction_id: str, **overrides) -> dict:
    ids = {"delivery_id": delivery_id, "transaction_id": transaction_id}
    return {**ids, "arrived_at": BASE_TIME, **DEFAULT_TRANSACTION, **overrides}


def make_record(record_id: int, **overrides) -> dict:
    return {
        "record_id": record_id,
        "received_at": BASE_TIME,
        **DEFAULT_RECORD,
        **overrides,
    }


def make_request(
    request_id: int, endpoint: str, body, received_at: datetime = BASE_TIME
) -> dict:
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    metadata = {"request_id": request_id, "received_at": received_at}
    return {**metadata, "endpoint": endpoint, "body": payload}


def log_runs(spark: SparkSession, store_dir: Path, *overrides: dict) -> ModelStore:
    """Add finished logistic regression runs, in which risk rises with recency, to a model store."""
    defaults = {
        "session_id": 1,
        "experiment_name": "checkout",
        "status": "FINISHED",
        "model_type": "logistic_regression",
        "ended_at": BASE_TIME,
        "roc_auc": 0.7,
        "intercept": -1.0,
        "weights": {"recency": 0.1},
    }
    runs = [{**defaults, **run} for run in overrides]
    schema = StructType.fromDDL(_RUN_SCHEMA)
    write_stream_file(
        store_dir / "model_runs.parquet", str(runs[0]["run_id"]), runs, schema
    )
    return ModelStore(spark, str(store_dir))


def make_segmented_transactions(
    spark: SparkSession, customers_per_segment: int = 20
) -> DataFrame:
    """Build transactions for 'lapsed', 'casual' and 'loyal' customers, IDs prefixed by segment."""
    rng = np.random.default_rng(5)
    profiles = {
        "lapsed": (80, 2, 20.0),
        "casual": (10, 6, 100.0),
        "loyal": (1, 25, 400.0),
    }
    rows = [
        {
            "customer_id": f"{segment}-{i}",
            "transaction_start_time": BASE_TIME
            - timedelta(days=recency_days + rng.uniform(0, 5)),
            "transaction_value": round(avg_value * rng.uniform(0.9, 1.1)) * 1.0,
            "product_category": str(rng.choice(["fares", "food", segment])),
            "channel_id": f"CH-{rng.integers(3)}",
        }
        for segment, (recency_days, frequency, avg_value) in profiles.items()
        for i in range(customers_per_segment)
        for _ in range(frequency)
    ]
    return make_transactions(spark, *rows)
