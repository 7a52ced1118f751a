"""Table schemas and column name constants shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _concat_schemas(first: StructType, second: StructType) -> StructType:
    return StructType([*first, *second])


CUSTOMER_COL = "customer_id"
TIME_COL = "transaction_start_time"
VALUE_COL = "transaction_value"
LABEL_COL = "is_high_risk"
CLUSTER_COL = "cluster_id"
# Predicted probability of the high-risk class, before rounding.
RISK_COL = "risk"

TRANSACTION_SCHEMA = _schema(
    transaction_id=StringType(),
    batch_id=StringType(),
    account_id=StringType(),
    subscription_id=StringType(),
    customer_id=StringType(),
    currency_code=StringType(),
    country_code=IntegerType(),
    provider_id=StringType(),
    product_id=StringType(),
    product_category=StringType(),
    channel_id=StringType(),
    amount=DoubleType(),
    transaction_value=DoubleType(),
    transaction_start_time=TimestampNTZType(),
    pricing_strategy=IntegerType(),
    fraud_result=IntegerType(),
)
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)
ID_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "customer_id",
)
ROW_ID_COLUMNS = ("record_id", "delivery_id", "transaction_id")
CATEGORICAL_COLUMNS = ("product_category", "channel_id", "provider_id", "product_id")

# The minimum columns required to compute RFM metrics and label customers.
PURCHASE_SCHEMA = StructType(
    [TRANSACTION_SCHEMA[name] for name in (CUSTOMER_COL, TIME_COL, VALUE_COL)]
)

FEED_SCHEMA = _concat_schemas(
    _schema(delivery_id=LongType(), arrived_at=TimestampNTZType()), TRANSACTION_SCHEMA
)

ENGINEERED_SCHEMA = _concat_schemas(
    TRANSACTION_SCHEMA,
    _schema(
        transaction_hour=IntegerType(),
        transaction_day=IntegerType(),
        transaction_month=IntegerType(),
        transaction_year=IntegerType(),
        is_weekend=IntegerType(),
        time_period=StringType(),
        total_transaction_value=DoubleType(),
        avg_transaction_value=DoubleType(),
        std_transaction_value=DoubleType(),
        min_transaction_value=DoubleType(),
        max_transaction_value=DoubleType(),
        transaction_count=LongType(),
        value_range=DoubleType(),
        value_cv=DoubleType(),
        product_category_woe=DoubleType(),
        channel_id_woe=DoubleType(),
    ),
)

LINE_SCHEMA = _schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

LABEL_SCHEMA = _schema(customer_id=StringType(), is_high_risk=IntegerType())

REQUEST_SCHEMA = _schema(
    transaction_id=StringType(),
    account_id=StringType(),
    customer_id=StringType(),
    amount=DoubleType(),
    transaction_value=DoubleType(),
    transaction_hour=IntegerType(),
    transaction_day=IntegerType(),
    transaction_month=IntegerType(),
    transaction_year=IntegerType(),
    is_weekend=IntegerType(),
    total_transaction_value=DoubleType(),
    avg_transaction_value=DoubleType(),
    transaction_count=LongType(),
    recency=LongType(),
    frequency=LongType(),
    monetary=DoubleType(),
)
REQUEST_FIELDS = tuple(REQUEST_SCHEMA.names)
SCORING_FEATURES = tuple(name for name in REQUEST_FIELDS if name not in ID_COLUMNS)

SCORING_RECORD_SCHEMA = _concat_schemas(
    _schema(record_id=LongType(), received_at=TimestampNTZType()), REQUEST_SCHEMA
)

REQUEST_LOG_SCHEMA = _schema(
    request_id=LongType(),
    received_at=TimestampNTZType(),
    endpoint=StringType(),
    body=StringType(),
)
