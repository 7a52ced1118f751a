import math
from datetime import datetime

import pytest
from riskloom.operators.cleaning import drop_incomplete, handle_missing
from riskloom.sources.tables import create_local_df
from tests.builders import make_transactions
from tests.support import assert_same_rows, values

EARLY = datetime(2024, 1, 1, 0, 0, 0, 5)
LATE = datetime(2024, 6, 1)


@pytest.fixture
def gappy(spark):
    rows = [
        (10, 5.0, None, "b", LATE),
        (2, math.nan, None, "", EARLY),
        (None, -math.inf, None, None, None),
        (7, 8.0, None, "B", None),
    ]
    return create_local_df(
        spark, rows, "i int, x double, nothing double, s string, t timestamp_ntz"
    )


@pytest.mark.parametrize(
    "strategy, filled",
    [
        ("mean", (19 / 3, 6.5, None, None, None)),
        ("median", (7.0, 6.5, None, None, None)),
        ("mode", (2, 5.0, None, "", EARLY)),
    ],
)
def test_imputes_missing_values_and_preserves_existing_values(gappy, strategy, filled):
    rows = handle_missing(gappy, strategy).collect()
    assert tuple(rows[2]) == filled
    assert tuple(rows[0]) == (10, 5.0, None, "b", LATE)


def test_unknown_strategy_raises(gappy):
    with pytest.raises(ValueError, match="guess"):
        handle_missing(gappy, "guess")


def test_drop_incomplete_checks_selected_columns_and_is_idempotent(gappy):
    assert handle_missing(gappy, "drop").isEmpty()
    assert values(drop_incomplete(gappy, ["s"]), "i") == [10, 2, 7]
    complete_df = drop_incomplete(gappy, ["x"])
    assert values(complete_df, "i") == [10, 7]
    assert_same_rows(drop_incomplete(complete_df, ["x"]), complete_df)


@pytest.fixture
def spending(spark):
    amounts_by_customer = {
        "usual": [10.0, 10.0, 40.0, math.nan],
        "once": [7.0],
        "refunded": [-1.0, -3.0],
        "steady": [0.1] * 23,
        "blank": [None],
        None: [99.0],
    }
    rows = (
        {"customer_id": customer_id, "transaction_value": amount}
        for customer_id, amounts in amounts_by_customer.items()
        for amount in amounts
    )
    return make_transactions(spark, *rows)
