"""Input validation checks that let a job fail fast."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in `columns` that are missing from the DataFrame."""
    existing_columns = set(df.columns)
    return [name for name in columns if name not in existing_columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `KeyError` listing all required columns that are missing from the DataFrame."""
    missing = missing_columns(df, columns)
    if missing:
        raise KeyError(f"Missing required columns: {', '.join(missing)}")


def validate_table(df: DataFrame, required_columns: Iterable[str] = ()) -> None:
    """Raise `ValueError` if the DataFrame is empty, or `KeyError` if it lacks required columns."""
    if df.isEmpty():
        raise ValueError("The input table is empty")
    require_columns(df, required_columns)
