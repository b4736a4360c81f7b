"""Read Parquet inputs and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.paths import Location
from gleanery.tables import CATALOG, Table, make_struct_type


class BadInputError(ValueError):
    """An input does not match its table definition. This error is not retryable."""


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read ``path`` with the schema of ``table``, or raise an error listing every mismatch.

    Extra columns are ignored, except in a catalog, where appended rows would lack them.
    """
    actual_types = dict(spark.read.parquet(path).dtypes)
    missing_optional = set(table.optional) - set(actual_types)
    expected_types = {
        name: dtype
        for name, dtype in table.types.items()
        if name not in missing_optional
    }
    errors = []
    for name, dtype in expected_types.items():
        # Timestamps are treated as UTC, whether or not they were written with a time zone.
        actual = actual_types.pop(name, "missing").replace("timestamp_ntz", "timestamp")
        if actual != dtype.simpleString():
            errors.append(
                f"column {name} should be {dtype.simpleString()} but is {actual}"
            )
    if table is CATALOG:
        errors += [f"column {name} is not part of it" for name in actual_types]
    if errors:
        raise BadInputError(
            f"{path} does not fit the schema of {table.name}: {'; '.join(errors)}"
        )
    return spark.read.schema(make_struct_type(**expected_types)).parquet(path)


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], table.schema).limit(0)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog at ``path``, or return an empty one with the full schema if none exists."""
    return (
        read_table(spark, path, CATALOG)
        if Location(spark, path).exists()
        else empty(spark, CATALOG)
    )
