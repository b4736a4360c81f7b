"""Build DataFrames from dictionaries, and compare results without regard to row order."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery.scale import limits

# Force the large-scale strategies (salting, bitmaps and blocking) on small test datasets.
LARGE_SCALE_CONF = {
    limits.ROWS_PER_TASK: 5,
    limits.BROADCAST_ROWS: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_df(spark, table, rows):
    """Build a DataFrame from ``rows`` with the schema of ``table``; omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), table.schema
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in collect_rows(selected_df)), key=repr)


def format_schema(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def load_expected_schemas(path):
    """Load the expected schema of each query from a file with one paragraph per query."""
    paragraphs = path.read_text().split("\n\n")
    return dict(" ".join(paragraph.split()).split(": ", 1) for paragraph in paragraphs)


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def assert_rows_equal(result, expected):
    """Assert that ``result`` has exactly the ``expected`` rows, ignoring their extra columns."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = table.column_names
    actual_counts, expected_counts = (
        Counter(tuple(_normalize_value(row[name]) for name in columns) for row in rows)
        for rows in (table.to_pylist(), expected)
    )
    missing, extra = (
        sorted(rows.elements(), key=repr)
        for rows in (expected_counts - actual_counts, actual_counts - expected_counts)
    )
    message = f"{len(missing)} missing: {missing[:2]}\n{len(extra)} extra: {extra[:2]}"
    assert not missing and not extra, message


def shuffles_payload_columns(df):
    """Return whether any exchange includes a page or file payload column, even a nested one."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
        elif "Exchange" in node.nodeName():
            if re.search(r"\b(html|body|content):", node.schema().catalogString()):
                return True
        stack += map(node.children().apply, range(node.children().size()))
    return False


def get_plan_schemas(df, node_name):
    """Return the schema of each physical plan node named ``node_name``."""
    stack = [df._jdf.queryExecution().executedPlan()]
    schemas = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
        elif node.nodeName() == node_name:
            schemas.append(node.schema().catalogString())
        stack += map(node.children().apply, range(node.children().size()))
    return schemas


def sorts_payload_columns(df):
    """Return whether the plan sorts, and therefore buffers, page or file payload columns."""
    return any(
        re.search(r"\b(html|body|content):", schema)
        for schema in get_plan_schemas(df, "Sort")
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _normalize_value(field)) for name, field in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
