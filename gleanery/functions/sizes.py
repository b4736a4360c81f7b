"""Column expressions for the sizes of captured content."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery import wording

_MEGABYTES_PER_BYTE = 1 / Decimal(1024 * 1024)


def byte_length(*col_names: str) -> Column:
    """Return the total byte length of the given string or binary columns, counting nulls as 0."""
    return F.expr(
        " + ".join(
            f"coalesce(bigint(octet_length({col_name})), 0)" for col_name in col_names
        )
    )


def download_status(received_col: str, declared_col: str) -> Column:
    """Format the catalog status of a completed download from its received and declared byte counts."""
    total_size = F.coalesce(
        _format_megabytes(declared_col), F.lit(wording.UNKNOWN_SIZE)
    )
    return F.concat_ws(
        " ", _format_megabytes(received_col), F.lit(wording.DOWNLOADED_OF), total_size
    )


def _format_megabytes(col_name: str) -> Column:
    """Format a byte count as megabytes with two decimal places, rounding half to even."""
    megabytes = F.col(col_name).cast("decimal(19, 0)") * F.lit(_MEGABYTES_PER_BYTE)
    return F.concat(F.bround(megabytes, 2).cast("string"), F.lit(" MB"))
