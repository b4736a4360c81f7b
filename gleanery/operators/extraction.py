"""Extract field columns from an HTML column, parsing each page once."""

import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import elements, links
from gleanery.functions.markup import build_outline
from gleanery.functions.page_fields import FIELDS
from gleanery.profiles import REPOSITORY_PROFILE, Profile
from gleanery.tables import STRING

LISTING_FIELDS = ("item_links",)
ITEM_FIELDS = (
    "title",
    "abstract",
    "uri",
    "record_url",
    "collections",
    "authors",
    "fallback_links",
)
RECORD_FIELDS = ("record_rows", "primary_links")


def extract(
    pages: DataFrame, fields: Sequence[str], profile: Profile = REPOSITORY_PROFILE
) -> DataFrame:
    """Replace the ``html`` column with the named fields, resolving links against ``address``.

    A field is null where its selector matches nothing. Extraction is row-wise and needs no
    shuffle.
    """
    match_exprs = [
        f"{FIELDS[name].select('outline', getattr(profile, name))} {name}"
        for name in fields
    ]
    value_exprs = [f"{FIELDS[name].read(name, profile)} AS {name}" for name in fields]
    selected = _with_outline(pages).selectExpr(
        "*", f"{links.parse_base_url('address')} AS base", *match_exprs
    )
    return selected.selectExpr(*_passthrough_columns(pages), *value_exprs)


def match_selectors(
    pages: DataFrame, profile: Profile = REPOSITORY_PROFILE
) -> DataFrame:
    """Replace ``html`` with a column per field: true where its selector matches, else null."""
    first_matches = {
        name: elements.first("outline", getattr(profile, name)) for name in FIELDS
    }
    flags = [
        f"if({expr} IS NULL, NULL, true) AS {name}"
        for name, expr in first_matches.items()
    ]
    return _with_outline(pages).selectExpr(*_passthrough_columns(pages), *flags)


def prefilter_html(fields: Sequence[str], profile: Profile) -> Column:
    """Return ``html``, set to null where a substring check shows that no selector can match."""
    classes = [
        re.findall(r"\.([A-Za-z0-9-]+)", getattr(profile, field)) for field in fields
    ]
    # A class name could also be encoded with numeric character references.
    markers = ["&#", *[max(names, key=len, default="") for names in classes]]
    return F.when(
        F.expr(" OR ".join(f"contains(html, '{marker}')" for marker in markers)),
        F.col("html"),
    )


def _with_outline(pages: DataFrame) -> DataFrame:
    # Mark the expensive UDF as nondeterministic so Catalyst does not inline it into later filters.
    outline_udf = F.arrow_udf(_outlines, STRING).asNondeterministic()
    return pages.select(
        *_passthrough_columns(pages),
        outline_udf(F.col("html").cast("binary")).alias("outline"),
    )


def _outlines(pages: pa.Array) -> pa.Array:
    """Build outlines, converting one page at a time to Python and writing to the output buffer."""

    # Cache results so that a page with many duplicate captures is parsed once.
    @lru_cache(maxsize=32)
    def parse_page(html: bytes | None) -> bytes:
        return build_outline(html.decode(errors="replace")).encode() if html else b""

    data, offsets = bytearray(), array("i", [0])
    for page in pages:
        data += parse_page(page.as_py())
        offsets.append(len(data))
    buffers = pa.py_buffer(offsets), pa.py_buffer(data), pages.is_valid().buffers()[1]
    return pa.StringArray.from_buffers(len(pages), *buffers)


def _passthrough_columns(pages: DataFrame) -> list[str]:
    return [f"`{name}`" for name in pages.columns if name != "html"]
