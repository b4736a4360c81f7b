"""Column expressions that parse URL components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.text import Text

# File extensions that identify an attachment as a video.
VIDEO_EXTENSIONS = (".mp4", ".avi", ".mov", ".wmv", ".flv")

OFFSET_PATTERN = "offset=([0-9]+)"
_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"


def host(url: Text) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    return F.lower(
        F.regexp_extract(url, rf"^{_SCHEME}//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    )


def origin_sql(url: str) -> str:
    """Return SQL for the URL's origin (scheme and host), without normalization."""
    return f"substring_index({url}, '/', 3)"


def listing_offset(url: Text) -> Column:
    """Extract the first number following ``offset=``, or 0 if it is missing or overflows a long."""
    return F.coalesce(
        F.regexp_extract(url, OFFSET_PATTERN, 1).try_cast("long"), F.lit(0)
    )


def is_video(url: Text) -> Column:
    """Return whether the raw URL ends with a video extension (case-sensitive)."""
    return F.regexp_extract(url, r"\.[^.]*+\z", 0).isin(*VIDEO_EXTENSIONS)


def percent_decode(url: Text) -> Column:
    """Percent-decode the URL once.

    Plus signs and malformed percent escapes are preserved. Invalid UTF-8 bytes become U+FFFD.
    """
    escaped = F.regexp_replace(url, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java treats an encoded surrogate as one invalid sequence; Unicode counts three invalid bytes.
    escaped = F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def extension(url: Text) -> Column:
    """Return the extension, with its dot, of the decoded URL's last path segment; empty if none."""
    path = F.regexp_extract(
        percent_decode(url), f"^(?:{_SCHEME})?(?://[^/?#]*)?([^?#]*)", 1
    )
    filename = F.substring_index(F.substring_index(path, "/", -1), ";", 1)
    return F.regexp_extract(F.ltrim(filename, F.lit(".")), r"\.[^.]*+\z", 0)
