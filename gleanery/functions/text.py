"""Column expressions that trim, normalize and tokenize text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery import wording
from gleanery.tables import STRING

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

Text = Column | str


def trimmed(text: Text) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_filled(text: Text) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise."""
    return F.regexp_like(text, F.lit(r"\P{IsWhite_Space}")).eqNullSafe(True)


def null_if_blank(name: str) -> Column:
    """Return the column's value, or null if it is blank."""
    return F.when(is_filled(name), F.col(name))


def stem(identifier: Text) -> Column:
    """Convert an identifier to a filename stem: ``' Año 2020: a/b '`` becomes ``_Año_2020_ab``."""
    sanitized = F.regexp_replace(identifier, r"[^\p{L}\p{N} _-]+", "")
    return F.replace(F.rtrim(sanitized), F.lit(" "), F.lit("_"))


def year(date_text: Text) -> Column:
    """Extract the first four consecutive digits of a free-text date as an integer, or null."""
    return F.regexp_substr(date_text, F.lit("[0-9]{4}")).cast("int")


def plain_form(name: Text) -> Column:
    """A name in plain ASCII: ``Muñoz, José A.`` gives ``Munoz Jose A``."""
    return F.trim(F.regexp_replace(_normalize_nfkd(name), r"[^A-Za-z0-9 '-]+", ""))


def joined_authors(names: Text) -> Column:
    """Join an array's non-blank names, normalized to ASCII, into one catalog field.

    Returns null for a null array.
    """
    # Python UDFs cannot run per array element, so normalize one newline-delimited string instead.
    single_line_names = F.transform(
        F.filter(names, is_filled), lambda name: F.translate(name, "\n", "")
    )
    normalized = _normalize_nfkd(F.array_join(single_line_names, "\n"))
    ascii_names = F.split(F.regexp_replace(normalized, r"[^A-Za-z0-9 '\n-]+", ""), "\n")
    return F.array_join(
        F.transform(ascii_names, lambda name: F.trim(name)), wording.AUTHOR_SEPARATOR
    )


def joined_collections(names: Text) -> Column:
    """Join an array's non-empty names into one catalog field. Returns null for a null array."""
    return F.array_join(F.array_remove(names, ""), wording.COLLECTION_SEPARATOR)


def fold_case_and_accents(text: Text) -> Column:
    """Lowercase the text and strip accents, in any script."""
    return F.lower(F.regexp_replace(_normalize_nfkd(text), r"\p{M}+", ""))


def split_words(text: Text) -> Column:
    """Split the text into alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def words(text: Text) -> Column:
    """Tokenize the text into lowercase, unaccented words, in order. Null yields an empty array."""
    return split_words(fold_case_and_accents(F.coalesce(text, F.lit(""))))


def _normalize_nfkd(text: Text) -> Column:
    """Apply Unicode NFKD normalization with an Arrow UDF, since Spark has no built-in for it."""

    def nfkd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFKD")

    return F.arrow_udf(nfkd, STRING)(text)
