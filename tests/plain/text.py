"""Character-by-character reference implementations of the text normalization rules."""

import os
import unicodedata
from urllib.parse import unquote, urlsplit

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def trim(text):
    return text.strip(WHITESPACE_CHARS)


def is_blank(text):
    return not trim(text or "")


def drop_nulls(values):
    return [value for value in values or [] if value is not None]


def _is_letter_or_digit(character):
    return unicodedata.category(character)[0] in "LN"


def stem(identifier):
    valid_chars = [c for c in identifier if _is_letter_or_digit(c) or c in " -_"]
    while valid_chars and valid_chars[-1] == " ":
        valid_chars.pop()
    return "".join("_" if c == " " else c for c in valid_chars)


def plain_form(name):
    decomposed = unicodedata.normalize("NFKD", name)
    return trim(
        "".join(
            c
            for c in decomposed
            if c in " -'" or c.isascii() and _is_letter_or_digit(c)
        )
    )


def words(text):
    decomposed = unicodedata.normalize("NFKD", text or "")
    normalized = "".join(
        c for c in decomposed if unicodedata.category(c)[0] != "M"
    ).lower()
    return "".join(c if _is_letter_or_digit(c) else " " for c in normalized).split()


def join_authors(names):
    return (
        None
        if names is None
        else "- ".join(plain_form(n) for n in names if not is_blank(n))
    )


def join_collections(names):
    return None if names is None else ", ".join(name for name in names if name)


def extension(url):
    segment = urlsplit(unquote(url)).path.rsplit("/", 1)[-1]
    return os.path.splitext(segment.split(";")[0])[1]


def format_size_message(received, declared):
    total = "tamaño desconocido" if declared is None else f"{declared / 2**20:.2f} MB"
    return f"{received / 2**20:.2f} MB descargados de {total}"
