"""Test column expressions on known cases and against a Python reference on random text."""

import csv
import io
import random

import pytest
from pyspark.sql.types import ArrayType

from gleanery.functions import sizes, text, urls
from gleanery.tables import LONG, STRING, STRING_ARRAY, Table
from tests.plain import files
from tests.plain import text as plain
from tests.support import make_df, collect_rows


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type=STRING):
        input_df = make_df(
            spark,
            Table("inputs", dict(value=data_type)),
            [dict(value=v) for v in values],
        )
        return [
            row["result"]
            for row in collect_rows(input_df.select(function("value").alias("result")))
        ]

    return evaluate


def generate_random_texts(tokens, count=2000, max_tokens=10):
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.plain_form,
            {
                "Muñoz, José A.": "Munoz Jose A",
                "O'Brien-Díaz": "O'Brien-Diaz",
                "O’Brien": "OBrien",
                "Søren Straße": "Sren Strae",
                "ﬁ²": "fi2",
                "李明": "",
                None: None,
            },
        ),
        (
            text.stem,
            {
                " Año 2020: a/b  ": "_Año_2020_ab",
                "a  b .": "a__b",
                "x²_½": "x²_½",
                "...": "",
                "10.1|23": "10123",
            },
        ),
        (
            text.year,
            {"c. 2015-06": 2015, "12345": 1234, "0099": 99, "s.f.": None, "٢٠١٥": None},
        ),
        (
            urls.listing_offset,
            {
                "?offset=007": 7,
                "?offset=&my_offset=20&offset=60": 20,
                "?offset=-5": 0,
                f"?offset={2**63}": 0,
            },
        ),
        (
            urls.extension,
            {
                "http://h/a%20b.PDF?x=1": ".PDF",
                "http://h/a.tar.gz": ".gz",
                "http://h/a%2Epdf": ".pdf",
                "http://h/a.": ".",
                "http://h/.oculto": "",
                "http://h/v1.2/datos": "",
                "http://h/a%232.pdf": "",
                "http://h.org": "",
            },
        ),
        (
            urls.is_video,
            {
                "a.mp4": True,
                ".flv": True,
                "a.MP4": False,
                "a.mp4?x=1": False,
                "a.mp4\n": False,
            },
        ),
        # The username and password are dummy test values.
        (
            urls.host,
            {"https://u:p@A.org:80/x@y": "a.org", "http://[::1]:8/": "[::1]", "/x": ""},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_known_cases(apply, function, cases):
    assert dict(zip(cases, apply(function, cases))) == cases


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.plain_form, plain.plain_form),
        (text.stem, plain.stem),
        (text.words, plain.words),
        (text.trimmed, plain.trim),
    ],
)
def test_text_functions_match_reference_on_random_text(apply, function, expected):
    values = generate_random_texts(
        [
            *"aZ9ñÉøßﬁ²İΣ李-_'’./ \n\x1c\N{COMBINING ACUTE ACCENT}",
            *plain.WHITESPACE_CHARS,
        ]
    )
    assert apply(function, values) == list(map(expected, values))


def test_extension_matches_reference_on_random_urls(apply):
    tokens = [
        *"a./;?#+%ñ",
        "%2E",
        "%2F",
        "%3F",
        "%25",
        "%C3",
        "%B1",
        "%FF",
        "%ED%A0%80",
        "%E2%82",
    ]
    values = [f"http://h.org/{path}" for path in generate_random_texts(tokens, 5000)]
    assert apply(urls.extension, values) == list(map(plain.extension, values))


def test_joined_names_distinguish_null_from_empty(apply):
    author_lists = [
        None,
        [],
        [None, " ", "\xa0"],
        ["a", "李明", "b"],
        [" Paz,\nLuz ", "Paz, Luz"],
    ]
    assert apply(text.joined_authors, author_lists, STRING_ARRAY) == [
        None,
        "",
        "",
        "a- - b",
        "PazLuz- Paz Luz",
    ]
    assert apply(
        text.joined_collections, [None, [""], ["a", None, " "]], STRING_ARRAY
    ) == [None, "", "a,  "]


def test_download_status_matches_python_size_formatting(spark):
    rng = random.Random(3)
    byte_counts = [
        *range(0, 2**22, 2**17),
        *[rng.randrange(2**bits) for bits in range(1, 50) for _ in range(20)],
    ]
    rows = [dict(received=n, declared=rng.choice([None, 0, n])) for n in byte_counts]
    sizes_df = make_df(spark, Table("sizes", dict(received=LONG, declared=LONG)), rows)
    messages = [
        row[0]
        for row in sizes_df.select(
            sizes.download_status("received", "declared")
        ).collect()
    ]
    assert messages == [plain.format_size_message(**row) for row in rows]
