"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo ñu lé".split()
FUNCTION_WORDS = "the the the the of of and and to in a is".split()


def words(seed, n_words):
    """Generate random synthetic words, about a third of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def generate_prose(seed, n_words):
    """Generate text with eight words per sentence and three sentences per line."""
    tokens = words(seed, n_words)
    sentences = [
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "nul\0byte and no break \N{GRINNING FACE} İ ß",
    "x" * 5000,
    "ab " * 700,
    generate_prose("long", 30_000),
]


def table(spark, schema, rows):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def documents(spark, texts, *conflicting_columns):
    """Create documents with ids from 0 and a dummy column for each of ``conflicting_columns``."""
    docs = table(spark, "doc_id long, text string", list(enumerate(texts)))
    return docs.selectExpr("*", *(f"'clash' AS {name}" for name in conflicting_columns))


def add_duplicates_and_null_ids(docs):
    """Duplicate every third row and add a copy of every fifth row with a null id."""
    null_id_docs = docs.filter("doc_id % 5 = 0").selectExpr(
        "bigint(NULL) AS doc_id", "* EXCEPT (doc_id)"
    )
    return docs.unionByName(docs.filter("doc_id % 3 = 0")).unionByName(null_id_docs)
