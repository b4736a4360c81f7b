"""Test sketches, similarity search and models against exact results and held-out labels."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from gleanery.queries import catalog, crawl, records
from gleanery.reports import subject_areas
from gleanery.reports.crawl import crawl_progress
from gleanery.reports.people import disambiguate_authors
from gleanery.reports.title_similarity import similar_titles
from gleanery.tables import CATALOG, METADATA_ROWS
from tests.expected import load_data
from tests.plain.data import group_by_key
from tests.plain.harvest import get_first_value
from tests.plain.text import trim, words
from tests.site import make_catalog_row
from tests.support import assert_rows_equal, make_df, collect_rows, collect_tuples


def test_crawl_progress_approximates_exact_counts(spark, data_dir):
    successful_captures = [
        dict(c, day=str(c["fetched_at"].date()))
        for c in load_data(data_dir).captures
        if c["error"] is None
    ]
    estimates = collect_rows(crawl.approx_crawl_progress(spark, data_dir))
    assert sorted((row["host"], row["crawl_day"]) for row in estimates) == sorted(
        group_by_key(successful_captures, "host", "day")
    )
    for row in estimates:
        cumulative = [
            c
            for c in successful_captures
            if c["host"] == row["host"] and c["day"] <= row["crawl_day"]
        ]
        daily = [c for c in cumulative if c["day"] == row["crawl_day"]]
        for estimate, captures in (
            (row["day_urls"], daily),
            (row["total_urls"], cumulative),
        ):
            assert estimate == pytest.approx(
                len(group_by_key(captures, "url")), rel=0.05, abs=2
            )


def test_crawl_progress_deduplicates_urls_across_days_at_scale(spark):
    captures_df = spark.range(400_000).selectExpr(
        "id AS capture_id",
        "string(id % 300000) AS url",
        "'h' AS host",
        "timestamp_seconds(id div 200000 * 86400) AS fetched_at",
        "string(NULL) AS final_url",
        "string(NULL) AS error",
    )
    estimates = [
        count
        for row in crawl_progress(captures_df).orderBy("crawl_day").collect()
        for count in row[2:]
    ]
    assert estimates == pytest.approx([200_000, 200_000, 200_000, 300_000], rel=0.03)


def test_download_quantiles_are_within_rank_tolerance(spark, data_dir):
    files = [
        c
        for c in load_data(data_dir).kept.values()
        if c["http_status"] == 200 and c["html"] is None
    ]
    estimates = {
        row["host"]: row
        for row in collect_rows(crawl.approx_download_quantiles(spark, data_dir))
    }
    assert estimates.keys() == group_by_key(files, "host").keys()
    for host, host_files in group_by_key(files, "host").items():
        row, sizes = estimates[host], sorted(len(c["body"] or b"") for c in host_files)
        assert (row["n_files"], row["total_bytes"], row["max_bytes"]) == (
            len(sizes),
            sum(sizes),
            sizes[-1],
        )
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(sizes)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(sizes)) + 1
            assert row[f"p{percentile}_bytes"] in sizes[min_rank - 1 : max_rank]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_titles_finds_all_pairs_across_title_lengths(spark, threshold):
    rng, token_sets = random.Random(11), []
    for size in [*range(4, 14), 20, 32, 38, 40, 41, 44, 49, 51, 90]:
        base_tokens = rng.sample(range(300), size)
        for _ in range(14):
            max_changes = size // 6 + 1
            token_sets.append(
                {
                    *rng.sample(base_tokens, size - rng.randint(0, max_changes)),
                    *rng.sample(range(900), rng.randint(0, max_changes)),
                }
            )
    rows = [
        make_catalog_row(n, " ".join(f"w{token}" for token in tokens), "u")
        for n, tokens in enumerate(token_sets)
    ]
    expected = [
        dict(index_a=m, index_b=n, similarity=len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(enumerate(token_sets), 2)
        if min(len(a), len(b)) >= 5 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert len(expected) > 200
    assert_rows_equal(
        similar_titles(make_df(spark, CATALOG, rows), threshold), expected
    )


def test_subject_area_predictions_meet_accuracy_threshold(spark, data_dir):
    data = load_data(data_dir)
    predictions_df = catalog.predict_subject_area(spark, data_dir)
    known_areas = [
        get_first_value(data.records.get(row["item_url"]), "dc.subject.classification")
        for row in data.catalog_rows
    ]
    expected = [
        dict(row, known_area=trim(area or "") or None)
        for row, area in zip(data.catalog_rows, known_areas)
    ]
    assert_rows_equal(predictions_df.drop("predicted_area"), expected)
    assert {row["predicted_area"] for row in collect_rows(predictions_df)} <= {
        row["known_area"] for row in expected
    } - {None}
    assert (
        subject_areas.compute_held_out_accuracy(predictions_df).first().accuracy > 0.8
    )


@pytest.mark.parametrize(
    ("items", "predicted"),
    [
        (
            [
                ("u1", "río", "Agua"),
                ("u1", "río lago", "Agua"),
                ("u2", "ley", "Derecho"),
                ("u3", "Río", None),
            ],
            ["Derecho", "Derecho", "Agua", "Agua"],
        ),
        ([("u1", "", "Agua"), ("u2", "nada", None)], [None, "Agua"]),
        ([("u1", "río", " ")], [None]),
    ],
)
def test_predictions_have_no_label_leakage_from_same_item(
    spark, store, as_if_large, items, predicted
):
    rows = [make_catalog_row(n, title, url) for n, (url, title, _) in enumerate(items)]
    labels = [
        dict(item_url=url, row_no=1, label="dc.subject.classification", value=area)
        for url, _, area in items
    ]
    subject_areas.predict_subject_areas(
        make_df(spark, CATALOG, rows), make_df(spark, METADATA_ROWS, labels), store
    )
    assert collect_tuples(
        store.read(subject_areas.AREA_PREDICTIONS), "item_index", "predicted_area"
    ) == list(enumerate(predicted))


# Synthetic records: (item, host, subject, {author name: ground-truth person}).
AUTHOR_RECORDS = [
    (
        "a",
        "north",
        "agua",
        {"Ruiz Peña, Ana María": "hydrologist", "Soto, Luis": "luis"},
    ),
    ("b", "north", "suelo", {"RUIZ PENA, ANA MARIA.": "hydrologist"}),
    ("c", "north", "ríos", {"Ruiz Peña, Ana": "hydrologist"}),
    (
        "d",
        "south",
        "lagos",
        {"Soto, Luis": "luis", "Ruiz Peña, Ana María": "hydrologist"},
    ),
    ("e", "east", "agua", {"Ana María Ruiz Peña": "hydrologist"}),
    ("f", "west", "leyes", {"Ruiz Peña, Ana María": "lawyer"}),
    (
        "g",
        "north",
        "álgebra",
        {"Ruiz Peña, Alberto": "alberto", "Иванова, Анна": "anna"},
    ),
    ("h", "north", "presas", {"Ruiz Peña, A.": "hydrologist", "Soto, Luis": "luis"}),
    ("i", "north", "grupos", {"Ruiz Peña, A.": "alberto", "Иванова, Анна": "anna"}),
    ("j", "north", "teatro", {"Ruiz Peña, A.": "undecided"}),
    ("k", "north", "vino", {"Soto, L.": "luis"}),
    (
        "l",
        "far",
        "clima",
        {
            "Ruiz Peña, Ana María": "hydrologist",
            **{f"Vega, Eva{n}": n for n in range(6)},
            "Soto, Luis": "luis",
            "Paz, Luz": "luz",
        },
    ),
]


def test_disambiguation_merges_name_variants_and_separates_namesakes(
    spark, as_if_large
):
    rows, ground_truth = [], {}
    for item, host, subject, authors in AUTHOR_RECORDS:
        fields = [
            *[("dc.contributor.author", name) for name in [*authors, " ", None]],
            ("dc.subject", subject),
        ]
        rows += [
            dict(item_url=item, row_no=n, host=host, label=k, value=v)
            for n, (k, v) in enumerate(fields, 1)
        ]
        ground_truth |= {(item, name): person for name, person in authors.items()}
    mentions = collect_rows(
        disambiguate_authors(make_df(spark, METADATA_ROWS, rows * 2))
    )

    assert len(mentions) == len(ground_truth)
    pairs = {
        (ground_truth[row["item_url"], row["name"]], row["person_id"])
        for row in mentions
    }
    assert (
        len(pairs)
        == len(set(ground_truth.values()))
        == len({person_id for _, person_id in pairs})
    )
    assert {
        (row["person_name"], row["n_items"])
        for row in mentions
        if row["person_id"] == "a#1"
    } == {("Ruiz Peña, Ana María", 7)}


def test_sole_authors_with_same_name_merge_only_within_subject_area(spark):
    rows = []
    for item, area in enumerate(
        ["Derecho", "Historia", "Agronomía", "Economía", "Arte", "Arte"]
    ):
        name = f"{'RST'[item // 2]}uiz, Ana"
        row = dict(item_url=f"u{item}", host="h")
        rows.append(dict(row, row_no=1, label="dc.contributor.author", value=name))
        rows.append(dict(row, row_no=2, label="dc.subject.classification", value=area))
    persons = collect_tuples(
        disambiguate_authors(make_df(spark, METADATA_ROWS, rows)), "item_url", "n_items"
    )
    assert [n_items for _, n_items in persons] == [1, 1, 1, 1, 2, 2]


def test_each_author_mention_resolves_to_one_person(spark, data_dir):
    author_rows = [
        r
        for r in load_data(data_dir).metadata_rows
        if r["label"] == "dc.contributor.author" and words(r["value"])
    ]
    mentions = collect_rows(records.disambiguate_authors(spark, data_dir))
    assert sorted(group_by_key(author_rows, "item_url", "row_no")) == sorted(
        (r["item_url"], r["row_no"]) for r in mentions
    )
    for person_mentions in group_by_key(mentions, "person_id").values():
        assert {row["n_items"] for row in person_mentions} == {
            len(group_by_key(person_mentions, "item_url"))
        }
        assert person_mentions[0]["person_name"] in [
            trim(row["name"]) for row in person_mentions
        ]


def measure_similarity_recall(rows, related_df):
    """Check each reported pair against brute-force TF-IDF cosine similarity.

    Return the total reported similarity as a fraction of the exact top-5 total.
    """
    term_counts = [
        Counter(words(row["title"]) + words(row.get("abstract") or "")) for row in rows
    ]
    doc_freq = Counter(word for counts in term_counts for word in counts)
    vectors = []
    for counts in term_counts:
        weights = {
            word: n * math.log(len(rows) / doc_freq[word]) for word, n in counts.items()
        }
        norm = math.hypot(*weights.values()) or 1
        vectors.append({word: weight / norm for word, weight in weights.items()})
    pairs_by_item = group_by_key(collect_rows(related_df), "item_index")
    reported_total = 0
    optimal_total = 0
    for row, vector in zip(rows, vectors):
        cosines = {
            other["item_index"]: sum(
                vector[word] * other_vector[word]
                for word in vector.keys() & other_vector
            )
            for other, other_vector in zip(rows, vectors)
            if other["title"] != row["title"] and other["item_url"] != row["item_url"]
        }
        item_pairs = pairs_by_item.get(row["item_index"], [])
        assert len(group_by_key(item_pairs, "related_index")) == len(item_pairs) <= 5
        for pair in item_pairs:
            assert (
                0
                < pair["similarity"]
                == pytest.approx(cosines[pair["related_index"]], 1e-12)
            )
        reported_total += sum(pair["similarity"] for pair in item_pairs)
        optimal_total += sum(sorted(cosines.values())[-5:])
    return reported_total / optimal_total


def test_related_publications_approximate_nearest_neighbors(spark, data_dir):
    related_df = catalog.related_publications(spark, data_dir)
    assert (
        measure_similarity_recall(load_data(data_dir).catalog_rows, related_df) > 0.97
    )
