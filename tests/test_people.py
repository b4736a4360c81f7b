"""Tests for author disambiguation, using synthetic records with known ground truth."""

import math
import random
from collections import Counter

import pytest

from gleanery.reports.people import _extract_mentions, disambiguate_authors
from gleanery.scale import limits
from gleanery.tables import METADATA_ROWS
from tests.support import make_df, collect_rows


def run_disambiguation(spark, records):
    """Return the (true, predicted) person ID for each author mention.

    Each record is a tuple of (host, area, subjects, {name: true person ID}).
    """
    rows, ground_truth = [], {}
    for item_id, (host, area, subjects, authors) in enumerate(records):
        fields = [
            *(("dc.contributor.author", name) for name in authors),
            *(("dc.subject", subject) for subject in subjects),
            ("dc.subject.classification", area),
        ]
        for row_no, (label, value) in enumerate(fields, 1):
            rows.append(
                dict(
                    item_url=str(item_id),
                    row_no=row_no,
                    host=host,
                    label=label,
                    value=value,
                )
            )
        ground_truth |= {
            (str(item_id), name): person for name, person in authors.items()
        }
    mentions = collect_rows(disambiguate_authors(make_df(spark, METADATA_ROWS, rows)))
    return [
        (ground_truth[row["item_url"], row["name"]], row["person_id"])
        for row in mentions
    ]


def precision_and_recall(pairs):
    def count_pairs(values):
        return sum(math.comb(n, 2) for n in Counter(values).values())

    true_ids, predicted_ids = zip(*pairs)
    return count_pairs(pairs) / count_pairs(predicted_ids), count_pairs(
        pairs
    ) / count_pairs(true_ids)


def generate_research_groups(n_groups):
    """Yield records for groups of five co-authors.

    Names are sampled from fixed lists, so name collisions increase with ``n_groups``.
    """
    rng = random.Random(n_groups)
    syllables = "ba ce di fo gu la me ni po ru sa te vi zo".split()
    surnames = [(a + b + "ez").title() for a in syllables for b in syllables]
    first_names = [(a + b).title() for b in ("na", "lo", "ria") for a in syllables]

    def sample_zipf(values):
        return rng.choices(values, [1 / (rank + 5) for rank in range(len(values))])[0]

    def sample_name_variant(first_name, surname, second_surname):
        variants = [
            f"{surname} {second_surname}, {first_name}",
            f"{surname}, {first_name}",
            f"{surname[:-1]}s {second_surname}, {first_name}".upper(),
            f"{first_name} {surname}",
            f"{surname} {second_surname}, {first_name[0]}.",
        ]
        return rng.choices(variants, [10, 4, 2, 1, 3])[0]

    for group in range(n_groups):
        host, area = f"h{rng.randrange(n_groups // 10)}", f"a{rng.randrange(12)}"
        topics = [f"{area} {rng.randrange(n_groups)}" for _ in range(4)]
        members = [
            (sample_zipf(first_names), sample_zipf(surnames), sample_zipf(surnames))
            for _ in range(5)
        ]
        for _ in range(rng.randint(2, 14)):
            authors = {
                sample_name_variant(*member): (group, member)
                for member in rng.sample(members, rng.randint(1, 4))
            }
            record_host = (
                host if rng.random() < 0.9 else f"h{rng.randrange(n_groups // 10)}"
            )
            yield record_host, area, [
                *rng.sample(topics, 2),
                f"general {rng.randrange(5)}",
            ], authors


def test_separates_namesakes_sharing_host_or_area_and_merges_name_variants(spark):
    variants = ("Gonzalez, Maria", "Gonzales, Maria", "Gonzalez Rojas, Maria")
    large_team = {f"Team{n}, Eva": n for n in range(400)}
    records = [
        ("north", "law", ["courts"], {"Soto, Juan": "lawyer", "Paz, Luz": "luz"}),
        ("north", "law", ["rivers"], {"Soto, Juan": "geologist", "Mar, Eva": "eva"}),
        ("east", "arts", ["opera"], {"Ruiz, A.": "singer"}),
        ("west", "arts", ["clay"], {"Ruiz, A.": "potter"}),
        *(
            ("south", None, ["bees"], {name: "maria", "Rey, Ivo": "ivo"})
            for name in variants
        ),
        ("south", None, ["wine"], {"Vera Diaz, Ana": "one", "Gil, Leo": "leo"}),
        ("south", None, ["wine"], {"Vera Luna, Ana": "another", "Gil, Leo": "leo"}),
        *((host, None, [], large_team) for host in ("east", "west")),
    ]
    assert precision_and_recall(run_disambiguation(spark, records)) == (1, 1)


@pytest.mark.parametrize("rows_per_task", [200_000, 2_500])
def test_matches_any_two_large_team_members_in_a_small_team(
    spark, configure, rows_per_task
):
    configure({limits.ROWS_PER_TASK: rows_per_task})
    rows = [
        dict(
            item_url="0",
            row_no=n,
            label="dc.contributor.author",
            value=f"T{n:x}w{n % 7}, Eva",
        )
        for n in range(150)
    ]
    mentions = collect_rows(_extract_mentions(make_df(spark, METADATA_ROWS, rows)))
    names = [row["name"] for row in sorted(mentions, key=lambda row: row["block"])]
    # Names are paired in hash order, so the last pair has the two highest hashes.
    teams = [names, *zip(names[::2], names[1::2])]
    records = [
        (f"h{n}", None, [], {name: name for name in team})
        for n, team in enumerate(teams)
    ]
    assert precision_and_recall(run_disambiguation(spark, records)) == (1, 1)


@pytest.mark.parametrize("n_groups", [200, 2000])
def test_pairwise_precision_and_recall_hold_as_the_data_grows(spark, n_groups):
    precision, recall = precision_and_recall(
        run_disambiguation(spark, generate_research_groups(n_groups))
    )
    assert precision >= 0.9 and recall >= 0.9, (precision, recall)
