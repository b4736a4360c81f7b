"""Find near-duplicate titles with an exact Jaccard similarity join on their word sets.

This catches duplicates that the exact-title check misses. Prefix filtering (Wang, Li and Feng,
SIGMOD 2012) avoids an all-pairs comparison: with words sorted rarest first, a title that may have
d words missing from a match shares k of its first d + k words with that match. Candidate pairs
are therefore generated by joining on combinations of each title's rarest words.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import text
from gleanery.reports.collisions import MIN_DISTINCTIVE_WORDS
from gleanery.scale import limits
from gleanery.scale.joins import (
    find_hot_keys,
    salted_join,
    generate_pairs_by_key,
    tiled_join,
)
from gleanery.scale.scratch import materialize, subset

# Titles with up to this many words are joined on word triples. Longer titles would generate too
# many triples, so they are joined on single words.
_MAX_WORDS_FOR_TRIPLES = 40


def similar_titles(
    catalog: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all row pairs with distinctive titles and Jaccard similarity at least ``threshold``.

    Identical word sets are deduplicated before the similarity join.
    """
    if not Fraction(1, 2) <= threshold <= 1:
        raise ValueError(
            "The threshold must be from 1/2 to 1, so that a pair shares three words."
        )
    word_set = F.sort_array(F.array_distinct(text.words("title"))).alias("words")
    tokenized = limits.repartition_small_scan(
        catalog.select("item_index", "title")
    ).select("item_index", word_set)
    titles = subset(tokenized, f"size(words) >= {MIN_DISTINCTIVE_WORDS}")
    word_sets = materialize(
        titles.groupBy("words").agg(
            F.min("item_index").alias("set_id"), F.count("*").alias("n_rows")
        )
    )
    matches = materialize(_find_similar_sets(word_sets, threshold))

    members = materialize(
        salted_join(titles, word_sets, "words").select("set_id", "item_index", "n_rows")
    )
    indexes = members.drop("n_rows")
    left_expanded = materialize(
        tiled_join(matches, indexes.toDF("one", "one_index"), "one")
    )
    similar_pairs = tiled_join(
        left_expanded, indexes.toDF("other", "other_index"), "other"
    ).selectExpr(
        "least(one_index, other_index) AS index_a",
        "greatest(one_index, other_index) AS index_b",
        "similarity",
    )
    identical_pairs = generate_pairs_by_key(
        subset(members, "n_rows > 1"), "set_id", "item_index", ("index_a", "index_b")
    )
    return similar_pairs.union(identical_pairs.selectExpr("index_a", "index_b", "1D"))


def _find_similar_sets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similar pairs of distinct word sets, where ``one`` is no longer than ``other``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    signatures = materialize(
        _generate_signatures(_sort_words_by_frequency(word_sets), threshold)
    )
    shorter = signatures.filter("as_shorter").selectExpr(
        "signature", "set_id AS one", "n_words AS n_one"
    )
    longer = signatures.selectExpr("signature", "set_id AS other", "n_words AS n_other")
    candidates = materialize(
        tiled_join(shorter, longer, "signature")
        .filter(
            f"(n_one, one) < (n_other, other) AND n_one * {denominator} >= n_other * {numerator}"
        )
        .select("one", "other")
        .distinct()
    )
    hot_keys = find_hot_keys(candidates, "one", "other")
    for side in ("one", "other"):
        words = word_sets.selectExpr(f"set_id AS {side}", f"words AS {side}_words")
        candidates = salted_join(candidates, words, side, hot=hot_keys)
    overlaps = candidates.selectExpr(
        "one",
        "other",
        "size(array_intersect(one_words, other_words)) AS n_both",
        "size(one_words) + size(other_words) - n_both AS n_either",
    )
    similar_pairs = overlaps.filter(f"n_both * {denominator} >= n_either * {numerator}")
    return similar_pairs.selectExpr("one", "other", "n_both / n_either AS similarity")


def _sort_words_by_frequency(word_sets: DataFrame) -> DataFrame:
    exploded = word_sets.selectExpr("set_id", "explode(words) AS word")
    with_counts = salted_join(exploded, exploded.groupBy("word").count(), "word")
    return with_counts.groupBy("set_id").agg(
        F.expr("sort_array(collect_list(struct(count, word))).word AS words")
    )


def _generate_signatures(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the hashed word combinations that serve as each set's candidate join keys.

    The shorter set of a pair can have fewer unmatched words, so only some of its signatures are
    flagged ``as_shorter``. This keeps a series of titles that differ in one rare word from becoming
    candidates through their common words.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    with_bounds = sorted_sets.selectExpr(
        "set_id",
        "words",
        "size(words) AS n_words",
        f"int(n_words * {denominator - numerator} div {denominator}) AS spare",
        f"n_words * {denominator - numerator} div {denominator + numerator} AS spare_as_shorter",
    )
    # Each entry holds the hash of its words and the number of rarer words it skips.
    triples = """flatten(transform(sequence(0, spare), k -> flatten(transform(sequence(0, k), j ->
        transform(sequence(0, j), i -> struct(
            xxhash64(words[i], words[j + 1], words[k + 2]) AS signature, k AS skipped))))))"""
    singles = "transform(sequence(0, spare), i -> struct(xxhash64(words[i]) AS signature, i AS skipped))"
    may_match_short_title = (
        f"n_words * {numerator} <= {_MAX_WORDS_FOR_TRIPLES * denominator}"
    )
    return with_bounds.selectExpr(
        "*",
        f"inline(concat(if({may_match_short_title}, {triples}, array()),"
        f" if(n_words > {_MAX_WORDS_FOR_TRIPLES}, {singles}, array())))",
    ).selectExpr(
        "signature", "set_id", "n_words", "skipped <= spare_as_shorter AS as_shorter"
    )
