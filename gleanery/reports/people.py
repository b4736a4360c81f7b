"""Author name disambiguation: cluster the author names that refer to the same person.

A *mention* is one author row of one record. The blocking key is the phonetic form of the first
surname plus the first initial, so "Gonzalez, Maria", "Gonzales, M." and "González Rojas, María"
share a block. Mentions are matched on shared features instead of pairwise, in three steps:

1. Cluster mentions with the same first name that share a co-author or subject rare enough to make
   a chance match within the block unlikely. Larger blocks require rarer features.
2. Merge each author without co-authors into the only compatible cluster in their repository.
3. Merge each initials-only cluster into the full-name cluster that its features best support.

A shared repository or subject area is never enough to merge two people with different co-authors,
and conflicting names are never merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import text
from gleanery.reports.authors import AUTHOR_LABEL
from gleanery.reports.records import AREA_LABEL, SUBJECT_LABEL, get_item_subjects
from gleanery.scale.components import find_components_by_shared_key
from gleanery.scale.joins import find_hot_keys, salted_join, tiled_join
from gleanery.scale.scratch import materialize, write_scratch

# Regex patterns and replacements that normalize similar-sounding spellings, applied in order.
PHONETIC_RULES = {
    "ph": "f",
    "z|c(?=[ei])": "s",
    "qu?|k": "c",
    "v": "b",
    "y": "i",
    "g(?=[ei])": "j",
    r"(?<=[a-z])(?<![cs])h": "",
    r"([a-z])\1++": "$1",
}
# A feature links mentions only if its expected chance matches in the block do not exceed this.
MAX_CHANCE_MATCHES = 0.05
# Frequencies in a small table are unreliable, so these pseudocounts pad each scope's item count.
_PRIOR_MENTION_COUNTS = {"everywhere": 10_000, "host": 200}
_NAME_PARTS = ("first_name", "middle_initial", "middle_name", "second_surname")
_NAME_PARTS_AGREE = " AND ".join(f"min({part}) <=> max({part})" for part in _NAME_PARTS)
_NAMES_COMPATIBLE = " AND ".join(
    f"({part} = other.{part}) IS NOT FALSE" for part in _NAME_PARTS
)
_AREAS_COMPATIBLE = "arrays_overlap(areas, other.areas) IS NOT FALSE"


def disambiguate_authors(metadata_rows: DataFrame) -> DataFrame:
    """Return each mention's ``item_url``, ``row_no`` and ``name`` with its resolved person.

    ``person_id`` identifies one of the person's mentions, ``person_name`` is the most complete
    spelling of their name and ``n_items`` counts their publications.
    """
    mentions = materialize(_extract_mentions(metadata_rows))
    features = materialize(_get_discriminative_features(mentions, metadata_rows))
    clusters = materialize(_cluster_by_features(mentions, features))
    clusters = _merge_clusters(clusters, _match_solo_authors(clusters))
    clusters = _merge_clusters(
        clusters, _match_initials_to_full_names(clusters, features)
    )

    resolved = mentions.join(clusters.select("mention", "person"), "mention")
    is_single_case = "name IN (upper(name), lower(name))"
    name_rank = (
        f"struct(-n_letters, NOT has_comma, {is_single_case}, length(name), name)"
    )
    persons = resolved.groupBy("person").agg(
        F.expr("min(concat_ws('#', item_url, row_no)) AS person_id"),
        text.trimmed(F.expr(f"min_by(name, {name_rank})")).alias("person_name"),
        F.count_distinct("item_url").alias("n_items"),
    )
    result = salted_join(
        resolved, persons, "person", hot=find_hot_keys(clusters, "person")
    )
    return result.select(
        "item_url", "row_no", "name", "person_id", "person_name", "n_items"
    )


def _extract_mentions(metadata_rows: DataFrame) -> DataFrame:
    """Return each mention with its ``block``, name parts and its item's ``areas``, if any."""
    author_rows = metadata_rows.filter(
        (F.col("label") == AUTHOR_LABEL) & F.col("value").rlike(r"[\p{L}\p{N}]")
    )
    names = author_rows.selectExpr(
        "item_url", "row_no", "host", "value AS name"
    ).distinct()
    folded = names.withColumn(
        "folded", F.regexp_replace(text.fold_case_and_accents("name"), "['’]", "")
    )
    parsed_names = _normalize_name_order(
        folded.select(
            *names.columns,
            text.split_words(F.substring_index("folded", ",", 1)).alias("surname"),
            text.split_words(F.regexp_extract("folded", "(?s),(.*)", 1)).alias("given"),
        )
    )
    areas = get_item_subjects(metadata_rows, AREA_LABEL).groupBy("item_url")
    areas = areas.agg(F.expr("sort_array(collect_set(subject)) AS areas"))

    def phonetic_key(words_col: str, index: int, skip_initials: bool = True) -> Column:
        word = F.get(words_col, index)
        word = F.when(F.length(word) > 1, word) if skip_initials else word
        for pattern, replacement in PHONETIC_RULES.items():
            word = F.regexp_replace(word, pattern, replacement)
        return word

    return salted_join(parsed_names, areas, "item_url").select(
        *names.columns,
        "has_comma",
        "areas",
        F.xxhash64("item_url", "row_no").alias("mention"),
        F.expr("length(concat_ws('', surname, given)) AS n_letters"),
        F.xxhash64(
            phonetic_key("surname", 0, False), F.expr("left(get(given, 0), 1)")
        ).alias("block"),
        phonetic_key("given", 0).alias("first_name"),
        F.expr("left(get(given, 1), 1) AS middle_initial"),
        phonetic_key("given", 1).alias("middle_name"),
        phonetic_key("surname", 1).alias("second_surname"),
    )


def _normalize_name_order(names: DataFrame) -> DataFrame:
    """Split names without a comma, such as "Ana Ruiz Peña", into given names and surnames.

    Reuse the split from a record that has the same words with a comma. If there is none, treat
    the last word as the surname.
    """
    names = materialize(
        names.selectExpr(
            "*", "size(given) > 0 AS has_comma", "given || surname AS spoken"
        )
    )
    known_splits = (
        names.filter("has_comma")
        .groupBy("spoken")
        .agg(F.min(F.size("given")).alias("n_given"))
    )
    n_given = (
        "if(has_comma, size(given), coalesce(n_given, greatest(size(spoken) - 1, 0)))"
    )
    return materialize(
        salted_join(names, known_splits, "spoken").withColumns(
            {
                "given": F.expr(f"slice(spoken, 1, {n_given})"),
                "surname": F.expr(f"slice(spoken, {n_given} + 1, size(spoken))"),
            }
        )
    )


def _get_discriminative_features(
    mentions: DataFrame, metadata_rows: DataFrame
) -> DataFrame:
    """Return the rare features (``clue``) each mention shares within its block, with a ``weight``.

    Each co-author and subject yields two features: a global one, and one scoped to the mention's
    repository, where fewer people share a name. Chance matches are estimated from how many other
    items have the feature. Features shared by exactly the same mentions are collapsed into one,
    and their weights are summed.
    """
    scoped_mentions = mentions.selectExpr(
        "xxhash64(item_url) AS item",
        "mention",
        "block",
        *_NAME_PARTS,
        "explode(array('', '/' || host)) AS scope",
    ).filter("scope IS NOT NULL")
    block_key = ["scope", "block"]
    block_sizes = scoped_mentions.groupBy(block_key).agg(
        F.count_distinct("item").alias("n_block")
    )
    block_sizes = materialize(block_sizes.filter("n_block > 1"))
    candidates = write_scratch(
        salted_join(scoped_mentions, block_sizes, block_key, "left_semi")
    )
    subjects = get_item_subjects(metadata_rows, SUBJECT_LABEL)
    subjects = subjects.selectExpr(
        "xxhash64(item_url) AS item", "xxhash64(0, subject) AS fact"
    )
    subjects = materialize(subjects.distinct())

    team_members = _with_coauthor_teams(candidates)
    all_features = _get_coauthor_features(team_members).unionByName(
        _get_subject_features(candidates, subjects)
    )
    shared_features = all_features.groupBy(*block_key, "clue").agg(
        F.sum("n_items").alias("n_both"), F.bit_xor("holder").alias("holders")
    )
    shared_features = materialize(shared_features.filter("n_both > 1"))
    hot_keys = find_hot_keys(shared_features, "clue", block_key, "scope")
    attributes = (
        candidates.selectExpr("item", "block AS fact").distinct().union(subjects)
    )
    for counts, join_key in (
        (_count_feature_items(scoped_mentions, attributes), "clue"),
        (block_sizes, block_key),
        (
            scoped_mentions.groupBy("scope").agg(
                F.count_distinct("item").alias("n_scope")
            ),
            "scope",
        ),
    ):
        shared_features = salted_join(
            shared_features, counts, join_key, "inner", hot_keys
        )
    pseudocount = "if(scope = '', {everywhere}, {host})".format(**_PRIOR_MENTION_COUNTS)
    chance_matches = F.expr(
        f"(n_block - 1) * (n_clue - n_both + 0.1D) / (n_scope - n_block + {pseudocount})"
    )
    rare_features = shared_features.filter(
        chance_matches <= MAX_CHANCE_MATCHES
    ).groupBy(*block_key, "holders")
    rare_features = rare_features.agg(
        F.min("clue").alias("clue"), F.sum(-F.log(chance_matches)).alias("weight")
    )
    rare_features = write_scratch(rare_features.select("block", "clue", "weight"))

    holder_features = materialize(
        salted_join(
            all_features.drop("n_items"), rare_features, ["block", "clue"], "inner"
        )
    )
    mention_holders = team_members.withColumn(
        "holder", F.explode(F.array("team", "item"))
    )
    mention_features = tiled_join(
        mention_holders, holder_features, ["holder", *block_key]
    )
    return mention_features.select("mention", "block", *_NAME_PARTS, "clue", "weight")


def _with_coauthor_teams(candidates: DataFrame) -> DataFrame:
    """Add a ``team`` hash, which is equal for items with the same set of (scope, block) pairs."""
    teams = candidates.groupBy("item").agg(
        F.expr("xxhash64(sort_array(collect_set(xxhash64(scope, block)))) AS team")
    )
    return write_scratch(salted_join(candidates, teams, "item", "inner"))


def _get_coauthor_features(team_members: DataFrame) -> DataFrame:
    """Return each block's co-author features once per team, with ``n_items`` counting its items."""
    team_blocks = team_members.groupBy(F.col("team").alias("holder"), "scope", "block")
    team_blocks = write_scratch(
        team_blocks.agg(F.count_distinct("item").alias("n_items"))
    )
    return _join_block_features(
        team_blocks,
        team_blocks.filter("scope = ''").selectExpr("holder", "block AS fact"),
    )


def _get_subject_features(candidates: DataFrame, subjects: DataFrame) -> DataFrame:
    item_blocks = candidates.selectExpr(
        "item AS holder", "scope", "block", "1L AS n_items"
    ).distinct()
    return _join_block_features(
        item_blocks, subjects.withColumnRenamed("item", "holder")
    )


def _join_block_features(blocks: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build features with a tiled join of blocks to attributes on ``holder`` (a team or item)."""
    pairs = tiled_join(blocks, attributes, "holder").filter("fact != block")
    return write_scratch(
        pairs.withColumn("clue", F.xxhash64("scope", "fact")).drop("fact")
    )


def _count_feature_items(
    scoped_mentions: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Count the items that have each feature. An author does not count as their own co-author."""
    items = scoped_mentions.groupBy("item", "scope").agg(
        F.expr("if(min(block) = max(block), min(block), NULL) AS only_block")
    )
    features = salted_join(attributes, items, "item", "inner").filter(
        "NOT fact <=> only_block"
    )
    return features.groupBy(F.xxhash64("scope", "fact").alias("clue")).agg(
        F.count("*").alias("n_clue")
    )


def _cluster_by_features(mentions: DataFrame, features: DataFrame) -> DataFrame:
    """Assign each mention a cluster ID, ``person``, based on shared features.

    If the names that share a feature conflict, only mentions with equal name parts are linked.
    """
    keyed = features.withColumn("meeting", F.xxhash64("block", "clue", "first_name"))
    name_agreement = keyed.groupBy("meeting").agg(
        F.expr(f"{_NAME_PARTS_AGREE} AS agrees")
    )
    links = salted_join(keyed, name_agreement, "meeting").selectExpr(
        "mention",
        f"if(agrees, meeting, xxhash64(meeting, {', '.join(_NAME_PARTS)})) AS link",
    )
    components = find_components_by_shared_key(links, "mention", "link")
    output_cols = ["mention", "item_url", "host", "block", "areas", *_NAME_PARTS]
    clustered = mentions.join(components, "mention", "left")
    return clustered.selectExpr(*output_cols, "coalesce(group, mention) AS person")


def _build_person_profiles(clusters: DataFrame) -> DataFrame:
    """Return one row per ``person`` and ``host``, with attributes aggregated per person."""
    team_flags = clusters.groupBy("item_url").agg(
        F.expr("min(block) != max(block) AS has_team")
    )
    profiles = (
        salted_join(clusters, team_flags, "item_url")
        .groupBy("person", "block")
        .agg(
            *[F.max(part).alias(part) for part in _NAME_PARTS],
            F.expr(
                "nullif(array_distinct(flatten(collect_set(areas))), array()) AS areas"
            ),
            F.bool_or("has_team").alias("has_team"),
            F.expr("min(host) = max(host) AS has_one_host"),
        )
    )
    return materialize(
        clusters.select("person", "host").distinct().join(profiles, "person")
    )


def _match_solo_authors(clusters: DataFrame) -> DataFrame:
    """Match each ``person`` without co-authors to a cluster, ``other``, of the same name and host.

    The target is the cluster with co-authors or, if there is none, the one with the lowest ID.
    If several have co-authors, the match is ambiguous and is skipped.
    """
    named_profiles = _build_person_profiles(clusters).filter("first_name IS NOT NULL")
    match_key = ["block", "first_name", "host"]
    targets = named_profiles.groupBy(match_key).agg(
        F.expr("count_if(has_team) AS n_teams"),
        F.expr("min_by(struct(*), struct(NOT has_team, person)) AS other"),
    )
    solo_authors = named_profiles.filter("NOT has_team AND has_one_host")
    candidates = salted_join(
        solo_authors, targets.filter("n_teams <= 1"), match_key, "inner"
    )
    return candidates.filter(f"{_NAMES_COMPATIBLE} AND {_AREAS_COMPATIBLE}").selectExpr(
        "person", "other.person AS other"
    )


def _match_initials_to_full_names(
    clusters: DataFrame, features: DataFrame
) -> DataFrame:
    """Match each initials-only ``person`` to the best-supported full-name cluster, ``other``.

    Features shared by several full-name clusters are ambiguous and are ignored. A shared host is
    the weakest evidence.
    """
    profiles = _build_person_profiles(clusters)
    evidence = features.join(
        clusters.select("mention", "person"), "mention"
    ).unionByName(
        profiles.selectExpr("*", "xxhash64(host) AS clue", "0D AS weight"),
        allowMissingColumns=True,
    )
    evidence = materialize(
        evidence.select("person", "first_name", "block", "clue", "weight").distinct()
    )
    unambiguous_features = (
        evidence.filter("first_name IS NOT NULL")
        .groupBy("block", "clue")
        .agg(F.min("person").alias("fuller"), F.max("person").alias("rival"))
        .filter("fuller = rival")
    )
    votes = salted_join(
        evidence, unambiguous_features, ["block", "clue"], "inner"
    ).filter("first_name IS NULL")
    scores = votes.groupBy("person", "fuller").agg(
        F.round(F.sum("weight"), 6).alias("weight")
    )

    persons = profiles.drop("host").distinct()
    targets = persons.selectExpr("person AS fuller", "struct(*) AS other")
    candidates = salted_join(
        materialize(scores.join(persons, "person")), targets, "fuller", "inner"
    ).filter(
        f"{_NAMES_COMPATIBLE} AND (weight > 0 OR NOT (has_team AND other.has_team) AND {_AREAS_COMPATIBLE})"
    )
    best_matches = candidates.groupBy("person").agg(
        F.expr("max_by(fuller, struct(weight, fuller)) AS other"),
        F.expr("min_by(fuller, struct(-weight, fuller)) AS rival"),
    )
    return best_matches.filter("other = rival").select("person", "other")


def _merge_clusters(clusters: DataFrame, matches: DataFrame) -> DataFrame:
    merged = salted_join(clusters, matches, "person").withColumn(
        "person", F.coalesce("other", "person")
    )
    return materialize(merged.drop("other"))
