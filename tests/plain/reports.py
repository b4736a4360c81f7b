"""Brute-force reference implementations of the report queries.

Each query is implemented by the function of the same name.
"""

import re
from collections import Counter, defaultdict
from itertools import combinations

from gleanery.profiles import REPOSITORY_PROFILE
from tests.plain import pages, text
from tests.plain.data import group_by_key
from tests.plain.harvest import with_joined_names


def selector_coverage(data):
    selectors = dict(
        n_item_links=REPOSITORY_PROFILE.item_links,
        n_title=REPOSITORY_PROFILE.title,
        n_abstract=REPOSITORY_PROFILE.abstract,
        n_authors=REPOSITORY_PROFILE.authors,
        n_uri=REPOSITORY_PROFILE.uri,
        n_record_link=REPOSITORY_PROFILE.record_url,
        n_collections=REPOSITORY_PROFILE.collections,
        n_fallback=REPOSITORY_PROFILE.fallback_links,
        n_primary=REPOSITORY_PROFILE.primary_links,
        n_table=REPOSITORY_PROFILE.record_rows,
    )
    html_captures = [
        c
        for c in data.kept.values()
        if c["http_status"] == 200 and c["html"] is not None
    ]
    for host, captures in group_by_key(html_captures, "host").items():
        counts = Counter(n_pages=len(captures))
        for capture in captures:
            page = pages.parse(capture["html"])
            counts.update(
                [name for name, selector in selectors.items() if page.select(selector)]
                or ["n_unmatched"]
            )
        yield defaultdict(int, counts, host=host)


def changed_items(data):
    for url, captures in group_by_key(
        [c for c in data.captures if c["error"] is None], "url"
    ).items():
        old, new = (
            with_joined_names(pages.item_fields(c["html"], pages.get_effective_url(c)))
            for c in (captures[0], captures[-1])
        )
        fields = (
            ["title"]
            if new["title"] is None
            else ["title", "abstract", "uri", "authors", "collections"]
        )
        for field in fields:
            if old["title"] is not None and old[field] != new[field]:
                seen_at = captures[-1]["fetched_at"]
                yield dict(
                    url=url,
                    field=field,
                    old_value=old[field],
                    new_value=new[field],
                    seen_at=seen_at,
                )


def search_catalog(data):
    query_terms = {"modelo", "analisis"}
    for row in data.catalog_rows:
        year_match = re.search("[0-9]{4}", row["date_issued"] or "")
        title_tokens, abstract_tokens = text.words(row["title"]), text.words(
            row["abstract"]
        )
        if (
            year_match
            and 2010 <= int(year_match[0]) <= 2023
            and query_terms <= {*title_tokens, *abstract_tokens}
        ):
            hits = [
                sum(token in query_terms for token in tokens)
                for tokens in (title_tokens, abstract_tokens)
            ]
            yield dict(
                row,
                issue_year=int(year_match[0]),
                title_hits=hits[0],
                abstract_hits=hits[1],
            )


def similar_titles(data):
    token_sets = [
        (row["item_index"], set(text.words(row["title"]))) for row in data.catalog_rows
    ]
    for (index_a, a), (index_b, b) in combinations(
        [entry for entry in token_sets if len(entry[1]) >= 5], 2
    ):
        if 5 * len(a & b) >= 4 * len(a | b):
            yield dict(
                index_a=index_a, index_b=index_b, similarity=len(a & b) / len(a | b)
            )


def find_connected_components(memberships):
    """Map each node to its connected component, given ``(node, key)`` pairs.

    Nodes that share a key are connected. A key of ``None`` adds the node without any edges.
    """
    components = {node: {node} for node, _ in memberships}
    first_node_by_key = {}
    for node, key in memberships:
        if key is not None:
            smaller, larger = sorted(
                [components[node], components[first_node_by_key.setdefault(key, node)]],
                key=len,
            )
            if smaller is not larger:
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
    return components


def same_work_groups(data):
    memberships = []
    for row in data.staged_items + data.catalog_rows:
        tokens = tuple(text.words(row["title"]))
        memberships.append(
            (row["item_url"], None if text.is_blank(row["uri"]) else row["uri"])
        )
        memberships.append((row["item_url"], tokens if len(tokens) >= 5 else None))
    return [
        dict(item_url=url, group_url=min(component), group_size=len(component))
        for url, component in find_connected_components(memberships).items()
    ]


def _build_author_rows(data):
    author_rows = [
        row for row in data.metadata_rows if row["label"] == "dc.contributor.author"
    ]
    keyed_rows = [
        dict(row, key=text.plain_form(row["value"] or "").lower())
        for row in author_rows
    ]
    return [row for row in keyed_rows if row["key"]]


def _distinct_values(rows, column):
    return {row[column] for row in rows}


def author_index(data):
    for key, rows in group_by_key(_build_author_rows(data), "key").items():
        counts = Counter(row["value"] for row in rows)
        yield dict(
            author_key=key,
            display_name=max(sorted(counts), key=counts.get),
            spellings=sorted(counts),
            n_items=len(_distinct_values(rows, "item_url")),
            n_hosts=len(_distinct_values(rows, "host")),
        )


def top_authors_per_host(data):
    for host, rows in group_by_key(_build_author_rows(data), "host").items():
        ranking = sorted(
            (-len(_distinct_values(author_rows, "item_url")), key)
            for key, author_rows in group_by_key(rows, "key").items()
        )
        for rank, (negated_count, key) in enumerate(ranking[:10], 1):
            yield dict(
                host=host, author_rank=rank, author_key=key, n_items=-negated_count
            )


def coauthor_pairs(data):
    weights_by_pair = defaultdict(list)
    for rows in group_by_key(_build_author_rows(data), "item_url").values():
        author_keys = sorted(_distinct_values(rows, "key"))
        for pair in combinations(author_keys, 2):
            weights_by_pair[pair].append(1 / (len(author_keys) - 1))
    return [
        dict(author_a=a, author_b=b, n_items=len(weights), strength=sum(weights))
        for (a, b), weights in weights_by_pair.items()
    ]


def coauthor_groups(data):
    rows = _build_author_rows(data)
    groups = find_connected_components([(row["key"], row["item_url"]) for row in rows])
    min_key_by_group = {
        id(group): min(group) for group in {id(g): g for g in groups.values()}.values()
    }
    item_counts = Counter(
        {row["item_url"]: id(groups[row["key"]]) for row in rows}.values()
    )
    for key, group in groups.items():
        yield dict(
            author_key=key,
            group_key=min_key_by_group[id(group)],
            group_size=len(group),
            group_items=item_counts[id(group)],
        )
