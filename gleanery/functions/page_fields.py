"""SQL builders that extract each page field from the elements matched by its selector.

Links are resolved against a ``base`` column produced by ``links.parse_base_url``.
"""

from collections.abc import Callable
from typing import NamedTuple

from gleanery.functions import links
from gleanery.functions.elements import (
    select_all,
    first,
    select_first_cell,
    href,
    own_text,
    raw_text,
    rendered_text,
    stripped_text,
)
from gleanery.profiles import Profile


class Field(NamedTuple):
    """An extraction rule: ``select`` finds the first or all matches; ``read`` extracts the value."""

    select: Callable[[str, str], str]
    read: Callable[[str, Profile], str]


def _select_all_or_null(scope: str, selector: str) -> str:
    return f"nullif({select_all(scope, selector)}, array())"


def _extract_texts(found: str, *_) -> str:
    return f"array_remove(transform({found}, one -> {rendered_text('one')}), '')"


def _extract_links(found: str, *_) -> str:
    return links.resolve_hrefs(
        "base", f"array_remove(transform({found}, one -> {href('one')}), '')"
    )


def _extract_link(found: str, *_) -> str:
    return f"if({found} IS NULL, NULL, get({_extract_links(f'array({found})')}, 0))"


def _extract_record_rows(table: str, profile: Profile) -> str:
    value_cell = select_first_cell(
        "line", profile.value_class, after_classes=profile.label_class
    )
    return f"""transform({select_all(table, "tr")}, line -> transform(array({value_cell}), shown -> struct(
        transform({select_all("line", "td")}, cell -> {stripped_text("cell")}) AS cells,
        {raw_text(select_first_cell("line", profile.label_class))} AS label,
        {rendered_text("shown")} AS value,
        {own_text("shown")} AS own_text
    ))[0])"""


# Each field uses the profile selector of the same name and is null if nothing matches.
FIELDS = {
    "item_links": Field(_select_all_or_null, _extract_links),
    "title": Field(first, lambda found, _: rendered_text(found)),
    "abstract": Field(first, lambda found, _: f"nullif({rendered_text(found)}, '')"),
    "authors": Field(first, lambda found, _: _extract_texts(select_all(found, "div"))),
    "uri": Field(first, _extract_link),
    "record_url": Field(first, _extract_link),
    "collections": Field(_select_all_or_null, _extract_texts),
    "fallback_links": Field(_select_all_or_null, _extract_links),
    "primary_links": Field(_select_all_or_null, _extract_links),
    "record_rows": Field(first, _extract_record_rows),
}
