"""Selector profiles that map each extracted field to a CSS selector for a site."""

import re
from dataclasses import asdict, dataclass

_SELECTOR_PATTERN = re.compile(r"(?:(?:\.?[\w-]++)++ *)+")


@dataclass(frozen=True)
class Profile:
    """One CSS selector (tags, classes and descendants) per extracted field.

    The defaults match the stock theme of institutional repositories. ``label_class`` and
    ``value_class`` are the full ``class`` attributes of a record row's label and value cells.
    """

    item_links: str = ".col-xs-12.col-sm-12.col-md-9.main-content .artifact-title a"
    title: str = "h2.page-header.first-page-header"
    abstract: str = "div.simple-item-view-description.item-page-field-wrapper.table"
    authors: str = "div.simple-item-view-authors.item-page-field-wrapper.table"
    uri: str = "div.simple-item-view-uri.item-page-field-wrapper.table a"
    record_url: str = "div.simple-item-view-show-full.item-page-field-wrapper.table a"
    collections: str = "ul.ds-referenceSet-list li a"
    fallback_links: str = "div.item-page-field-wrapper.table.word-break a"
    primary_links: str = (
        "div.file-list div.file-link.col-xs-6.col-xs-offset-6.col-sm-2.col-sm-offset-0 a"
    )
    record_rows: str = "table.ds-includeSet-table"
    label_class: str = "label-cell"
    value_class: str = "word-break"

    def __post_init__(self) -> None:
        for field, selector in asdict(self).items():
            if not _SELECTOR_PATTERN.fullmatch(selector):
                raise ValueError(
                    f"{field} takes tags, classes and spaces only, not {selector!r}"
                )


REPOSITORY_PROFILE = Profile()

# Profile for sites with one article per page and a navigation list.
ARTICLE_SITE_PROFILE = Profile(
    title="article h1",
    abstract="article",
    item_links="nav ul li a",
    collections="nav ul li a",
)
