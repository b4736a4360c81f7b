"""Parse HTML into a tree with the standard library and match CSS selectors right to left."""

import re
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from gleanery.profiles import REPOSITORY_PROFILE
from tests.plain.text import WHITESPACE_CHARS, trim

LINE_TAGS = {"br", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr"}


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def all(self, tag=None):
        for child in self.children:
            if isinstance(child, Node):
                if tag in (None, child.tag):
                    yield child
                yield from child.all(tag)

    def fits(self, selector):
        tag, *classes = selector.split(".")
        return tag in ("", self.tag) and set(classes) <= set(
            (self.attributes.get("class") or "").split()
        )

    def select(self, selector):
        *ancestor_selectors, target_selector = selector.split()
        return [
            node
            for node in self.all()
            if node.fits(target_selector) and node.lies_in(ancestor_selectors)
        ]

    def lies_in(self, selectors):
        if not selectors or self.parent is None:
            return not selectors
        return self.parent.lies_in(
            selectors[:-1] if self.parent.fits(selectors[-1]) else selectors
        )

    def texts(self, line_separator=()):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag not in ("script", "style"):
                separator = line_separator if child.tag in LINE_TAGS else ()
                yield from [*separator, *child.texts(line_separator), *separator]

    def rendered(self):
        lines = [
            trim(re.sub(f"[{WHITESPACE_CHARS}]+", " ", line))
            for line in "".join(self.texts("\0")).split("\0")
        ]
        return "\n".join(line for line in lines if line)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("")

    def handle_starttag(self, tag, attributes):
        if tag in LINE_TAGS - {"br"}:
            self.handle_endtag("p")
        if tag == "li" == self.current.tag:
            self.handle_endtag("li")
        node = Node(tag, attributes, self.current)
        self.current.children.append(node)
        if tag not in ("br", "meta", "input"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


@cache
def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def resolve_links(links, base_url):
    hrefs = [link.attributes["href"] for link in links if link.attributes.get("href")]
    return (
        [urljoin(base_url, href) for href in hrefs]
        if urlsplit(base_url or "").scheme
        else hrefs
    )


def get_effective_url(capture):
    return capture["url"] if capture["final_url"] is None else capture["final_url"]


def extract_links(capture, selector):
    return (
        resolve_links(
            parse(capture["html"]).select(selector), get_effective_url(capture)
        )
        if capture
        else []
    )


def item_fields(html, base_url, profile=REPOSITORY_PROFILE):
    page = parse(html)

    def extract_first(selector, extractor):
        return next((extractor(node) for node in page.select(selector)), None)

    def extract_texts(nodes):
        return [node.rendered() for node in nodes if node.rendered()]

    collections = page.select(profile.collections)
    return dict(
        title=extract_first(profile.title, Node.rendered),
        abstract=extract_first(profile.abstract, Node.rendered) or None,
        uri=extract_first(
            profile.uri, lambda link: "".join(resolve_links([link], base_url))
        )
        or None,
        record_url=extract_first(
            profile.record_url, lambda link: "".join(resolve_links([link], base_url))
        )
        or None,
        collections=extract_texts(collections) if collections else None,
        authors=extract_first(
            profile.authors, lambda block: extract_texts(block.all("div"))
        ),
    )


def record_rows(capture):
    """Return the rows of the page's metadata table, or ``None`` if the page or table is missing."""
    tables = (
        parse(capture["html"]).select(REPOSITORY_PROFILE.record_rows) if capture else []
    )
    return (
        [_parse_record_row(n, row) for n, row in enumerate(tables[0].all("tr"), 1)]
        if tables
        else None
    )


def _parse_record_row(row_no, row):
    cells = list(row.all("td"))
    classes = [cell.attributes.get("class") for cell in cells]
    result = dict(row_no=row_no, label=None, value=None, own_text=None)
    result["cells"] = ["".join(map(trim, cell.texts())) for cell in cells]
    if "label-cell" in classes:
        label_index = classes.index("label-cell")
        result["label"] = "".join(cells[label_index].texts())
        if "word-break" in classes[label_index:]:
            value_cell = cells[classes.index("word-break", label_index)]
            result["value"] = value_cell.rendered()
            result["own_text"] = "".join(
                trim(child) for child in value_cell.children if isinstance(child, str)
            )
    return result
