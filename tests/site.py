"""Test data builders for repository pages and table rows. All names and contents are synthetic."""

from datetime import UTC, datetime, timedelta
from html import escape
from urllib.parse import urlsplit

START_TIME = datetime(2024, 3, 1, 22, tzinfo=UTC)
_WRAPPER_CLASS = "item-page-field-wrapper table"


def _render_links(hrefs, template="{}"):
    return "".join(
        template.format(f'<a href="{escape(href)}">Ver</a>') for href in hrefs
    )


def render_listing_page(hrefs):
    sidebar = '<div class="sidebar"><h4 class="artifact-title"><a href="/decoy">Nuevo</a></h4></div>'
    links = _render_links(hrefs, '<h4 class="artifact-title">{}</h4>')
    return (
        f'{sidebar}<div class="col-xs-12 col-sm-12 col-md-9 main-content">{links}</div>'
    )


def item_page(
    title, abstract=None, authors=None, collections=(), uri=None, record=None, files=()
):
    parts = (
        []
        if title is None
        else [f'<h2 class="page-header first-page-header">{escape(title)}</h2>']
    )
    if abstract is not None:
        parts.append(
            f'<div class="simple-item-view-description {_WRAPPER_CLASS}">{abstract}</div>'
        )
    if authors is not None:
        names = "".join(f"<div>{escape(name)}</div>" for name in authors)
        parts.append(
            f'<div class="simple-item-view-authors {_WRAPPER_CLASS}"><h5>Autor</h5>{names}</div>'
        )
    if uri is not None:
        parts.append(
            f'<div class="simple-item-view-uri {_WRAPPER_CLASS}">{_render_links([uri])}</div>'
        )
    if record is not None:
        parts.append(
            f'<div class="simple-item-view-show-full {_WRAPPER_CLASS}">{_render_links([record])}</div>'
        )
    names = "".join(f"<li><a>{escape(name)}</a>" for name in collections)
    parts.append(f'<ul class="ds-referenceSet-list">{names}</ul>')
    parts.append(
        f'<div class="{_WRAPPER_CLASS} word-break">{_render_links(files)}</div>'
    )
    return "".join(parts)


def record_page(fields, files=()):
    """Render a metadata record page.

    Each entry in ``fields`` is a ``(label, value)`` pair of HTML strings or a complete HTML row.
    If ``fields`` is ``None``, the metadata table is omitted.
    """
    row_template = '<tr><td class="label-cell">{}</td><td class="word-break">{}</td><td>es</td></tr>'
    rows = "".join(
        field if isinstance(field, str) else row_template.format(*field)
        for field in fields or []
    )
    table = (
        "" if fields is None else f'<table class="ds-includeSet-table">{rows}</table>'
    )
    links = _render_links(
        files,
        '<div class="file-link col-xs-6 col-xs-offset-6 col-sm-2 col-sm-offset-0">{}</div>',
    )
    return f'{table}<div class="file-list">{links}</div>'


def make_capture(capture_id, url, minute=0, **columns):
    defaults = dict(
        host=urlsplit(url).netloc, http_status=None if columns.get("error") else 200
    )
    return dict(
        defaults,
        capture_id=capture_id,
        url=url,
        fetched_at=START_TIME + timedelta(minutes=minute),
        **columns,
    )


def make_captures(content_by_url):
    """Build one successful capture per URL from its HTML text or file bytes."""
    return [
        make_capture(
            capture_id, url, **{"html" if isinstance(content, str) else "body": content}
        )
        for capture_id, (url, content) in enumerate(content_by_url.items(), 1)
    ]


def make_sighting(sighting_id, title, item_url, **columns):
    defaults = dict(
        source_id=1,
        listing_offset=0,
        link_pos=sighting_id,
        listing_url="?offset=0",
        seen_at=START_TIME,
    )
    return dict(
        defaults, sighting_id=sighting_id, title=title, item_url=item_url, **columns
    )


def make_catalog_row(item_index, title, item_url, **columns):
    return dict(
        dict(source_id=1, listing_url="?offset=0"),
        item_index=item_index,
        title=title,
        item_url=item_url,
        **columns,
    )


BASE_URL = "https://repo.example.org"
SMALL_SOURCES = [
    dict(
        source_id=1, url_template=f"{BASE_URL}/browse?offset={{offset}}", last_offset=40
    )
]
SMALL_SITE = {
    f"{BASE_URL}/browse?offset=0": render_listing_page(["/handle/7", "/handle/gone"]),
    f"{BASE_URL}/browse?offset=20": render_listing_page(
        ["/handle/7", "/handle/8", "/handle/9"]
    ),
    f"{BASE_URL}/handle/7": item_page(
        "Ríos del sur",
        "<h5>Resumen</h5><div>Agua &amp; suelo.</div>",
        ["Muñoz, José A.", " ", "O'Brien-Díaz, Ana"],
        ["Tesis", "Geología"],
        record="?show=full",
    ),
    f"{BASE_URL}/handle/7?show=full": record_page(
        [
            ("dc.date.issued", " 2019 <i>circa</i> -06"),
            ("dc.identifier.uri", "10.1/23"),
        ],
        ["/f/a%20b.pdf?sequence=1", "/f/gone.zip"],
    ),
    f"{BASE_URL}/handle/8": item_page("Lagos", record="?show=full"),
    f"{BASE_URL}/handle/8?show=full": record_page(
        [("dc.identifier", "10.12/3")], ["/f/x.png", "/f/x.png"]
    ),
    f"{BASE_URL}/handle/9": item_page(None),
    f"{BASE_URL}/f/a%20b.pdf?sequence=1": b"%PDF-" + bytes(1_572_859),
    f"{BASE_URL}/f/x.png": b"\x89PNG",
}
