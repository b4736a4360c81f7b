"""Sequential reference implementation of the harvest pipeline and its stages.

Each query is implemented by the function of the same name.
"""

import hashlib
import re
from collections import Counter

from gleanery.profiles import ARTICLE_SITE_PROFILE, REPOSITORY_PROFILE
from tests.plain import pages, text


def frontier(data, catalog=()):
    last_urls = {row["source_id"]: row["listing_url"] for row in catalog}
    for source in data.listing_sources:
        match = re.search("offset=([0-9]+)", last_urls.get(source["source_id"], ""))
        start_offset = int(match[1]) if match and int(match[1]) < 2**63 else 0
        last_offset = 3000 if source["last_offset"] is None else source["last_offset"]
        for offset in range(start_offset, last_offset + 1, 20):
            url = source["url_template"].replace("{offset}", str(offset))
            yield dict(
                source_id=source["source_id"], listing_offset=offset, listing_url=url
            )


def extract_item_links(data, catalog=()):
    for page in frontier(data, catalog):
        links = pages.extract_links(
            data.kept.get(page["listing_url"]), REPOSITORY_PROFILE.item_links
        )
        for position, url in enumerate(links, 1):
            yield dict(page, link_pos=position, link_url=url)


def extract_item_fields(data, catalog=()):
    for link in extract_item_links(data, catalog):
        item = dict(link, item_url=None, state="no_page", **pages.item_fields("", ""))
        if capture := data.kept.get(link["link_url"]):
            item.update(item_url=pages.get_effective_url(capture), state="no_title")
            fields = pages.item_fields(capture["html"], item["item_url"])
            if fields["title"] is not None:
                item.update(fields, state="ok")
        yield item


def resolve_issued_date(data, catalog=()):
    for item in extract_item_fields(data, catalog):
        if item["state"] == "ok":
            record_capture = data.kept.get(item["record_url"])
            rows = pages.record_rows(record_capture)
            yield dict(
                item,
                has_record=record_capture is not None,
                rows=rows,
                date_issued=get_first_value(rows, "dc.date.issued", "own_text"),
                primary_links=pages.extract_links(
                    record_capture, REPOSITORY_PROFILE.primary_links
                ),
                fallback_links=pages.extract_links(
                    data.kept[item["link_url"]], REPOSITORY_PROFILE.fallback_links
                ),
            )


def get_first_value(rows, label, column="value"):
    return next(
        (
            r[column]
            for r in rows or []
            if r["label"] == label and r["value"] is not None
        ),
        None,
    )


def select_attachment_links(item):
    return list(
        enumerate(
            text.drop_nulls(item["primary_links"])
            or text.drop_nulls(item["fallback_links"]),
            1,
        )
    )


def extract_attachment_links(data):
    for item in resolve_issued_date(data):
        for ordinal, url in select_attachment_links(item):
            yield dict(
                item, ordinal=ordinal, url=url, from_fallback=not item["primary_links"]
            )


def extract_metadata_rows(data):
    return [
        dict(row, url=url)
        for url, capture in data.kept.items()
        for row in pages.record_rows(capture) or []
    ]


def extract_with_profile(data):
    seen_titles = {None}
    for page in data.pages:
        fields = pages.item_fields(page["html"], page["url"], ARTICLE_SITE_PROFILE)
        links = pages.resolve_links(
            pages.parse(page["html"]).select("nav ul li a"), page["url"]
        )
        yield dict(
            page, **fields, links=links, is_first=fields["title"] not in seen_titles
        )
        seen_titles.add(fields["title"])


def add_dedup_status(items, catalog):
    seen_titles = {row["title"] for row in catalog}
    seen_urls = {row["item_url"] for row in catalog}
    for item in items:
        status = (
            "known_title"
            if item["title"] in seen_titles
            else "known_url" if item["item_url"] in seen_urls else "added"
        )
        if status == "added":
            seen_titles.add(item["title"])
            seen_urls.add(item["item_url"])
        yield item, status


def deduplicate_and_index(items, catalog):
    start_index = max((row["item_index"] for row in catalog), default=0) + 1
    new_items = [
        item for item, status in add_dedup_status(items, catalog) if status == "added"
    ]
    return [
        dict(item, item_index=index)
        for index, item in enumerate(new_items, start_index)
    ]


def identified(item):
    candidates = [
        get_first_value(item["rows"], f"dc.identifier{suffix}")
        for suffix in ("", ".isbn", ".uri")
    ]
    identifier = (
        next(iter(text.drop_nulls(candidates)), "").replace("/", "|") or item["title"]
    )
    stem = text.stem(identifier)
    path = None if item["record_url"] is None else f"metadato/{stem}.csv"
    return dict(item, identifier=identifier, stem=stem, metadata_path=path)


def publish(items, data, assets):
    """Return the final catalog rows for ``items`` and the updated document store."""
    store = {asset["path"]: dict(asset, is_new=False) for asset in assets}
    rows = []
    for item in map(identified, items):
        attachments = []
        for ordinal, url in select_attachment_links(item):
            path = f"doc/{item['stem']}_doc_{ordinal}"
            response = data.kept.get(url)
            attachment = dict(
                ordinal=ordinal,
                path=path,
                ext=text.extension(url),
                url=url,
                status="Archivo ya existente",
            )
            if path not in store and response and response["http_status"] == 200:
                body = response["body"] or b""
                store[path] = dict(
                    path=path, item_url=item["item_url"], content=body, is_new=True
                )
                attachment["status"] = text.format_size_message(
                    len(body), response["content_length"]
                )
            elif path not in store:
                attachment.update(
                    path="no se pudo descargar el archivo",
                    ext="",
                    url="",
                    status="Error en la descarga",
                )
            attachments.append(attachment)
        rows.append(dict(with_joined_names(item), attachments=attachments))
    documents = [
        dict(
            d,
            n_bytes=len(d["content"]),
            sha256=hashlib.sha256(d["content"]).hexdigest(),
        )
        for d in store.values()
    ]
    return rows, documents


def with_joined_names(item):
    return dict(
        item,
        authors=text.join_authors(item["authors"]),
        collections=text.join_collections(item["collections"]),
    )


def harvest_catalog(data):
    return publish(deduplicate_and_index(resolve_issued_date(data), []), data, [])[0]


def _run_incremental_harvest(data):
    return publish(
        deduplicate_and_index(
            resolve_issued_date(data, data.catalog_rows), data.catalog_rows
        ),
        data,
        data.stored_assets,
    )


def harvest_incremental(data):
    return _run_incremental_harvest(data)[0]


def harvest_backfill(data):
    new_items = deduplicate_and_index(resolve_issued_date(data), data.catalog_rows)
    return publish(new_items, data, data.stored_assets)[0]


def harvest_documents(data):
    return _run_incremental_harvest(data)[1]


def harvest_metadata_files(data):
    first_item_by_path = {}
    for item in harvest_catalog(data):
        if item["rows"] is not None:
            first_item_by_path.setdefault(item["metadata_path"], item)
    return [
        dict(item, **row)
        for item in first_item_by_path.values()
        for row in item["rows"]
    ]


def harvest_record_rows(data):
    new_records = {
        item["item_url"]: item["rows"]
        for item in harvest_incremental(data)
        if item["rows"]
    }
    yield from (
        dict(r, is_new=False)
        for r in data.metadata_rows
        if r["item_url"] not in new_records
    )
    for url, rows in new_records.items():
        host = re.split("[/?#]", url.partition("//")[2])[0]
        for row in rows:
            lang = "".join(row["cells"][2:3]) or None
            yield dict(row, item_url=url, host=host, lang=lang, is_new=True)


def harvest_rejects(data):
    for page in frontier(data):
        capture = data.kept.get(page["listing_url"])
        if not pages.extract_links(capture, REPOSITORY_PROFILE.item_links):
            reason = "no_links" if capture else "no_page"
            yield dict(
                page,
                link_pos=0,
                stage="listing",
                url=page["listing_url"],
                reason=reason,
            )
    for item in extract_item_fields(data):
        if item["state"] != "ok":
            yield dict(item, stage="item", url=item["link_url"], reason=item["state"])
    seen_stems = set()
    for item in harvest_catalog(data):
        if item["record_url"] is not None and item["rows"] is None:
            reason = "no_table" if item["has_record"] else "no_page"
            yield dict(item, stage="record", url=item["record_url"], reason=reason)
        if item["stem"] in seen_stems:
            yield dict(item, stage="store", url=item["item_url"], reason="shared_stem")
        seen_stems.add(item["stem"])


def harvest_funnel(data):
    counts_by_source = {
        source["source_id"]: Counter() for source in data.listing_sources
    }
    for page in frontier(data, data.catalog_rows):
        counts_by_source[page["source_id"]].update(
            pages_planned=1, pages_read=int(page["listing_url"] in data.kept)
        )
    items = list(extract_item_fields(data, data.catalog_rows))
    for item in items:
        counts_by_source[item["source_id"]].update(["n_links", item["state"]])
    for item, status in add_dedup_status(
        [item for item in items if item["state"] == "ok"], data.catalog_rows
    ):
        counts_by_source[item["source_id"]][status] += 1
    return [
        Counter(source_id=source_id, **counts)
        for source_id, counts in counts_by_source.items()
    ]


def pending_urls(data):
    required_urls = {("listing", page["listing_url"]) for page in frontier(data)}
    for item in extract_item_fields(data):
        required_urls |= {("item", item["link_url"]), ("record", item["record_url"])}
    required_urls |= {("file", link["url"]) for link in extract_attachment_links(data)}
    for kind, url in required_urls:
        if url is not None and url not in data.kept:
            attempts = data.attempts.get(url, [])
            yield dict(
                kind=kind,
                url=url,
                failed_attempts=len(attempts),
                last_error=attempts[-1]["error"] if attempts else None,
            )


def upsert_metadata_store(data):
    updates = {}
    for item in resolve_issued_date(data):
        if item["rows"]:
            updates.setdefault(item["item_url"], item["rows"])
    for url, rows in (data.records | updates).items():
        origin = (
            "kept"
            if url not in updates
            else "replaced" if url in data.records else "inserted"
        )
        yield from (dict(row, item_url=url, origin=origin) for row in rows)


def _join_saved_records(data):
    for sighting in data.titled:
        rows = (
            None
            if sighting["record_url"] is None
            else data.records.get(sighting["item_url"])
        )
        yield dict(
            sighting,
            rows=rows,
            date_issued=get_first_value(rows, "dc.date.issued"),
            abstract=(
                None if text.is_blank(sighting["abstract"]) else sighting["abstract"]
            ),
            uri=sighting["uri"] or None,
        )


def accept_new_items(data):
    return deduplicate_and_index(_join_saved_records(data), data.catalog_rows)


def collect_attachments(data):
    return publish(accept_new_items(data), data, data.stored_assets)[0]


def append_catalog(data):
    return data.catalog_rows + collect_attachments(data)


def download_outcomes(data):
    return publish(_join_saved_records(data), data, data.stored_assets)[0]


def write_assets(data):
    return publish(_join_saved_records(data), data, data.stored_assets)[1]


def concat_names(data):
    return map(with_joined_names, data.staged_items)


def normalize_authors(data):
    names = {
        name
        for row in data.staged_items
        for name in row["authors"] or []
        if not text.is_blank(name)
    }
    return [dict(name=name, plain_form=text.plain_form(name)) for name in names]


def url_extension(data):
    url_lists = [
        row[column]
        for row in data.staged_items
        for column in ("primary_links", "fallback_links")
    ]
    return [
        dict(url=url, ext=text.extension(url))
        for url in {url for urls in url_lists for url in text.drop_nulls(urls)}
    ]


def join_record_pages(data):
    for item in resolve_issued_date(data):
        yield dict(
            item, n_rows=len(item["rows"] or []), n_links=len(item["primary_links"])
        )
