"""Row-by-row reference implementations of the worksheet and record file queries.

Each query is implemented by the function of the same name.
"""

import csv
import hashlib
import io
import re

from tests.plain.harvest import (
    deduplicate_and_index,
    get_first_value,
    harvest_documents,
    harvest_incremental,
)
from tests.plain.text import drop_nulls, is_blank

SINGLES = (
    "item_index identifier title authors abstract collections date_issued "
    "listing_url item_url uri metadata_path"
).split()
SLOT_STARTS = {"path": 11, "ext": 41, "url": 71, "status": 101}
MARKERS = dict.fromkeys(
    ["authors", "abstract", "collections", "date_issued", "uri"], "No disponible"
)
MARKERS["metadata_path"] = "sin meta ruta"


def parse_rows(content):
    """Parse pipe-delimited text into rows, or return ``None`` if it is malformed."""
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    try:
        return list(
            csv.reader(io.StringIO(content, newline=""), delimiter="|", strict=True)
        )
    except csv.Error:
        return None


def load_metadata_files(data):
    for file in data.metadata_files:
        for row_no, cells in enumerate(parse_rows(file["content"]) or [], 1):
            yield dict(file, row_no=row_no, cells=cells)


def _get_quarantine_reason(cells):
    if len(cells) != 131:
        return "width"
    if not re.fullmatch("[0-9]{1,18}", cells[0] or ""):
        return "index"
    if None in (cells[2], cells[7], cells[8]):
        return "required"
    if any(
        is_blank(cells[11 + slot]) and not is_blank(cells[71 + slot])
        for slot in range(30)
    ):
        return "slots"
    return None


def _parse_attachment(cells, slot):
    fields = {name: cells[start + slot] or "" for name, start in SLOT_STARTS.items()}
    return dict(
        ordinal=slot + 1,
        **{k: v.removeprefix(" ") if slot else v for k, v in fields.items()},
    )


def import_catalog_sheet(data):
    for sheet_row in data.sheet_rows:
        cells = sheet_row["cells"] or []
        if all(map(is_blank, cells)) or cells[0] == "Indice":
            continue
        row = dict(
            sheet_row,
            reason=_get_quarantine_reason(cells),
            attachments=None,
            **dict.fromkeys(SINGLES),
        )
        if row["reason"] is None:
            row.update(
                {
                    name: None if cell == MARKERS.get(name) else cell
                    for name, cell in zip(SINGLES, cells)
                }
            )
            row["item_index"] = int(cells[0])
            row["attachments"] = [
                _parse_attachment(cells, slot)
                for slot in range(30)
                if not is_blank(cells[11 + slot])
            ]
        yield row


def merge_catalog(data):
    new_rows = deduplicate_and_index(
        [row for row in import_catalog_sheet(data) if row["reason"] is None],
        data.catalog_rows,
    )
    return [
        dict(row, sheet_row_no=row.get("row_no"))
        for row in data.catalog_rows + new_rows
    ]


def _parse_record_row(row_no, cells):
    label, value, lang, *_ = *cells, None, None, None
    return dict(row_no=row_no, label=label, value=value, lang=lang or None)


def migrate_old_harvest(data):
    valid_rows = [row for row in import_catalog_sheet(data) if row["reason"] is None]
    rows_by_path = {
        file["path"]: parse_rows(file["content"]) for file in data.metadata_files
    }
    for item in deduplicate_and_index(valid_rows, data.catalog_rows):
        path, url = item["metadata_path"], item["item_url"]
        rows = [
            _parse_record_row(*row)
            for row in enumerate(rows_by_path.get(path) or [], 1)
        ]
        is_shared = any(
            row["metadata_path"] == path and row["item_url"] != url
            for row in valid_rows
        )
        failure_flags = dict(
            no_path=is_blank(path),
            missing=path not in rows_by_path,
            malformed=rows_by_path.get(path) is None,
            empty=not rows,
            foreign=is_shared and get_first_value(rows, "dc.title") != item["title"],
        )
        if state := next(filter(failure_flags.get, failure_flags), None):
            columns = _parse_record_row(0, [])
            rows = [
                {name: row[name] for name in columns}
                for row in data.records.get(url, [])
            ]
        yield dict(item, state=state or "attached", record_rows=rows)


def to_sheet_cells(row):
    """Flatten a catalog row into its 131 worksheet cells."""
    slots = (drop_nulls(row["attachments"]) + [dict.fromkeys(SLOT_STARTS)] * 30)[:30]
    scalar_cells = [
        MARKERS.get(name, "") if row.get(name) is None else str(row[name])
        for name in SINGLES
    ]
    return scalar_cells + [slot[field] or "" for field in SLOT_STARTS for slot in slots]


def _build_delivery(catalog, documents, records):
    artifacts = {
        ("row", str(row["item_index"])): "\n".join(to_sheet_cells(row)).encode()
        for row in catalog
    }
    for kind, pattern, files in (
        ("document", r"doc/([\w-]+)", [(d["path"], d["content"]) for d in documents]),
        (
            "record",
            r"metadato/([\w-]*\.csv)",
            [(path, text.encode()) for path, text in records],
        ),
    ):
        for path, content in files:
            if (name_match := re.fullmatch(pattern, path)) and len(
                name_match[1].encode()
            ) <= 255:
                artifacts.setdefault((kind, path), content)
    return artifacts


def refresh_delivery(data):
    new_items = harvest_incremental(data)
    records = [(file["path"], file["content"]) for file in data.metadata_files]
    before = _build_delivery(data.catalog_rows, data.stored_assets, records)
    for item in new_items:
        if item["rows"] is not None:
            csv.writer(buffer := io.StringIO(), delimiter="|").writerows(
                r["cells"] for r in item["rows"]
            )
            records.append((item["metadata_path"], buffer.getvalue()))
    after = _build_delivery(
        data.catalog_rows + new_items, harvest_documents(data), records
    )
    for (kind, name), content in after.items():
        digest = hashlib.sha256(content).hexdigest()
        yield dict(
            kind=kind, name=name, sha256=digest, is_new=(kind, name) not in before
        )
