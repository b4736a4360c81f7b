"""Synthetic crawl data, sampled from small pools of edge-case values to force key collisions."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery import tables
from tests import site
from tests.plain.files import to_sheet_cells

HOSTS = ["https://a.example.org", "https://b.example.org"]
TITLES = [
    *[
        "",
        "Editorial",
        "Editorial",
        "editorial",
        "Editorial ",
        "...",
        "a/b",
        "Año",
        "Año",
        "x" * 300,
    ],
    *[
        f"Modelo de análisis del río {suffix}"
        for suffix in ("", "Sur", "sur.", "Sur alto", "Norte")
    ],
    *[f"Informe {number}" for number in range(22)],
]
NAMES = [
    "Muñoz, José A.",
    "MUNOZ, JOSE A",
    " ",
    "",
    "李明",
    "O’Hara, Ana",
    "Søren ﬁn",
    "Paz,\nLuz",
    "Ruiz, B.",
]
COLLECTIONS = ["Tesis", "", " ", "Actas, informes", "Geología", "No disponible"]
IDENTIFIERS = [
    "",
    "10.1/23",
    "10.12/3",
    " _x ",
    "...",
    "ñ" * 200,
    *[f"id/{n}" for n in range(12)],
]
FILE_SUFFIXES = [
    "a.pdf",
    "b.PDF?x=1",
    "c.tar.gz",
    "v.mp4",
    "v.MP4",
    "100%.zip",
    "a%2Epng",
    ".oculto",
    "a,b.docx;s=1.2",
]
FILE_URLS = [f"{host}/f/{suffix}" for host in HOSTS for suffix in FILE_SUFFIXES]
ITEM_URLS = [f"{HOSTS[number % 2]}/handle/{number}" for number in range(48)]
BODIES = [
    b"",
    b"%PDF-1",
    b"PK\x03\x04",
    b"\xff\xd8\xff",
    b"\x89PNG",
    b"<!DOCTYPE HTML>",
    b"\0" * 131_072,
]
DATES = [None, "", "2019", "c. 2015-06", "s.f.", "12345", "2024"]
TEXTS = [None, "", "\xa0", "Modelo y ANÁLISIS, análisis", 'a|b "c" \\ d\ne']


def write_edge_case_tables(folder, seed):
    """Write all input tables to ``folder``, shuffled and with duplicate rows where allowed."""
    generator = _RandomTableGenerator(seed)
    catalog = generator.catalog(12)
    rows_by_table = {
        tables.LISTING_SOURCES: generator.sources,
        tables.CAPTURES: generator.repeated(generator.captures()),
        tables.STAGED_ITEMS: generator.repeated(generator.sightings()),
        tables.METADATA_ROWS: generator.repeated(generator.metadata_rows()),
        tables.CATALOG: catalog,
        tables.DOCUMENTS: generator.documents(),
        tables.SHEET_ROWS: generator.sheet_rows(),
        tables.METADATA_FILES: generator.record_files(),
        tables.PAGES: generator.articles(),
    }
    for table, rows in rows_by_table.items():
        generator.shuffle(rows)
        write_table(folder, table, rows)


def write_table(folder, table, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema)),
        f"{folder}/{table.name}.parquet",
    )


class _RandomTableGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        listings = [
            (f"{HOSTS[0]}/browse?q=%C3%B1&offset={{offset}}", 85),
            (f"{HOSTS[1]}/browse?offset={{offset}}&again={{offset}}", 60),
            (f"{HOSTS[0]}/browse?q=%C3%B1&offset={{offset}}", 20),
            (f"{HOSTS[1]}/recent", 40),
            (f"{HOSTS[0]}/never?offset={{offset}}", -1),
            (f"{HOSTS[1]}/all?offset={{offset}}", None),
        ]
        self.sources = [
            dict(source_id=source_id, url_template=template, last_offset=last_offset)
            for source_id, (template, last_offset) in enumerate(listings, 1)
        ]

    def some(self, values, max_size=3):
        return self.choices(values, k=self.randint(0, max_size))

    def odd_list(self, values):
        return self.choice([None, *[self.some([None, *values], 4) for _ in range(4)]])

    def repeated(self, rows):
        return (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )

    def fields(self):
        values_by_label = {
            "dc.identifier": IDENTIFIERS,
            "dc.identifier.isbn": IDENTIFIERS,
            "dc.identifier.uri": IDENTIFIERS,
            " dc.identifier": IDENTIFIERS,
            "dc.date.issued": ["", "2019", " 2019 <i>circa</i> -06 "],
            "dc.subject": ["Agua", " agua\xa0", "Água", ""],
            "dc.description": TEXTS[1:],
        }
        fields = [
            (label, self.choice(values_by_label[label]))
            for label in self.some(list(values_by_label), 6)
        ]
        return [
            ("dc.contributor.author", name) for name in self.some(NAMES, 2)
        ] + fields

    def item_page(self):
        return site.item_page(
            self.choice([None, None, *TITLES]),
            self.choice([*TEXTS, "<h5>Resumen</h5><p>Uno<p>Dos &amp;<br>tres"]),
            self.choice([None, self.some(NAMES), self.some(NAMES)]),
            self.some(COLLECTIONS),
            self.choice([None, "", "http://id.example.org/1"]),
            self.choice([None, "", "/handle/0?show=full", *["?show=full"] * 6]),
            self.some(["", *FILE_URLS]),
        )

    def record_page(self):
        incomplete_rows = self.some(
            [
                "<tr><th>Campo</th></tr>",
                "<tr><td></td></tr>",
                '<tr><td class="label-cell">x</td></tr>',
            ],
            2,
        )
        return site.record_page(
            self.choice([None, [], *[incomplete_rows + self.fields()] * 6]),
            self.some(["", *FILE_URLS]),
        )

    def captures(self):
        payload_factories = {
            url: lambda: dict(body=self.choice([None, *BODIES])) for url in FILE_URLS
        }
        for url in ITEM_URLS:
            payload_factories[url] = lambda: dict(
                html=self.item_page(), final_url=self.choice([None] * 9 + ITEM_URLS[:4])
            )
            payload_factories[f"{url}?show=full"] = lambda: dict(
                html=self.record_page()
            )
        for source in self.sources:
            for offset in (0, 7, 20, 27, 40, 60, 80):
                url = source["url_template"].replace("{offset}", str(offset))
                payload_factories[url] = lambda: dict(
                    html=site.render_listing_page(self.some(["", *ITEM_URLS], 14))
                )
        rows = []
        capture_ids = self.sample(range(10_000), 1000)
        for url, make_payload in payload_factories.items():
            for _ in range(self.choice([0, 1, 1, 1, 1, 2, 2, 3])):
                response = dict(
                    make_payload(),
                    error=self.choice([None] * 5 + ["timeout"]),
                    http_status=self.choice([200] * 7 + [404, 206, None]),
                    content_length=self.choice([None, 0, 393_216]),
                )
                rows.append(
                    site.make_capture(
                        capture_ids.pop(),
                        url,
                        self.choice([0, 0, 59, 60, 150, 2000]),
                        **response,
                    )
                )
        return rows

    def sightings(self):
        return [
            site.make_sighting(
                sighting_id,
                self.choice([None, *TITLES]),
                self.choice(ITEM_URLS[:30]),
                source_id=self.randint(1, 3),
                listing_offset=self.choice([0, 20, 100]),
                link_pos=self.randint(1, 4),
                abstract=self.choice(TEXTS),
                uri=self.choice([None, "", " ", f"id:{self.randrange(90)}"]),
                record_url=self.choice([None, "", "?show=full", "?show=full"]),
                authors=self.odd_list(NAMES),
                collections=self.odd_list(COLLECTIONS),
                primary_links=self.odd_list(FILE_URLS),
                fallback_links=self.odd_list(["", *FILE_URLS]),
            )
            for sighting_id in self.sample(range(1000), 70)
        ]

    def metadata_rows(self):
        return [
            dict(
                item_url=url,
                row_no=row_no,
                host=url.split("/")[2],
                label=label,
                value=self.choice([None, *[value] * 6]),
            )
            for url in ITEM_URLS[4:]
            for row_no, (label, value) in enumerate(
                self.some([(None, None)], 1) + self.fields(), 1
            )
        ]

    def path(self):
        stem = self.choice(["", "10123", "Editorial", "__x", "id1", "Año"])
        return f"doc/{stem}_doc_{self.randint(1, 3)}"

    def catalog(self, size):
        def make_attachment():
            return dict(
                ordinal=self.randint(1, 3),
                path=self.choice(
                    [None, "no se pudo descargar el archivo", self.path(), self.path()]
                ),
                ext=self.choice([None, "", ".pdf", ".PDF", ".docx", ".jpeg", ".txt"]),
                url=self.choice([None, "", *FILE_URLS]),
                status=self.choice(
                    [None, "Error en la descarga", "Archivo ya existente"]
                ),
            )

        query_strings = [
            "",
            "offset=007",
            "offset=20",
            "offset=&my_offset=40&offset=60",
            f"offset={'9' * 19}",
        ]
        return [
            site.make_catalog_row(
                index,
                self.choice(TITLES[:16]),
                self.choice(ITEM_URLS[:20]),
                source_id=self.randint(0, 4),
                listing_url=f"{HOSTS[0]}/browse?{self.choice(query_strings)}",
                identifier=self.choice([None, *IDENTIFIERS]),
                abstract=self.choice(TEXTS),
                collections=self.choice([None, ", ".join(self.some(COLLECTIONS))]),
                date_issued=self.choice(DATES),
                attachments=self.choice(
                    [
                        self.odd_list([make_attachment() for _ in range(4)]),
                        [make_attachment()] * 31,
                    ]
                ),
            )
            for index in self.sample(range(3, 3 + 2 * size), size)
        ]

    def documents(self):
        paths = {self.path() for _ in range(12)} | {
            "doc/../out",
            "doc/",
            "elsewhere",
            "doc/" + "ñ" * 128,
        }
        return [
            dict(
                path=path,
                item_url=self.choice([None, *ITEM_URLS[:3]]),
                stored_at=site.START_TIME,
                content=self.choice(BODIES),
            )
            for path in sorted(paths)
        ]

    def sheet_rows(self):
        rows = [None, [], [None, " "], ["Indice"], ["1", "corta"]]
        for row in self.catalog(40):
            cells = to_sheet_cells(dict(row, title=self.choice(TITLES)))
            for position in self.some([0, 1, 2, 8, 11, 12, 12, 42, 72, 130], 2):
                cells[position] = self.choice(
                    [None, "", " ", "  doc/x", "7", "7\n", "1" * 19]
                )
            rows.append(cells)
        return [
            dict(source_id=n % 3, row_no=n, cells=cells)
            for n, cells in enumerate(rows, 1)
        ]

    def record_files(self):
        contents = [
            "".join(
                self.some(["a", "ñ", "|", '"', '""', "\\", "\r\n", "\n", "\r", " "], 9)
            )
            for _ in range(200)
        ]
        return [
            dict(path=f"metadato/{n}.csv", modified_at=site.START_TIME, content=content)
            for n, content in enumerate(contents)
        ]

    def articles(self):
        html_fragments = [
            "<nav><ul><li><a href='../x'>Uno</a><li><a></a>"
            "<li><A HREF=/ñ?a=1&amp;b>Dos</A></ul></nav>",
            "<article><h1>Título</h1><p><b>Uno<br><p>Dos &amp; tres</article>",
            "<article><h1> </h1></article>",
            "<script>'<article><h1>No</h1>'</script><!-- <article> -->",
        ]
        return [
            dict(
                page_id=page_id,
                url=self.choice([None, "sin/esquema", f"{HOSTS[0]}/a/b/c"]),
                html=self.choice([None, *["".join(self.some(html_fragments))] * 5]),
            )
            for page_id in range(30)
        ]
