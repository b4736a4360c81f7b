"""Tests for license template matching and inheritance from parent directories, on synthetic files."""

import math
from collections import Counter

import numpy as np
import pytest

from gleanery.llm.license_texts import (
    APACHE_HEADER,
    MIT_TEXT,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from gleanery.llm.licenses import match_templates, scan_licenses
from gleanery.scale import limits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    add_duplicates_and_null_ids,
)
from tests.support import collect_tuples


def make_source_with_header(text):
    return "".join(f"# {line}\n" for line in text.split("\n")) + "import os\n"


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    templates = {"x": "a a b c", "y": "c d", "tie": "d c"}

    def compute_tfidf(text):
        doc_freq = Counter(
            term for template in templates.values() for term in set(template.split())
        )
        term_freq = Counter(text.split())
        weights = [
            (
                (1 + math.log(term_freq[t])) * (1 + math.log(4 / (1 + doc_freq[t])))
                if term_freq[t]
                else 0
            )
            for t in "abcdz"
        ]
        return [weight / math.hypot(*weights) for weight in weights]

    notices_df = table(
        spark, "text string", [("a b b z",), ("d d c",), ("d d c",), ("z",), (None,)]
    )
    templates_df = table(
        spark, "license string, text string", [*templates.items(), ("none", None)]
    )
    assert collect_tuples(
        match_templates(notices_df, templates_df, 0.1), "text", "license", "cosine"
    ) == [
        (
            text,
            name,
            pytest.approx(np.dot(compute_tfidf(text), compute_tfidf(templates[name]))),
        )
        for text, name in (("a b b z", "x"), ("d d c", "tie"))
    ]


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark, configure):
    configure({limits.BROADCAST_ROWS: 2})
    bsd_notice = f"Copyright 2020 Someone.\nAll rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][3]}"
    cases = [
        (
            "p/LICENSE",
            f"MIT License\n\nCopyright (c) 2020 Someone\n\n{MIT_TEXT}",
            "MIT",
            "own",
        ),
        ("p/src/deep/a.py", "print(1)", "MIT", "inherited"),
        ("./p//b.py", "print(1)", "MIT", "inherited"),
        ("p/src/own.py", make_source_with_header(APACHE_HEADER), "Apache-2.0", "own"),
        ("p/src/bsd.py", make_source_with_header(bsd_notice), "BSD-3-Clause", "own"),
        (
            "p/lib/COPYING.txt",
            "GNU GENERAL PUBLIC LICENSE\nVersion 2\n\nPreamble",
            "GPL-2.0",
            "own",
        ),
        ("p/lib/x/c.c", "// no licence is named here at all", "GPL-2.0", "inherited"),
        ("p/library/d.c", "", "MIT", "inherited"),
        ("p/vendor/LICENSE", "Ask us.", "unknown", "own"),
        ("p/vendor/deep/e.md", "text", "unknown", "inherited"),
        ("p/void/COPYING", None, "unknown", "own"),
        ("q/license.py", make_source_with_header(APACHE_HEADER), "Apache-2.0", "own"),
        (
            "q/i.c",
            "/* Copyright (c) 2021 Acme Inc. All rights reserved. */",
            ALL_RIGHTS_RESERVED,
            "own",
        ),
        (
            "q/j.rs",
            "// SPDX-License-Identifier: (Zlib OR GPL-2.0-or-later)",
            "GPL-2.0",
            "own",
        ),
        (
            "r/COPYING",
            "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989",
            "GPL-1.0",
            "own",
        ),
        (
            "s/COPYING",
            TEMPLATES["GPL-3.0"][4].replace("version 3", "version 9"),
            "unknown",
            "own",
        ),
        ("q/f.c", "// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "own"),
        (
            "q/g.txt",
            f"{generate_prose(1, 5000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "own",
        ),
        ("q/h.txt", "The pilot lost a license under the new rules.", None, None),
        (None, "Released under the MIT License.", "MIT", "own"),
        (None, None, None, None),
        ("", "", None, None),
        *(("p/odd", text, "MIT", "inherited") for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    files_df = table(spark, "doc_id long, path string, text string", rows)
    result_df = scan_licenses(
        add_duplicates_and_null_ids(
            files_df.selectExpr("*", "1 AS license", "2 AS folder")
        )
    )
    assert sorted(collect_tuples(result_df, "doc_id", "license", "origin")) == [
        (doc_id, *case[2:]) for doc_id, case in enumerate(cases)
    ]
