"""Detect each file's licence from its own notices or the nearest ancestor folder's licence file.

A *notice* is a sentence, line, comment block or paragraph sequence that mentions licensing,
anywhere in a file, or the title or full text of a licence file. Notices and templates are sparse
TF-IDF vectors, and cosine similarity is computed with a join on terms. IDF is computed over the
templates, so a term's weight reflects how well it distinguishes licences. Notices are deduplicated
before scoring.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.llm.frames import broadcast_or_skew_join, deduplicate_by_key, save
from gleanery.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from gleanery.scale.joins import salted_join
from gleanery.scale.scratch import get_row_bound

# Source and data files are never licence files, even when named like one (e.g. license.py).
_CODE_EXTENSIONS = "c|cc|cpp|cs|css|go|h|hpp|java|js|json|jsx|kt|php|pl|py[ci]?|rb|rs|scala|sh|tsx?|ya?ml"
LICENSE_FILE_PATTERN = rf"(?i)(?:^|/)(?![^/]*\.(?:{_CODE_EXTENSIONS})\z)(?:(?:un)?licen[cs]e|copying)(?:[._-][^/]*)?\z"
UNKNOWN_LICENSE = "unknown"
# A passage containing any of these word stems is treated as a notice.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
)
_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_TERM = rf"\p{{L}}+|{_NUMBER}"
_TEMPLATE_COLUMNS = ("template", "license", "version")
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"
_PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
_TITLE = r"\A[^\p{L}]*+[^\n]*+[^\p{L}]*+[^\n]*+"
_SPDX_LINE = r"SPDX-License-Identifier:([^\n]*+)"
_SPDX_NAME = r"(\w[\w.-]*?)(?:-only|-or-later)?(?![\w.-])"
# The opening pattern and maximum paragraph count of a short licence.
_OPENING = r"(?i)\A\P{L}*+(?:permission|redistribution)\b"
_PARAGRAPHS = 6


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates with ``license`` and ``text`` columns."""
    rows = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(rows)))


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.8
) -> DataFrame:
    """Detect the licence of each file in ``files``, which has ``doc_id``, ``path`` and ``text``.

    Returns one row per ``doc_id`` with its ``path``, the applicable ``license``, its ``cosine``
    and its ``origin``: ``own``, or ``inherited`` from the file at ``license_path``. The last four
    are null if no licence applies. ``own_licenses`` lists every licence matched in the file itself.

    Each notice matches its most similar template, provided the similarity reaches ``min_cosine``.
    Multiple notices in a file, or licence files in a folder, are ranked by title match, then
    overlap, then licence name. "All rights reserved" ranks below any licence. An unmatched licence
    file gets the licence ``unknown``, which the files below it inherit. A null text has no notices,
    and a null path has no folder. Empty and ``.`` path segments are ignored. Input is deduplicated
    by id.
    """
    if templates is None:
        templates = standard_templates(files.sparkSession)
    files = deduplicate_by_key(files, "path", "text")
    notices = save(
        files.select(
            "doc_id", "path", F.posexplode(_extract_notices()).alias("n", "text")
        )
    )
    is_license_file = F.col("path").rlike(LICENSE_FILE_PATTERN)
    sort_key = (
        F.when(F.col("license") == ALL_RIGHTS_RESERVED, 0.0)
        .when(is_license_file & (F.col("n") == 0), float("-inf"))
        .otherwise(-F.col("overlap"))
        .alias("shortfall")
    )
    matches = save(match_templates(notices, templates, min_cosine))
    own_licenses = save(
        salted_join(notices, matches, "text", "inner")
        .groupBy("doc_id", "path")
        .agg(
            F.min(F.struct(sort_key, "license", "cosine", "path")).alias("own"),
            F.expr("sort_array(collect_set(license)) AS own_licenses"),
        )
    )

    file_info = files.select("doc_id", "path", _folder_segments().alias("folder"))
    unknown_license = F.expr(
        f"struct(0d AS shortfall, '{UNKNOWN_LICENSE}' AS license, double(NULL) cosine, path)"
    )
    file_info = file_info.join(own_licenses.drop("path"), "doc_id", "left")
    file_info = save(
        file_info.withColumn(
            "own", F.coalesce("own", F.when(is_license_file, unknown_license))
        )
    )
    inherited = _resolve_inherited_licenses(
        file_info, file_info.filter(is_license_file)
    )
    return (
        salted_join(file_info, inherited, "folder")
        .withColumn("found", F.coalesce("own", "inherited"))
        .selectExpr(
            "doc_id",
            "path",
            "found.license",
            "found.cosine",
            "if(own IS NULL, if(inherited IS NULL, NULL, 'inherited'), 'own') AS origin",
            "found.path AS license_path",
            "coalesce(own_licenses, array()) AS own_licenses",
        )
    )


def match_templates(
    notices: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best template match for each distinct ``text``, if it reaches ``min_cosine``.

    The result has the template's ``license``, the ``cosine`` and the ``overlap`` (dot product).
    The term weight is (1 + ln tf) (1 + ln((1 + templates) / (1 + templates with the term))).
    Versions of a licence are nearly identical, so a text must contain the template's first number,
    which is taken as its version.
    """
    templates = templates.select("license", "text").dropna().distinct()
    templates = save(templates.withColumn("template", F.monotonically_increasing_id()))
    notices = notices.select("text").distinct()
    notices = save(notices.withColumn("notice", F.monotonically_increasing_id()))
    version = F.regexp_substr("text", F.lit(_NUMBER))
    template_terms = _count_terms(
        templates.withColumn("version", version), *_TEMPLATE_COLUMNS
    )
    doc_freqs = save(
        template_terms.groupBy("term").agg(F.count("*").alias("n_templates"))
    )
    idf = 1 + F.ln(
        (1 + get_row_bound(templates)) / (1 + F.coalesce("n_templates", F.lit(0)))
    )

    def compute_tfidf(terms: DataFrame, id_col: str) -> DataFrame:
        weight = (1 + F.ln("count")) * idf
        norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(id_col)))
        weighted = broadcast_or_skew_join(terms, doc_freqs, "term", "left").withColumns(
            {f"{id_col}_weight": weight, f"{id_col}_norm": norm}
        )
        return weighted.filter("n_templates IS NOT NULL").drop("count", "n_templates")

    # Repartition by notice first, so counting, normalising and scoring need no shuffle of terms.
    shared_terms = broadcast_or_skew_join(
        compute_tfidf(_count_terms(notices.repartition("notice"), "notice"), "notice"),
        save(compute_tfidf(template_terms, "template")),
        "term",
        repeats=True,
    )
    # Round away floating-point differences caused by summation order.
    scores = shared_terms.groupBy("notice", *_TEMPLATE_COLUMNS).agg(
        F.expr("bool_or(version IS NULL OR term = version) AS has_version"),
        F.expr("round(sum(notice_weight * template_weight), 6) AS overlap"),
        F.expr(
            "round(sum(notice_weight * template_weight / notice_norm / template_norm), 9) AS cosine"
        ),
    )
    best_matches = (
        scores.filter(F.col("has_version") & (F.col("cosine") >= min_cosine))
        .groupBy("notice")
        .agg(
            F.expr("min(struct(-cosine AS distance, license, cosine, overlap)) AS best")
        )
    )
    return notices.join(best_matches, "notice").select(
        "text", "best.license", "best.cosine", "best.overlap"
    )


def _has_license_keyword(text: Column) -> Column:
    return text.rlike(f"(?i){'|'.join(LICENSE_KEYWORDS)}")


def _extract_notices() -> Column:
    """Extract a file's notices. A licence file's title (first two lines with letters) is first."""
    text = F.col("text")
    empty_array = F.array().cast("array<string>")
    is_license_file = F.col("path").rlike(LICENSE_FILE_PATTERN) & text.isNotNull()
    title_and_text = F.when(
        is_license_file, F.array(F.regexp_extract(text, _TITLE, 0), text)
    ).otherwise(empty_array)
    paragraphs = F.array(F.split(text, _PARAGRAPH_BREAK))
    passages = F.concat(
        F.flatten(
            F.transform(
                F.filter(F.split(text, "\n"), _has_license_keyword),
                _extract_line_notices,
            )
        ),
        F.flatten(
            F.transform(
                paragraphs, lambda parts: F.concat(parts, _paragraph_windows(parts))
            )
        ),
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK), 0),
    )
    keyword_passages = F.when(
        _has_license_keyword(text), F.filter(passages, _has_license_keyword)
    ).otherwise(empty_array)
    return F.array_union(title_and_text, keyword_passages)


def _extract_line_notices(line: Column) -> Column:
    """Return the line, its sentences, and one tag per licence in any SPDX expression it has."""
    spdx_ids = F.regexp_extract_all(
        F.regexp_extract(line, _SPDX_LINE, 1), F.lit(_SPDX_NAME)
    )
    tags = F.transform(
        spdx_ids, lambda spdx_id: F.concat(F.lit("SPDX-License-Identifier: "), spdx_id)
    )
    return F.concat(F.array(line), F.split(line, r"(?<=[\p{L}\d]{2}\.) +"), tags)


def _paragraph_windows(paragraphs: Column) -> Column:
    def build_windows(paragraph: Column, index: Column) -> Column:
        windows = [F.slice(paragraphs, index + 1, n) for n in range(2, _PARAGRAPHS + 1)]
        return F.when(
            paragraph.rlike(_OPENING),
            F.array([F.array_join(window, " ") for window in windows]),
        )

    return F.flatten(F.array_compact(F.transform(paragraphs, build_windows)))


def _count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    terms = F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0)
    return (
        texts.select(*keys, F.explode(terms).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )


def _folder_segments() -> Column:
    """Return the segments of ``path``, excluding the file name."""
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    return F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the ``inherited`` licence per ``folder``, joining folders (not files) to ancestors."""
    license_files = license_files.groupBy(F.col("folder").alias("ancestor")).agg(
        F.min("own").alias("granted")
    )
    ancestors = (
        files.select("folder")
        .dropna()
        .distinct()
        .selectExpr("folder", "explode(sequence(0, size(folder))) AS depth")
        .selectExpr("*", "slice(folder, 1, depth) AS ancestor")
    )
    return (
        broadcast_or_skew_join(ancestors, save(license_files), "ancestor")
        .groupBy("folder")
        .agg(F.max_by("granted", "depth").alias("inherited"))
    )
