"""Tests for the queries and the pipeline on sample and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gleanery.llm import queries
from gleanery.llm.licenses import scan_licenses
from tests.llm import plain
from tests.llm.test_packing import assert_contiguous_packing, default_tokenizer
from tests.plain.data import group_by_key
from tests.support import assert_rows_equal, run_sql

SCORE_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    "personal_data": "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string,n_terms:bigint",
    "near_duplicate_groups": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "quality_scores": f"{SCORE_SCHEMA},n_lines:int,n_bad_lines:int",
    "toxicity_scores": f"{SCORE_SCHEMA},sentences:string",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
    "copies:bigint",
    "benchmark_contamination": "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean,n_near_items:bigint",
    "archived_pages": "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint,n_records:int",
    "quality_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,reason:string,"
    "char_distance:double,word_distance:double",
    "repeated_passages": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string,n_passage_words:bigint,spans:array<struct<start:bigint,end:bigint>>,"
    "kept:binary",
    "embedding_clusters": "vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,"
    "inertia:bigint,centroid_sha256:string",
    "packed_sequences": "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
}


def licenses_by_source(spark, folder):
    return scan_licenses(
        queries.read(spark, folder, "documents").withColumnRenamed("source", "path")
    )


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    """Yield a future of each job's schema and rows. Small jobs mostly wait, so run them concurrently."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "benchmark", "embeddings"):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), empty_dir / f"{name}.parquet")

    def run_query(query, folder):
        result = query(spark.newSession(), str(folder))
        return result.schema.simpleString(), result.toArrow()

    jobs = {("pipeline", "empty"): (corpus_pipeline.run, empty_dir)}
    jobs["licenses", "empty"] = licenses_by_source, empty_dir
    for name in EXPECTED_SCHEMAS:
        jobs[name, "sample"] = getattr(queries, name), data_dir
        jobs[name, "empty"] = getattr(queries, name), empty_dir
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *job) for case, job in jobs.items()}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample(results):
    return lambda name: results[name, "sample"].result()[1]


@pytest.fixture(scope="module")
def read(data_dir):
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "repeated_passages",
        "personal_data",
        "quality_verdicts",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference(sample, read, name):
    inputs = [{row["doc_id"]: row["text"] for row in read("documents")}]
    if name == "benchmark_contamination":
        inputs.append([(row["item_id"], row["text"]) for row in read("benchmark")])
    expected = list(getattr(plain, name)(*inputs))
    common_columns = [
        column for column in sample(name).column_names if column in expected[0]
    ]
    assert_rows_equal(sample(name).select(common_columns), expected)


def test_embedding_clusters_match_reference(sample, read):
    vectors = [(row["vec_id"], row["embedding"]) for row in read("embeddings")]
    assert_rows_equal(sample("embedding_clusters"), plain.embedding_clusters(vectors))


def test_packing_is_complete_and_near_optimal(sample, read):
    texts = {row["doc_id"]: row["text"] for row in read("documents")}
    packed = sample("packed_sequences")
    assert_rows_equal(
        packed.drop(["sequence_id", "offset"]), plain.pieces(texts, default_tokenizer())
    )
    n_sequences = assert_contiguous_packing(packed.to_pylist(), 1024)
    assert n_sequences <= 1.01 * sum(packed["length"].to_pylist()) / 1024


def test_archived_pages_match_reference_sql(sample, data_dir):
    assert_rows_equal(
        sample("archived_pages"), run_sql(queries.ARCHIVED_PAGES_SQL, data_dir)
    )


@pytest.mark.parametrize(
    ("name", "column"), [("quality_scores", "quality"), ("toxicity_scores", "toxic")]
)
def test_classifier_accuracy_on_held_out_set(sample, read, name, column):
    labels = {row["doc_id"]: row[column] for row in read("labels")}
    rows = sample(name).to_pylist()
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    n_correct = sum(row["predicted"] == labels[row["doc_id"]] for row in held_out)
    n_majority_class = max(Counter(labels[row["doc_id"]] for row in held_out).values())
    assert n_correct > n_majority_class and n_correct >= 0.93 * len(held_out)


def test_toxicity_recall_and_specificity_on_held_out_set(spark, data_dir):
    largest_data_dir = str(Path(data_dir).with_name("sf0.1"))
    scored = queries.toxicity_scores(spark, largest_data_dir).filter("held_out")
    labeled = scored.join(queries.read(spark, largest_data_dir, "labels"), "doc_id")
    confusion = Counter(map(tuple, labeled.select("toxic", "predicted").collect()))
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    ), confusion


def test_divergence_rules_keep_high_quality_and_reject_low_quality_documents(
    sample, read
):
    labels = {row["doc_id"]: row["quality"] for row in read("labels")}
    rows = [
        row for row in sample("quality_verdicts").to_pylist() if not row["base_failed"]
    ]
    confusion = Counter((labels.get(row["doc_id"]), row["kept"]) for row in rows)
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False]


def test_source_mix_preserves_corpus_size(sample, read):
    docs_by_id = {row["doc_id"]: row for row in read("documents")}
    rows = [docs_by_id[row["doc_id"]] | row for row in sample("source_mix").to_pylist()]
    assert all(row["size"] == len(plain.words(row["text"])) for row in rows)
    by_source = [
        source_rows for _, source_rows in sorted(group_by_key(rows, "source").items())
    ]
    size_per_weight = sum(row["size"] for row in rows) / sum(
        n % 3 + 1 for n in range(len(by_source))
    )
    for n, source_rows in enumerate(by_source):
        assert source_rows[0]["target"] == pytest.approx(size_per_weight * (n % 3 + 1))
        deviation = abs(
            sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        )
        assert deviation <= max(row["size"] for row in source_rows) / 2


@pytest.mark.parametrize("name", [*EXPECTED_SCHEMAS, "licenses", "pipeline"])
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result()[1].num_rows == 0


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_output_schema(results, name, tables):
    assert results[name, tables].result()[0] == f"struct<{EXPECTED_SCHEMAS[name]}>"
