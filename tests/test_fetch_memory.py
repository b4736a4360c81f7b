"""Test that a host's responses stream through its task without buffering, at any volume."""

from pyspark.sql import DataFrameWriter

from gleanery.sources.fetch import UNPACED, fetch_urls
from gleanery.sources.transports import FetchResponse, Client, Transport
from gleanery.tables import CAPTURES
from tests.support import sorts_payload_columns, collect_tuples

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_unpaced_fetch_does_not_sort_payloads_on_request_or_write(
    spark, store, monkeypatch
):
    class EchoTransport(Transport, Client):
        def prepare(self, requests, kind, attempt):
            return requests.selectExpr("*", "binary(url) AS body")

        def client(self):
            return self

        def get(self, request, timeout):
            return FetchResponse(http_status=200, body=request["body"])

    sort_flags = []
    writer_limits = []
    original_limit = spark.conf.get(MAX_FILE_WRITERS_KEY)
    write_split = store.write_split
    parquet = DataFrameWriter.parquet

    def spy_write_split(df, *tables):
        sort_flags.append(sorts_payload_columns(df))
        return write_split(df, *tables)

    def spy_parquet(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        parquet(writer, path)

    monkeypatch.setattr(store, "write_split", spy_write_split)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    fetch_urls(
        spark.range(9).selectExpr("'http://h/' || id AS url"),
        store,
        EchoTransport(),
        UNPACED,
    )
    assert (sort_flags, writer_limits, spark.conf.get(MAX_FILE_WRITERS_KEY)) == (
        [False],
        [5],
        original_limit,
    )
    assert collect_tuples(store.read(CAPTURES), "body") == [
        (b"http://h/%d" % n,) for n in range(9)
    ]
