"""Ingest the document files of an earlier harvest into a store."""

from gleanery import wording
from gleanery.scale.scratch import write_scratch
from gleanery.sources import folders
from gleanery.sources.chunks import CHUNK_BYTES, with_file_totals
from gleanery.sources.store import Store
from gleanery.tables import DOCUMENT_CHUNKS, DOCUMENTS


def load_document_folder(
    root: str, store: Store, chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Load ``root``'s document folder. Files whose paths are already stored are not opened."""
    files_df = folders.list_folder(store.spark, root, wording.DOCUMENT_FOLDER)
    new_files_df = files_df.join(
        store.read(DOCUMENTS).select("path"), "path", "left_anti"
    )
    chunks_df = write_scratch(folders.read_chunks(new_files_df, root, chunk_bytes))
    documents_df = chunks_df.filter("chunk_no = 0").withColumnRenamed(
        "modified_at", "stored_at"
    )
    extra_chunks_df = chunks_df.filter("chunk_no > 0")
    if extra_chunks_df.select("path").isEmpty():
        store.commit({DOCUMENTS: documents_df})
    else:
        store.commit(
            {
                DOCUMENTS: with_file_totals(documents_df, extra_chunks_df, "path"),
                DOCUMENT_CHUNKS: extra_chunks_df,
            }
        )
