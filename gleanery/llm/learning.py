"""Training utilities shared by the two classifiers: bounded sampling and gradient descent."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import save, valid_utf8_text


@dataclass(frozen=True)
class SampleSize:
    """Document and byte limits for a training sample, split evenly between the two labels."""

    max_documents: int
    max_bytes: int


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 20% of ids whose labels are held out for model evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, size: SampleSize
) -> DataFrame:
    """Return a deterministic, stratified random sample of distinct texts.

    The result has ``draw`` (the text hash), ``text``, ``label`` and ``weight``. ``labels`` has
    ``doc_id`` and ``label``; values other than 0 and 1 are ignored. Duplicate texts count once and
    take the majority label, or 1 on a tie. Empty texts carry no signal and are dropped. The weights
    restore the original class proportions and have a mean of 1.
    """
    texts = docs.select("doc_id", valid_utf8_text()).withColumn(
        "draw", F.xxhash64("text")
    )
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    labelled = save(
        texts.select("doc_id", "draw", F.octet_length("text").alias("n_bytes"))
        .join(valid_labels, "doc_id")
        .groupBy("draw", "n_bytes")
        .agg(F.expr("int(avg(label) >= 0.5) AS label"))
    ).filter("n_bytes > 0")

    sampled_rows = []
    label_counts = dict(labelled.groupBy("label").count().collect())
    for label, n_texts in label_counts.items():
        candidates = labelled.filter(F.col("label") == label).orderBy("draw")
        hashes, remaining_bytes = [], size.max_bytes // 2
        for text_hash, n_bytes, _ in candidates.limit(
            size.max_documents // 2
        ).collect():
            if n_bytes <= remaining_bytes:
                hashes.append(text_hash)
                remaining_bytes -= n_bytes
        sampled_rows += [
            {"draw": text_hash, "label": label, "weight": n_texts / len(hashes)}
            for text_hash in hashes
        ]

    schema = pa.schema(
        {"draw": pa.int64(), "label": pa.int32(), "weight": pa.float64()}
    )
    sample_keys = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, schema)
    )
    scale = len(sampled_rows) / max(sum(label_counts.values()), 1)
    sample = texts.join(F.broadcast(sample_keys), "draw").withColumn(
        "weight", F.col("weight") * scale
    )
    return save(sample.select("draw", "text", "label", "weight").distinct())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    step_size: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), using linear step decay and lower bound ``lowest``."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, n_steps + 1):
        grad = gradient_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(
            params - step_size * (1 - (step - 1) / n_steps) * direction, lowest
        )
    return params
