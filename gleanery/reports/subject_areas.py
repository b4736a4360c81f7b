"""Predict librarian-assigned subject areas from titles and abstracts with naive Bayes.

The model is a table of counts, so it scales with the vocabulary and need not fit on one machine.
Each labelled row is scored after subtracting its own item's counts, which gives leave-one-out
predictions without retraining.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gleanery.functions import text
from gleanery.operators.metadata import pivot_metadata
from gleanery.reports.records import AREA_LABEL
from gleanery.scale import limits
from gleanery.scale.joins import find_hot_keys, salted_join
from gleanery.scale.scratch import materialize
from gleanery.sources.store import Store
from gleanery.tables import LONG, STRING, Table

# Per word and area: the number of items containing the word and their total word count, followed
# by the same two counts over all areas.
AREA_MODEL = Table(
    "area_model",
    dict(
        word=STRING,
        area=STRING,
        n_items=LONG,
        n_words=LONG,
        all_items=LONG,
        all_words=LONG,
    ),
)
AREA_PREDICTIONS = Table(
    "area_predictions", dict(item_index=LONG, known_area=STRING, predicted_area=STRING)
)
AREA_ACCURACY = Table(
    "area_accuracy", dict(n_known=LONG, n_correct=LONG, accuracy=DoubleType())
)

# Sentinel token appended to every document, so its rows in the model hold the per-area totals.
_ALL_WORDS_TOKEN = ""
# Weight of a word's count over all areas when smoothing its count in a single area.
_SMOOTHING = 0.2
_log = logging.getLogger(__name__)


def predict_subject_areas(
    catalog: DataFrame, metadata_rows: DataFrame, store: Store
) -> float | None:
    """Train a model, save it with its predictions and held-out accuracy, and return the accuracy."""
    examples = materialize(build_labelled_examples(catalog, metadata_rows))
    store.replace(AREA_MODEL, train(examples))
    store.replace(AREA_PREDICTIONS, predict(examples, store.read(AREA_MODEL)))
    store.replace(
        AREA_ACCURACY, compute_held_out_accuracy(store.read(AREA_PREDICTIONS))
    )
    n_known, _, accuracy = store.read(AREA_ACCURACY).first()
    _log.info("Held-out accuracy on %d rows with a known area: %s", n_known, accuracy)
    return accuracy


def build_labelled_examples(catalog: DataFrame, metadata_rows: DataFrame) -> DataFrame:
    """Return each catalog row's distinct ``words`` and its ``known_area`` label, if any.

    ``own_words`` counts the distinct words that the row's item contributes to the model.
    """
    pivoted = pivot_metadata(
        metadata_rows.filter(F.col("label") == AREA_LABEL), {"area": AREA_LABEL}
    )
    areas = pivoted.select(
        "item_url", text.trimmed(text.null_if_blank("area")).alias("known_area")
    )
    words = F.array_distinct(text.words(F.concat_ws(" ", "title", "abstract")))
    documents = limits.repartition_small_scan(catalog).select(
        "item_index", "item_url", words.alias("words")
    )
    hot_keys = find_hot_keys(catalog, "item_url")
    labelled = materialize(salted_join(documents, areas, "item_url", hot=hot_keys))
    training_words = labelled.filter("known_area IS NOT NULL").selectExpr(
        "item_url", "explode(words) AS word"
    )
    word_counts = training_words.groupBy("item_url").agg(
        F.count_distinct("word").alias("own_words")
    )
    return salted_join(labelled, word_counts, "item_url", hot=hot_keys).fillna(
        0, "own_words"
    )


def train(examples: DataFrame) -> DataFrame:
    """Train on the examples with a known area. Rows of the same item count as one document."""
    item_words = (
        _explode_words(examples.filter("known_area IS NOT NULL"))
        .drop("item_index")
        .distinct()
    )
    counts = item_words.groupBy("word", F.col("known_area").alias("area")).agg(
        F.count("*").alias("n_items"), F.sum("own_words").alias("n_words")
    )
    return counts.selectExpr(
        "*",
        "sum(n_items) OVER (PARTITION BY word) AS all_items",
        "sum(n_words) OVER (PARTITION BY word) AS all_words",
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each example's most likely area. Labelled examples must be in the training set."""
    model_counts = salted_join(
        _explode_words(examples).drop("item_url"), model, "word", "inner"
    )
    leave_one_out_counts = model_counts.selectExpr(
        "item_index",
        "area",
        f"word = '{_ALL_WORDS_TOKEN}' AS is_total",
        "n_items - int(area <=> known_area) AS n_items",
        "n_words - if(area <=> known_area, own_words, 0) AS n_words",
        "all_items - int(known_area IS NOT NULL) AS all_items",
        "all_words - own_words AS all_words",
    ).filter("n_items > 0")
    log_lift = f"log1p(n_items / ({_SMOOTHING}D * all_items))"
    log_normalizer = f"ln(greatest(n_words + {_SMOOTHING}D * all_words, 1))"
    score_terms = leave_one_out_counts.groupBy("item_index", "area").agg(
        F.expr(f"sum(if(is_total, ln(n_items), {log_lift})) AS evidence"),
        F.expr(f"max(if(is_total, {log_normalizer}, 0)) AS word_cost"),
        # Summed over a row's areas, these fractions equal its number of in-vocabulary words.
        F.expr("sum(if(is_total, 0, n_items / all_items)) AS known_share"),
    )
    scores = score_terms.selectExpr(
        "*",
        "round(evidence - word_cost * sum(known_share) OVER (PARTITION BY item_index), 6) AS score",
    )
    predictions = scores.groupBy("item_index").agg(
        F.expr("min_by(area, struct(-score, area)) AS predicted_area")
    )
    return examples.select("item_index", "known_area").join(
        predictions, "item_index", "left"
    )


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the counts of labelled and correctly predicted rows, and the accuracy."""
    counts = predictions.selectExpr(
        "count(known_area) AS n_known",
        "count_if(known_area = predicted_area) AS n_correct",
    )
    return counts.selectExpr("*", "try_divide(n_correct, n_known) AS accuracy")


def _explode_words(examples: DataFrame) -> DataFrame:
    return examples.selectExpr(
        "* EXCEPT (words)",
        f"explode(array_append(words, '{_ALL_WORDS_TOKEN}')) AS word",
    )
