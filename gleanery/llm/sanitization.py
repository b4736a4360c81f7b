"""Information-theoretic sanitization of personal data (Sanchez and Batet, 2016).

Masking an identifier is not enough if it can be inferred from the surrounding words. An entity c
has information content IC(c) = -log p(c), of which a term t reveals the pointwise mutual
information PMI(c; t) = log p(c, t) / (p(c) p(t)). Probabilities are relative document frequencies
in the corpus. A term's *disclosure* is PMI / IC: 1 if it only occurs with the entity, and 0 if the
two are independent. A term at or above the threshold is replaced by its nearest generalization
below the threshold, or redacted if there is none.

Entities with the same occurrence pattern are grouped into an equivalence class, as are terms. Only
classes are joined and scored, so a directory listing many people has linear, not quadratic, cost.
"""

import bisect
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.llm import blocks
from gleanery.llm.blocks import (
    PUNCTUATION,
    distinct_pairs,
    concat_ranges,
    iter_text_blocks,
)
from gleanery.llm.frames import (
    WORD_PATTERN,
    annotate,
    left_join_annotations,
    broadcast_or_skew_join,
    save,
    valid_utf8_text,
)
from gleanery.llm.identifiers import Span, extract_digits, find_identifiers
from gleanery.scale.joins import salted_join, prefilter_by_keys, tiled_join

REDACTION_MARKER = "[REMOVED]"
# Postcodes, years and similar numbers, generalized by masking trailing digits one at a time.
_NUMBER = r"[0-9]{2,10}"
_MENTIONS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "entities": pa.list_(pa.struct({"entity": pa.int64(), "context": pa.int64()})),
        "terms": pa.list_(pa.string()),
    }
)
_SANITIZED_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, sanitized string"
)


@dataclass(frozen=True)
class SanitizationPolicy:
    """Configuration for which entities to protect and how strictly.

    Entities are all direct identifiers plus ``names``, matched case-insensitively. A term co-occurs
    with an entity if both appear anywhere in the same document. The pair must co-occur in at least
    ``min_contexts`` distinct contexts (the ``window`` words on either side of the entity), so that
    coincidences and duplicated passages do not count as evidence. ``taxonomy`` maps a lowercase
    term to a broader one.

    Disclosing terms are replaced throughout each document that mentions their entity, or in all
    documents if ``everywhere`` is set.
    """

    threshold: float = 0.9
    window: int = 20
    min_contexts: int = 3
    names: tuple[str, ...] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    def entities(self, text: str) -> list[Span]:
        """Return the spans of all entity mentions in ``text``."""
        spans = find_identifiers(text)
        if names := sorted(filter(None, self.names), key=len, reverse=True):
            pattern = rf"(?i)(?<!\w)(?:{'|'.join(map(re.escape, names))})(?!\w)"
            spans += [
                Span("name", *match.span()) for match in re.finditer(pattern, text)
            ]
        return spans

    def broader(self, term: str) -> list[str]:
        """Return the generalizations of ``term``, from most to least specific."""
        if term not in self.taxonomy and re.fullmatch(_NUMBER, term):
            return [term[:-n] + "*" * n for n in range(1, len(term))]
        chain = [term]
        while (term := self.taxonomy.get(term)) and term not in chain:
            chain.append(term)
        return chain[1:]


class Disclosures(NamedTuple):
    """Results of the disclosure analysis, with one score per ``term_class`` and ``entity_class``.

    ``pairs`` holds the class pairs whose ``disclosure`` is at or above the threshold. ``entities``
    maps each hashed ``entity`` to its class, and ``terms`` does the same for each candidate
    ``term``. ``exposed`` pairs each text's ``digest`` with every ``term`` that discloses one of
    its entities.
    """

    pairs: DataFrame
    entities: DataFrame
    terms: DataFrame
    exposed: DataFrame


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Annotate each row with its ``sanitized`` text and the ``spans`` that were replaced.

    A span has a ``kind`` (``email``, ``ip``, ``card``, ``phone``, ``name`` or ``term``) and a
    ``start`` and exclusive ``end`` in code points. Spans are sorted by start, then by kind in the
    order listed. Entities are replaced by markers such as ``[EMAIL]``, and overlapping entities
    share the first one's marker. Text without spans is unchanged, and null stays null. Rows with
    a null id only have their entities masked. Duplicate rows count as separate copies of a text.
    """
    texts = _select_texts(docs)
    mentions = _extract_mentions(texts, policy)
    disclosures = _compute_disclosures(texts, mentions, policy)
    if policy.everywhere:
        term_classes = disclosures.pairs.select("term_class").distinct()
        disclosing_terms = save(
            salted_join(disclosures.terms, term_classes, "term_class", "left_semi")
        )
        postings = texts.mapInArrow(
            partial(_build_term_postings, policy=policy), "doc_id long, term string"
        )
        unsafe = salted_join(
            save(prefilter_by_keys(postings, "term", disclosing_terms)),
            disclosing_terms,
            "term",
            "inner",
        )
    else:
        terms_by_digest = save(
            disclosures.exposed.groupBy("digest").agg(
                F.collect_list("term").alias("unsafe")
            )
        )
        unsafe = broadcast_or_skew_join(
            mentions.select("doc_id", "digest"), terms_by_digest, "digest"
        )
        unsafe = unsafe.selectExpr("doc_id", "explode(unsafe) AS term")
    # Store the term lists in the output column ``spans`` so no other input column is overwritten.
    unsafe = unsafe.dropna().groupBy("doc_id").agg(F.collect_set("term").alias("spans"))
    sanitize_fn = partial(_sanitize_block, policy=policy)
    annotated = annotate(
        left_join_annotations(docs, save(unsafe)),
        sanitize_fn,
        _SANITIZED_SCHEMA,
        F.col("spans"),
    )
    return annotated.withColumn("sanitized", F.coalesce("sanitized", "text"))


def find_disclosures(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> Disclosures:
    """Find which terms disclose which entities.

    An entity mentioned in every document has zero information content, so no term discloses it.
    """
    texts = _select_texts(docs)
    return _compute_disclosures(texts, _extract_mentions(texts, policy), policy)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), valid_utf8_text())


def _extract_mentions(texts: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return one row per document that has ``entities``, with its text ``digest`` and ``terms``."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            rows = [
                {"doc_id": doc_id, **_describe_mentions(text, entities, policy)}
                for doc_id, text in zip(*block.to_pydict().values())
                if (entities := policy.entities(text))
            ]
            yield pa.RecordBatch.from_pylist(rows, _MENTIONS_SCHEMA)

    return save(
        texts.mapInArrow(extract_partition, from_arrow_schema(_MENTIONS_SCHEMA))
    )


def _compute_disclosures(
    texts: DataFrame, mentions: DataFrame, policy: SanitizationPolicy
) -> Disclosures:
    entity_mentions = mentions.selectExpr("digest", "inline(entities)")
    entity_mentions = save(
        entity_mentions.groupBy(entity_mentions.columns).agg(
            F.count("*").alias("n_copies")
        )
    )
    entities = _build_entity_classes(entity_mentions, policy)
    representatives = entities.groupBy("entity_class", "n_entity").agg(
        F.min("entity").alias("entity")
    )
    class_mentions = save(
        salted_join(entity_mentions, representatives, "entity", "inner")
    )

    n_docs = texts.count()
    posting_lists = _build_term_lists(
        prefilter_by_keys(mentions, "digest", class_mentions)
    )
    terms = _build_term_classes(posting_lists, texts, n_docs, policy)
    postings = broadcast_or_skew_join(
        posting_lists.select("term", "digests"), terms, "term"
    )
    postings = save(
        postings.selectExpr("* EXCEPT (digests)", "explode(digests) AS digest")
    )
    cooccurrences = tiled_join(
        class_mentions, save(postings.drop("term").distinct()), "digest"
    )

    class_keys = ["entity_class", "term_class"]
    counts = cooccurrences.groupBy(*class_keys, "n_entity", "n_term").agg(
        F.sum("n_copies").alias("n_both"),
        F.count_distinct("context").alias("n_contexts"),
    )
    information_content = F.log(F.lit(n_docs) / F.col("n_entity"))
    pmi = information_content + F.log(F.col("n_both") / F.col("n_term"))
    pairs = save(
        counts.where(F.col("n_contexts") >= policy.min_contexts)
        .select(*class_keys, F.try_divide(pmi, information_content).alias("disclosure"))
        .where(F.col("disclosure") >= policy.threshold)
    )
    unsafe = (
        broadcast_or_skew_join(cooccurrences, pairs, class_keys)
        .select("digest", "term_class")
        .distinct()
    )
    exposed = salted_join(postings, unsafe, unsafe.columns, "left_semi").select(
        "digest", "term"
    )
    return Disclosures(pairs, entities.drop("n_entity"), terms.drop("n_term"), exposed)


def _build_entity_classes(
    entity_mentions: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Group entities whose contexts partition the same set of texts in the same way."""
    contexts = entity_mentions.groupBy("entity", "context").agg(
        _set_hash("digest").alias("texts"), F.sum("n_copies").alias("n")
    )
    entities = contexts.groupBy("entity").agg(
        _set_hash("texts").alias("entity_class"),
        F.sum("n").alias("n_entity"),
        F.count("*").alias("n_contexts"),
    )
    return save(
        entities.where(F.col("n_contexts") >= policy.min_contexts).drop("n_contexts")
    )


def _build_term_lists(mentions: DataFrame) -> DataFrame:
    """Build an inverted index from ``term`` to text ``digests`` for each batch of distinct texts.

    ``n_rows`` includes duplicate texts. ``high`` and ``low`` are the halves of the digests' XOR.
    """

    def build_inverted_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"].flatten().dictionary_encode()
            order = np.argsort(terms.indices.to_numpy(), kind="stable")
            text_idx = pc.list_parent_indices(batch["terms"]).to_numpy()[order]
            starts, _ = blocks.find_runs(terms.indices.to_numpy()[order])
            halves = np.frombuffer(
                blocks.byte_view(batch["digest"])[0], np.int64
            ).reshape(-1, 2)
            high, low = (
                np.bitwise_xor.reduceat(half[text_idx], starts) for half in halves.T
            )
            offsets = np.append(starts, len(text_idx)).astype(np.int32)
            digests = pa.ListArray.from_arrays(offsets, batch["digest"].take(text_idx))
            n_rows = np.add.reduceat(batch["n_rows"].to_numpy()[text_idx], starts)
            yield pa.record_batch(
                dict(
                    term=terms.dictionary,
                    digests=digests,
                    n_rows=n_rows,
                    high=high,
                    low=low,
                )
            )

    texts = mentions.groupBy("digest").agg(
        F.first("terms").alias("terms"), F.count("*")
    )
    schema = "term string, digests array<binary>, n_rows long, high long, low long"
    return save(
        save(texts.toDF("digest", "terms", "n_rows")).mapInArrow(
            build_inverted_index, schema
        )
    )


def _build_term_classes(
    posting_lists: DataFrame, texts: DataFrame, n_docs: int, policy: SanitizationPolicy
) -> DataFrame:
    """Group terms with the same texts in ``posting_lists`` and the same corpus document frequency.

    A term is pruned if it could not even disclose an entity that occurs in exactly those texts.
    """
    term_stats = posting_lists.groupBy("term").agg(
        F.expr("struct(bit_xor(high) AS high, bit_xor(low) AS low) AS texts"),
        F.expr("sum(size(digests)) AS n_texts"),
        F.sum("n_rows").alias("n_rows"),
    )
    doc_freqs = texts.mapInArrow(
        partial(_count_terms, policy=policy), "term string, n long"
    )
    doc_freqs = doc_freqs.groupBy("term").agg(F.sum("n").alias("n_term"))
    terms = term_stats.where(F.col("n_texts") >= policy.min_contexts).join(
        doc_freqs, "term"
    )
    max_pmi, entity_ic = (
        F.log(F.lit(n_docs) / F.col(name)) for name in ("n_term", "n_rows")
    )
    candidates = terms.where(max_pmi + 1e-9 >= min(policy.threshold, 1) * entity_ic)
    return save(
        candidates.selectExpr("term", "struct(texts, n_term) AS term_class", "n_term")
    )


def _set_hash(column: str) -> Column:
    """Aggregate a group's values, which must be distinct, into an order-independent 128-bit hash."""
    halves = [
        F.bit_xor(F.xxhash64(F.lit(name), column)).alias(name)
        for name in ("high", "low")
    ]
    return F.struct(*halves)


def _locate_terms(text: str, entities: list[Span]) -> tuple[list[Span], list[str]]:
    """Find the terms that overlap no entity, normalized as in ``blocks.normalize_words``."""
    entity_mask = bytearray(len(text))
    for _, start, end in entities:
        entity_mask[start:end] = b"\1" * (end - start)
    spans = []
    for word in re.finditer(WORD_PATTERN, text):
        start = word.end() - len(word[0].lstrip(PUNCTUATION))
        end = word.start() + len(word[0].rstrip(PUNCTUATION))
        if start < end and entity_mask.find(1, start, end) < 0:
            spans.append(Span("term", start, end))
    raw_terms = pa.array(
        [text[start:end] for _, start, end in spans], pa.large_string()
    )
    return spans, pc.utf8_lower(raw_terms).to_numpy(zero_copy_only=False).tolist()


def _describe_mentions(
    text: str, entities: list[Span], policy: SanitizationPolicy
) -> dict:
    """Build a text's mentions record. An entity's ``context`` is a hash of the terms around it."""
    spans, terms = _locate_terms(text, entities)
    contexts: dict[str, list[str]] = {}
    for kind, start, end in entities:
        value = (
            extract_digits(text[start:end])
            if kind in ("card", "phone")
            else text[start:end].lower()
        )
        position = bisect.bisect(spans, start, key=lambda span: span.start)
        window = terms[max(position - policy.window, 0) : position + policy.window]
        contexts.setdefault(f"{kind}:{value}", []).extend(window)
    return {
        "digest": xxhash.xxh3_128_digest(text.encode()),
        "entities": [
            {"entity": _hash_int64(entity), "context": _hash_int64(" ".join(window))}
            for entity, window in contexts.items()
        ],
        "terms": sorted(set(terms).union(*map(policy.broader, set(terms)))),
    }


def _hash_int64(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode()) - (1 << 63)


def _extract_block_terms(
    texts: pa.Array, policy: SanitizationPolicy
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return distinct (text index, term id) pairs, including generalizations, and the vocabulary."""
    terms = blocks.normalize_words(blocks.split_words(texts))
    base_vocabulary = terms.vocabulary.cast(pa.string())
    in_taxonomy = pc.is_in(
        base_vocabulary, pa.array(list(policy.taxonomy), pa.string())
    )
    generalizable_ids = pc.indices_nonzero(
        pc.or_(pc.ascii_is_decimal(base_vocabulary), in_taxonomy)
    )
    generalizations = list(
        map(policy.broader, base_vocabulary.take(generalizable_ids).to_pylist())
    )
    generalizations = pa.array(generalizations, pa.list_(pa.string()))
    n_broader = np.zeros(len(base_vocabulary), np.int64)
    n_broader[generalizable_ids.to_numpy()] = generalizations.value_lengths().to_numpy()
    broader_offsets = len(base_vocabulary) + np.cumsum(n_broader) - n_broader

    expand_idx = np.flatnonzero(n_broader[terms.ids])
    n_added = n_broader[terms.ids[expand_idx]]
    text_idx = np.append(terms.owner, np.repeat(terms.owner[expand_idx], n_added))
    term_ids = np.append(
        terms.ids, concat_ranges(broader_offsets[terms.ids[expand_idx]], n_added)
    )
    vocabulary = pa.concat_arrays(
        [base_vocabulary, generalizations.flatten()]
    ).dictionary_encode()
    return (
        *distinct_pairs(text_idx, vocabulary.indices.to_numpy()[term_ids]),
        vocabulary.dictionary,
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], policy: SanitizationPolicy
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        _, term_ids, vocabulary = _extract_block_terms(block["text"], policy)
        yield pa.record_batch({"term": vocabulary, "n": np.bincount(term_ids)})


def _build_term_postings(
    batches: Iterator[pa.RecordBatch], policy: SanitizationPolicy
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        text_idx, term_ids, vocabulary = _extract_block_terms(block["text"], policy)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(text_idx),
                "term": vocabulary.take(term_ids),
            }
        )


def _sanitize_block(
    texts: pa.Array, unsafe: pa.Array, policy: SanitizationPolicy
) -> dict:
    results = map(
        partial(_sanitize_text, policy=policy), texts.to_pylist(), unsafe.to_pylist()
    )
    return dict(zip(("spans", "sanitized"), map(list, zip(*results))))


def _sanitize_text(
    text: str, unsafe: list[str] | None, policy: SanitizationPolicy
) -> tuple[list[tuple], str | None]:
    """Return the replaced spans and the sanitized text, which is None if nothing was replaced."""
    entities = policy.entities(text)
    replacements = {span: f"[{span.kind.upper()}]" for span in entities}
    if unsafe := set(unsafe or ()):
        for span, term in zip(*_locate_terms(text, entities)):
            if term in unsafe:
                safe_terms = (
                    candidate
                    for candidate in policy.broader(term)
                    if candidate not in unsafe
                )
                replacements[span] = next(safe_terms, REDACTION_MARKER)
    spans = sorted(replacements, key=lambda span: span.start)
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    return list(map(tuple, spans)), "".join([*parts, text[cursor:]]) if spans else None
