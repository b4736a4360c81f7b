"""Brute-force reference implementations of the operators, over a dict of texts keyed by id."""

import hashlib
import math
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def sliding_windows(items, size):
    """Return all windows of ``size`` items. A shorter, non-empty sequence is a single window."""
    return [
        tuple(items[i : i + size])
        for i in range(max(len(items) - size + 1, bool(items)))
    ]


def near_duplicate_groups(texts, size=5, percent=75):
    shingles = {
        doc_id: set(sliding_windows(words((text or "").translate(_LOWER)), size))
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        dict(
            doc_id=doc_id,
            n_shingles=len(shingles[doc_id]),
            component_id=min(components[doc_id]),
        )
        for doc_id in shingles
    ]


def find_repeated_word_positions(texts, size=51):
    """Return each text's word positions that are covered by a window occurring more than once."""
    tokenized = {doc_id: words(text) for doc_id, text in texts.items()}
    passages = {
        doc_id: sliding_windows(tokens, size) if len(tokens) >= size else []
        for doc_id, tokens in tokenized.items()
    }
    counts = Counter(
        passage for doc_passages in passages.values() for passage in doc_passages
    )
    return {
        doc_id: {
            start + offset
            for start, passage in enumerate(doc_passages)
            if counts[passage] > 1
            for offset in range(size)
        }
        for doc_id, doc_passages in passages.items()
    }


def repeated_passages(texts, length=400):
    repeated_positions = find_repeated_word_positions(texts)
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hash_counts = Counter(
        hash(text[i : i + length])
        for text in encoded.values()
        for i in range(len(text) - length + 1)
    )
    for doc_id, text in encoded.items():
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if hash_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        spans = [
            dict(start=run.start(), end=run.end())
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield dict(
            doc_id=doc_id,
            n_bytes=len(text),
            spans=spans,
            kept=deduplicated,
            n_removed=sum(removal_mask),
            n_spans=len(spans),
            n_passage_words=len(repeated_positions[doc_id]),
            kept_sha256=sha256(deduplicated),
        )


def benchmark_contamination(texts, items, size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(terms(text), size) if item_id is not None else []:
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        doc_terms = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_terms) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(doc_terms[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield dict(
            doc_id=doc_id,
            n_words=len(doc_terms),
            n_hit=len(hit_positions),
            item_ids=sorted(matched_ids),
            n_items=len(matched_ids),
            items_sha256=sha256(",".join(sorted(map(str, matched_ids)))),
            contaminated=bool(hit_positions),
        )


def quality_verdicts(texts):
    for doc_id, text in texts.items():
        tokens = words(text)
        ngrams = sliding_windows(tokens, 8) if len(tokens) >= 8 else []
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
        lines = [line for line in (text or "").split("\n") if words(line)]
        yield dict(
            doc_id=doc_id,
            n_words=len(tokens),
            word_chars=sum(map(len, tokens)),
            n_symbols=len(re.findall(r"[#*$%&|<>]", text or "")),
            n_dup_lines=sum(
                len(list(group)) - 1 for _, group in groupby(sorted(lines))
            ),
            n_repeat_words=len(repeated_positions),
            base_failed=len(tokens) < 20
            or 100 * len(repeated_positions) > 30 * len(tokens),
        )


def _extract_digits(value):
    return [int(character) for character in value if character in string.digits]


def _passes_luhn(digits):
    doubled = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


_IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def identifiers(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _IDENTIFIERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def personal_data(texts):
    for doc_id, text in texts.items():
        spans = sorted(identifiers(text), key=lambda span: span[1])
        counts = {
            f"n_{pii_type}": sum(span[0] == pii_type for span in spans)
            for pii_type in _IDENTIFIERS
        }
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        yield dict(doc_id=doc_id, **counts, base_sha256=sha256(serialized_spans))


def jensen_shannon_distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    kl_terms = (
        x * math.log2(2 * x / (p + q))
        for p, q in zip(observed_probs, reference_probs)
        for x in (p, q)
        if x
    )
    return math.sqrt(sum(kl_terms) / 2)


def classify_by_divergence(texts, profile):
    """Classify texts by Jensen-Shannon distance. Assumes 40+ words of letters, digits and periods."""
    for doc_id, text in texts.items():
        tokens = words(text)
        class_predicates = (
            str.islower,
            str.isupper,
            str.isdigit,
            str.isspace,
            ".".__eq__,
            "$".__eq__,
        )
        class_counts = [
            sum(sum(map(predicate, word)) / len(word) for word in tokens)
            for predicate in class_predicates
        ]
        word_counts = Counter(word.strip(".").lower() for word in tokens)
        common_counts = [word_counts[word] for word in profile.words]
        word_probs = [*profile.words.values()]
        char_distance = jensen_shannon_distance(class_counts, profile.characters)
        word_distance = jensen_shannon_distance(
            [*common_counts, len(tokens) - sum(common_counts)],
            [*word_probs, 1 - sum(word_probs)],
        )
        sampling_noise = 1 / (4 * math.log(2) * len(tokens))
        reason = None
        if char_distance**2 > 0.3**2 + 5 * sampling_noise:
            reason = "characters"
        elif word_distance**2 > 0.22**2 + 24 * sampling_noise:
            reason = "words"
        distances = dict(char_distance=char_distance, word_distance=word_distance)
        yield dict(distances, doc_id=doc_id, reason=reason, kept=not reason)


def group_conversations(rows):
    """Group ``(conv_id, turn, role, text)`` rows into ordered ``(role, text)`` lists by ``conv_id``."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def prefix_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_words = {
        prefix: len(words(prefix[-1][1])) if prefix else 0 for prefix in ids_by_prefix
    }
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = [
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        yield dict(
            conv_id=conv_ids[0],
            depth=len(prefix),
            parent_conv_id=ids_by_prefix[prefix[:-1]][0] if prefix else None,
            n_convs=len(conv_ids),
            n_children=n_children[prefix],
            n_leaves=sum(not n_children[node] for node in subtree),
            saved_tokens=sum(
                (len(ids_by_prefix[node]) - 1) * n_words[node] for node in subtree
            ),
            ends_sha256=sha256(",".join(terminal_ids)),
            n_words=n_words[prefix],
        )


def find_nearest_centroid(point, centroids):
    """Return the nearest centroid's squared distance and index, breaking ties by lowest index."""
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def embedding_clusters(vectors, k=8, dimensions=64, rounds=10):
    """Run Lloyd's algorithm on ``(id, vector)`` pairs using exact integer arithmetic."""
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in vectors
        if len(vector or []) == dimensions and None not in vector
        if all(map(math.isfinite, vector))
    ]
    shuffled = sorted(
        quantized, key=lambda row: (row[0] is None, sha256(f"3:{row[0]}"), row[1])
    )
    centroids = [point for _, point in shuffled[:k]]
    for _ in range(rounds):
        clusters = defaultdict(list)
        for _, point in quantized:
            clusters[find_nearest_centroid(point, centroids)[1]].append(point)
        for cluster_id, points in clusters.items():
            centroids[cluster_id] = [
                sum(column) // len(points) for column in zip(*points)
            ]
    assignments = [find_nearest_centroid(point, centroids) for _, point in quantized]
    inertia = Counter()
    for distance, cluster_id in assignments:
        inertia[cluster_id] += distance
    for (vec_id, _), (distance, cluster_id) in zip(quantized, assignments):
        yield dict(
            vec_id=vec_id,
            cluster=cluster_id,
            distance=distance if distance < 2**63 else None,
            cluster_inertia=inertia[cluster_id],
            inertia=inertia.total(),
            centroid_sha256=sha256(",".join(map(str, centroids[cluster_id]))),
        )


def pack_by_sum_of_squares(lengths, capacity):
    """Return the gaps left by Sum-of-Squares bin packing, trying bins by smallest gap, then a new bin."""
    gaps = []
    for length in lengths:
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate([*gaps, capacity])
            if gap >= length
        ]
        best = min(
            candidates,
            key=lambda candidate: sum(
                n * n for n in Counter(filter(None, candidate)).values()
            ),
        )
        gaps = sorted(best)
    return gaps


def pieces(texts, tokenizer, capacity=1024):
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            packed = struct.pack(f"<{end - start}I", *token_ids[start:end])
            yield dict(
                doc_id=doc_id,
                piece=piece,
                start=start,
                length=end - start,
                ids=packed,
                ids_crc32=zlib.crc32(packed),
            )
