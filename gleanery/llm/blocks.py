"""Blocks of texts as NumPy and Arrow arrays, for the steps that run inside tasks."""

import string
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task holds a few dozen bytes of working arrays for each byte of a block.
BLOCK_BYTES = 1 << 20
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")
_PROSE_PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”„…–—。、，！？"


class Words(NamedTuple):
    """The words of some texts in reading order, as places in a vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    counts: np.ndarray


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``BLOCK_BYTES`` of ``text``. No text is split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts, lengths = find_runs(
            (np.cumsum(sizes, dtype=np.int64) - sizes) // BLOCK_BYTES
        )
        yield from map(batch.slice, starts.tolist(), lengths.tolist())


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space. ``owner`` is each word's text, ``counts`` the words per text."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(pieces.flatten()), 0)
    encoded = pieces.flatten().filter(is_word).dictionary_encode()
    owner = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    counts = np.bincount(owner, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), owner, counts)


def normalize_words(words: Words) -> Words:
    """The words in lower case and without punctuation at either end. A term may be empty."""
    terms = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, PUNCTUATION)
    ).dictionary_encode()
    return words._replace(
        vocabulary=terms.dictionary, ids=terms.indices.to_numpy()[words.ids]
    )


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """One row per text, with its number of code points in each of ``CHARACTER_CLASSES``."""
    data, _ = byte_view(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    classes = np.bincount(points)
    present = np.flatnonzero(classes)
    classes[present] = [
        CHARACTER_CLASSES.index(_classify_character(chr(point))) for point in present
    ]
    owner = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return crosstab(owner, classes[points], len(texts), len(CHARACTER_CLASSES))


def _classify_character(character: str) -> str:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return "capital" if character.isupper() else "letter"
    if character.isnumeric():
        return "digit"
    if character.isspace():
        return "space"
    return "punctuation" if character in _PROSE_PUNCTUATION else "symbol"


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binaries end to end, and the offsets at which they start and end."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive byte ``offsets``, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_struct_lists(
    owner: np.ndarray, n_owners: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """One list of structs per owner, from fields that are in the order of their owners."""
    offsets = np.searchsorted(owner, np.arange(n_owners + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def crosstab(
    row: np.ndarray, column: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    """A table of how often each row occurs with each column."""
    cells = np.bincount(row * n_columns + column, minlength=n_rows * n_columns)
    return cells.reshape(n_rows, n_columns)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first place, and wherever a column differs from its previous value."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return is_new


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of places, in order."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, with the shifts and multipliers of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: Words, size: int) -> np.ndarray:
    """At each word, a 64-bit hash of the next ``size`` words, or of those left in its text."""
    spellings = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    by_word = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    left = count_remaining_words(words)
    hashes = np.zeros(len(left), np.uint64)
    for step in range(min(size, len(left))):
        by_word = splitmix64(by_word)
        stop = len(left) - step
        hashes[:stop] += by_word[words.ids[step:]] * (left[:stop] > step)
    return hashes


def count_remaining_words(words: Words) -> np.ndarray:
    """At each word, the number of words from it to the end of its text."""
    return np.cumsum(words.counts)[words.owner] - np.arange(len(words.owner))
