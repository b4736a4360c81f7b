"""Encode texts as token ids inside Spark tasks, given a ``tokenizers`` definition."""

import json
import os
import sys
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gleanery.llm.blocks import byte_view, split_bytes

# The pre-tokenization regex that byte-level BPE uses to split a text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Word cache limits: the maximum number of entries, and the maximum word length in bytes.
_KNOWN_WORDS, _WORD_BYTES = 400_000, 64


class Encoder:
    """A faster equivalent of running the tokenizer with ``add_special_tokens=False``.

    Plain byte-level BPE never merges a non-whitespace character with the whitespace after it. Texts
    are split at those boundaries, and each distinct word is encoded once by ``tiktoken`` using the
    same merges. Long words and words containing added tokens fall back to the original tokenizer,
    as do whole texts if the tokenizer is not plain byte-level BPE.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._merges = _to_tiktoken_encoding(json.loads(self._tokenizer.to_str()))
        self._may_cut_after = np.full(256, self._merges is not None)
        whitespace = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
        self._may_cut_after[[char.encode()[-1] for char in whitespace]] = False
        self._plain_word = lru_cache(_KNOWN_WORDS)(self._plain_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, text_offsets = byte_view(texts)
        is_separator = (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_separator & self._may_cut_after[data[:-1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_bytes(data, word_offsets).view(pa.string()).dictionary_encode()
        ids, id_offsets = byte_view(self._ids_of(words.dictionary).take(words.indices))
        return (
            np.frombuffer(ids, np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        use_fast_path = (pc.binary_length(words).to_numpy() <= _WORD_BYTES) & (
            self._merges is not None
        )
        for token in self._added:
            use_fast_path &= pc.find_substring(words, token).to_numpy() < 0
        flagged_words = zip(
            words.to_numpy(zero_copy_only=False).tolist(), use_fast_path.tolist()
        )
        encode_fast = self._plain_word
        encode_fallback = self._any_text
        ids = [
            encode_fast(word) if use_fast else encode_fallback(word)
            for word, use_fast in flagged_words
        ]
        return pa.array(ids, pa.large_binary())

    def _plain_word(self, word: str) -> bytes:
        return array("I", self._merges.encode_ordinary(word)).tobytes()

    def _any_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return an encoder cached per Python worker, so that its tasks share the word cache."""
    return Encoder(definition)


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer definition to a ``tiktoken`` encoding, or return None if unsupported.

    Only byte-level BPE with token ids in merge order and no extra options is supported.
    """
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return None
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer["add_prefix_space"],
        model["dropout"],
    ]
    unsupported_options += [
        model["continuing_subword_prefix"],
        model["end_of_word_suffix"],
    ]
    for token in definition["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            *map(str.isspace, token["content"]),
        ]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    alphabet = sorted(ByteLevel.alphabet())
    if (
        any(unsupported_options)
        or ids != sorted(set(ids))
        or not set(alphabet) <= set(model["vocab"])
    ):
        return None
    # Printable bytes map to themselves; the rest map to consecutive code points from U+0100.
    non_printable = [byte for byte in range(256) if chr(byte) not in alphabet]
    code_point_to_byte = dict(enumerate(non_printable, 256))
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged_tokens
    }
    return tiktoken.Encoding(
        "merges", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
