"""Batch text encoding using the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kinfold.llm.arrays import lengths_to_offsets
from kinfold.llm.batches import to_binary_array, byte_view
from kinfold.llm.words import Words

# A task clears its cache of encoded words once the cache exceeds this size.
MEMORY_BYTES = 96 * 2**20

_WORD_BATCH_SIZE = 256
# These letters never compose with each other, so they can be normalized one at a time.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
# Delimiter between words encoded in a single call, used to split the resulting token ids.
_MARKER = "\x01"
# Normalizer steps whose output for a word does not depend on text beyond the adjacent whitespace.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizer steps that split on and drop whitespace, and separate punctuation from letters.
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether per-word encoding is known to give the same ids as encoding the full text."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from letters to their normalized, pre-tokenized form.

    Only includes letters that the tokenizer never splits on. Assumes ``supports_word_encoding``.
    """
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if any(text.isalpha() or normalize(text).isalpha() for text in added_tokens):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]

    return {
        ord(letter): pre_tokenize(letter)[0]
        for letter in _LATIN_LETTERS
        if normalize(letter).isalpha()
        and pre_tokenize(2 * letter) == [2 * "".join(pre_tokenize(letter))]
    }


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase ASCII letter and a period or comma to improve cache hits."""
    data, offsets = byte_view(texts)
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_bytes = data[punct_idx - 1]
    punct_idx = punct_idx[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
    return to_binary_array(
        np.insert(data, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    )


class TextEncoder:
    """Encodes each text in full, without special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, dtype=np.uint32)

    def _each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text.decode(errors="replace")) for text in texts]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(token_ids) for token_ids in ids])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more UTF-8 texts into concatenated token ids and per-text offsets."""
        return self._each(texts.to_pylist())


class WordEncoder(TextEncoder):
    """Caches token ids per word to give the same output as ``TextEncoder`` several times faster.

    The tokenizer must satisfy ``supports_word_encoding``.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._marker = self._ids(_MARKER)
        self._spellings = _spellings(tokenizer)
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def _together(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, falling back to ``_each`` if the marker cannot delimit them."""
        ids = self._ids(
            f"{_MARKER} ".encode().join([*words, b""]).decode(errors="replace")
        )
        marker_idx = (
            np.flatnonzero(ids == self._marker) if len(self._marker) == 1 else []
        )
        if len(marker_idx) != len(words):
            return self._each(words)
        return np.delete(ids, marker_idx), np.append(
            0, marker_idx - np.arange(len(words))
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of plain words, i.e. those containing only letters in ``_spellings``."""
        data, offsets = byte_view(words)
        text = data.tobytes().decode(errors="replace")
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        unmapped_idx = np.flatnonzero(
            np.isin(code_points, [ord(" "), *self._spellings], invert=True)
        )
        is_plain = np.ones(len(offsets) - 1, dtype=bool)
        is_plain[
            np.searchsorted(np.flatnonzero(code_points == ord(" ")), unmapped_idx)
        ] = False
        return is_plain

    def _by_model(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words directly with the model, skipping the normalizer and pre-tokenizer."""
        translated = byte_view(words)[0].tobytes().decode().translate(self._spellings)
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, translated.split()):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return np.array(ids, dtype=np.uint32), np.array(offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, caching any misses. ``words`` must be distinct."""
        if self._known.nbytes > MEMORY_BYTES:
            self._known = self._known.schema.empty_table()
        match_idx = pc.index_in(self._known["word"], words)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        is_plain = self._are_plain(words.take(miss_idx))
        miss_idx = np.concatenate([miss_idx[is_plain], miss_idx[~is_plain]])
        new_words = words.take(miss_idx)
        plain_words = new_words[: is_plain.sum()]
        other_words = new_words[is_plain.sum() :]
        batches = (
            other_words[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(other_words), _WORD_BATCH_SIZE)
        )
        encoded = [to_binary_array(*self._by_model(plain_words))]
        encoded += [
            to_binary_array(*self._together(batch.to_pylist())) for batch in batches
        ]
        new_ids = pa.chunked_array(encoded, pa.binary()).combine_chunks()
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_idx.is_valid()).chunks, new_ids]
        )
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "ids": new_ids})]
        )
        return ids.take(pc.inverse_permutation(np.concatenate([hit_idx, miss_idx])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more UTF-8 texts into concatenated token ids and per-text offsets."""
        words = Words.split(_detach_punctuation(texts))
        codes, distinct_words = words.encode()
        data, offsets = byte_view(self._look_up(distinct_words).take(codes))
        return data.view(np.uint32), offsets[words.texts] // 4
