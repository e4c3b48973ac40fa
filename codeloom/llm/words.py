"""Vectorized tokenization of text batches, without creating a Python object per word."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    bounds: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word. Unlike IDs, hashes are stable across batches."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def tokenize(texts: pa.Array, separators: bytes = WHITE_SPACE) -> pa.Array:
    """Lowercase A-Z and split on whitespace and any additional ASCII `separators`. Texts with no words become null."""
    data, offsets = text_bytes(texts)
    table = bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data.translate(table))
    )
    trimmed = pc.ascii_trim_whitespace(normalized)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def encode_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split the texts with `tokenize` and dictionary-encode the words."""
    tokens = tokenize(texts, separators)
    encoded = tokens.flatten().dictionary_encode()
    return TokenizedTexts(
        tokens.offsets.to_numpy().astype(np.int64),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
