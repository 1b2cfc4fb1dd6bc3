"""Vectorized Arrow and NumPy text utilities for steps that run Python inside Spark tasks."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

import wellcycle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(wellcycle)

CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 1 << 12
PUNCTUATION_CHARS = string.punctuation + "¡¿«»‘’‚“”„…–—•·©® "


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``CHUNK_ROWS`` rows and ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), CHUNK_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the offsets of its values."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace: spaces and the control characters from tab to carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    return _drop_empty_words(
        TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )
    )


def normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    """Lowercase words and strip leading and trailing punctuation. Punctuation-only words are dropped."""
    encoded = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), PUNCTUATION_CHARS
    ).dictionary_encode()
    return _drop_empty_words(
        TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.bounds
        )
    )


def _drop_empty_words(words: TokenizedTexts) -> TokenizedTexts:
    empty_indices = np.flatnonzero(
        words.codes == pc.index(words.vocabulary, "").as_py()
    )
    return TokenizedTexts(
        words.vocabulary,
        np.delete(words.codes, empty_indices),
        words.bounds - np.searchsorted(empty_indices, words.bounds),
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash of each word, in text order."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``width`` consecutive word hashes."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    shingle_hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes ^= shingle_hashes >> np.uint64(29)
        shingle_hashes += word_hashes[offset : offset + n_shingles]
    return shingle_hashes
