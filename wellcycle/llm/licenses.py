"""Detect license notices anywhere in a text using MinHash LSH over overlapping windows, followed by exact verification.

Text is lowercased and split on whitespace and punctuation, so comment markers and line wrapping do not affect matching.
A template matches when a span of the template's length contains at least a ``threshold`` fraction of its distinct
three-word shingles. Windows are slightly longer than the template and overlap enough that every such span falls within
one window. This gives a lower bound on the Jaccard similarity between window and template, which determines the number
of bands per template. Windows that collide with a template in any band are then verified against the actual words.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wellcycle.llm.batches import (
    TokenizedTexts,
    normalize_words,
    lengths_to_offsets,
    to_byte_buffer,
    iter_chunks,
    concat_ranges,
    hash_shingles,
    split_words,
    to_python_strings,
    from_byte_buffer,
    hash_words,
)
from wellcycle.llm.frames import sanitized_text
from wellcycle.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
KEY_BITS = 16
CHUNK_BYTES = 1 << 20
NOTICES_SCHEMA = "array<struct<license: string, category: string, containment: double, first_word: bigint, end_word: bigint>>"


class BandingConfig(NamedTuple):
    """LSH settings: ``n_bands`` bands over windows of ``n_blocks`` blocks, sliding by one block of ``stride`` shingles."""

    stride: int
    n_blocks: int
    n_bands: int


def choose_banding(
    n_shingles: int, n_distinct: int, min_matches: int, miss_rate: float
) -> BandingConfig:
    """Choose a window shape and band count that miss a span with ``min_matches`` shared shingles at most at ``miss_rate``."""
    stride = 1 << max(n_shingles.bit_length() - 2, 0)
    n_blocks = math.ceil((n_shingles - 1) / stride) + 1
    min_jaccard = min_matches / (stride * n_blocks + n_distinct - min_matches)
    band_miss_prob = 1 - min_jaccard**ROWS_PER_BAND
    return BandingConfig(
        stride,
        n_blocks,
        math.ceil(math.log(miss_rate, band_miss_prob)) if band_miss_prob else 1,
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Scan the full text of each document for license notices, without a shuffle.

    Returns one row per input row, including duplicates and null ids: ``doc_id``; ``notices``, each with ``license``,
    ``category``, ``containment`` and the span ``[first_word, end_word)``; and the ``license`` and ``category`` of the
    most restrictive notice, or null. "All rights reserved" applies only when no license is granted.

    Null, empty and unlicensed texts have no notices. Every occurrence of a template is reported. Overlapping matches
    are resolved by highest containment, then longest template, then template order, then earliest position. Other
    columns are not read, and empty input returns no rows.

    The false negative rate is at most ``miss_rate`` for a notice at the threshold, and far lower for a verbatim one.
    """
    index = _TemplateIndex(templates, threshold, miss_rate)
    notice_type = to_arrow_type(DataType.fromDDL(NOTICES_SCHEMA))

    def scan_batches(batches):
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            notices = pa.array(index.notices(chunk["text"]), notice_type)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "notices": notices})

    def strictness_key(notice):
        rank = F.array_position(F.lit(list(CATEGORIES)), notice["category"])
        rank = F.when(notice["license"] == ALL_RIGHTS_RESERVED, -1).otherwise(rank)
        return F.struct(
            rank.alias("rank"),
            *(
                notice[name].alias(name)
                for name in ("containment", "license", "category")
            ),
        )

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    scanned = texts.mapInArrow(scan_batches, f"doc_id long, notices {NOTICES_SCHEMA}")
    classified = scanned.withColumn(
        "strictest", F.array_max(F.transform("notices", strictness_key))
    )
    return classified.select(
        "doc_id", "strictest.license", "strictest.category", "notices"
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = to_byte_buffer(texts)
    cleaned = data.tobytes().translate(
        bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
    )
    return normalize_words(split_words(from_byte_buffer(cleaned, offsets)))


def _word_shingles(vocabulary: list[str], codes: np.ndarray) -> list[tuple[str, ...]]:
    words = [vocabulary[code] for code in codes.tolist()]
    return list(zip(*(words[offset:] for offset in range(SHINGLE_WORDS))))


class _TemplateIndex:
    """LSH index of the license templates, keyed by band, window shape and band key."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], threshold: float, miss_rate: float
    ):
        self.templates = tuple(templates)
        words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        if not (
            templates
            and np.diff(words.bounds).min() >= SHINGLE_WORDS
            and 0 < threshold <= 1
            and 0 < miss_rate < 1
        ):
            raise ValueError(
                f"give templates of {SHINGLE_WORDS} words or more, and a threshold and rate between 0 and 1"
            )
        vocabulary = to_python_strings(words.vocabulary)
        hashes = hash_words(words)
        spans = [
            slice(start, end) for start, end in zip(words.bounds, words.bounds[1:])
        ]
        shingle_lists = [
            _word_shingles(vocabulary, words.codes[span]) for span in spans
        ]
        self.lengths = [len(shingles) for shingles in shingle_lists]
        self.phrases = [set(shingles) for shingles in shingle_lists]
        self.versions = [
            shingles[-1] if template.versioned else None
            for template, shingles in zip(templates, shingle_lists)
        ]
        self.needed = [
            max(math.ceil(len(shingles) * threshold - 1e-9), 1)
            for shingles in self.phrases
        ]
        sizes = zip(self.lengths, map(len, self.phrases), self.needed)
        self.bandings = [choose_banding(*size, miss_rate) for size in sizes]
        self.longest_stride = max(banding.stride for banding in self.bandings)
        self.longest_window = max(
            banding.stride * banding.n_blocks for banding in self.bandings
        )

        # Multiplying by an odd number permutes the 32-bit shingle hashes.
        shape = (max(banding.n_bands for banding in self.bandings), ROWS_PER_BAND, 1)
        self.permutations = np.random.default_rng(0).integers(
            1 << 32, size=shape, dtype=np.uint32
        ) | np.uint32(1)
        self.keys = [defaultdict(lambda: defaultdict(list)) for _ in self.permutations]
        for template_id, (span, (stride, n_blocks, n_bands)) in enumerate(
            zip(spans, self.bandings)
        ):
            signature = (
                self.permutations[:n_bands] * _hash_shingles32(hashes[span])
            ).min(axis=2)
            for band, key in enumerate(_band_keys(signature.T).tolist()):
                self.keys[band][stride, n_blocks][key].append(template_id)

    def notices(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license notices in each text, ordered by position."""
        words = _tokenize(texts)
        vocabulary = to_python_strings(words.vocabulary)
        offsets = words.bounds.tolist()
        matches = defaultdict(set)
        for text_id, start, template_id in sorted(set(self._candidates(words))):
            window_start = max(start, 0)
            window_size = (
                self.bandings[template_id].stride * self.bandings[template_id].n_blocks
            )
            codes = words.codes[offsets[text_id] : offsets[text_id + 1]][
                window_start : max(start + window_size + SHINGLE_WORDS - 1, 0)
            ]
            for n_shared, first, last in self._stretches(
                _word_shingles(vocabulary, codes), template_id
            ):
                matches[text_id].add(
                    (
                        template_id,
                        n_shared,
                        window_start + first,
                        window_start + last + SHINGLE_WORDS,
                    )
                )
        return [
            self._without_overlaps(matches[text_id]) if text_id in matches else []
            for text_id in range(len(texts))
        ]

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text id, window start, template id) for each window that collides with a template in a band."""
        # Pad texts a full window apart and align them to block boundaries so that each is scanned independently.
        counts = np.maximum(np.diff(words.bounds) - SHINGLE_WORDS + 1, 0)
        padding = -(-self.longest_window // self.longest_stride) * self.longest_stride
        offsets = lengths_to_offsets(
            padding + -(-counts // self.longest_stride) * self.longest_stride
        )
        padded_hashes = np.full(offsets[-1] + padding, 0x9E3779B9, np.uint32)
        shingles = _hash_shingles32(hash_words(words))[
            concat_ranges(words.bounds[:-1], counts)
        ]
        padded_hashes[concat_ranges(offsets[:-1] + padding, counts)] = shingles
        for permutations, buckets_by_shape in zip(self.permutations, self.keys):
            blocks = permutations * padded_hashes
            block_size = 1
            for (stride, n_blocks), buckets in sorted(buckets_by_shape.items()):
                while block_size < stride:
                    blocks = np.minimum(blocks[:, ::2], blocks[:, 1::2])
                    block_size = 2 * block_size
                keys = _band_keys(_sliding_minima(blocks, n_blocks))
                windows = _find_key_positions(list(buckets), keys)
                text_ids = (
                    np.minimum(
                        np.searchsorted(offsets, windows * stride, "right"), len(counts)
                    )
                    - 1
                )
                starts = windows * stride - offsets[text_ids] - padding
                for text_id, start, key in zip(
                    text_ids.tolist(), starts.tolist(), keys[windows].tolist()
                ):
                    yield from (
                        (text_id, start, template_id) for template_id in buckets[key]
                    )

    def _stretches(
        self, shingles: list[tuple[str, ...]], template_id: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (shared shingle count, first position, last position) for each template-length span that matches."""
        positions = [
            pos
            for pos, shingle in enumerate(shingles)
            if shingle in self.phrases[template_id]
        ]
        if len(positions) < self.needed[template_id]:
            return
        length = self.lengths[template_id]
        version = self.versions[template_id]
        span_counts = Counter()
        left = 0
        right = 0
        for span_end in sorted({*positions, *(pos + length for pos in positions)}):
            if right < len(positions) and positions[right] == span_end:
                span_counts[shingles[span_end]] += 1
                right += 1
            if positions[left] == span_end - length:
                span_counts -= Counter([shingles[positions[left]]])
                left += 1
            if len(span_counts) >= self.needed[template_id] and (
                version is None or version in span_counts
            ):
                yield len(span_counts), positions[left], positions[right - 1]

    def _without_overlaps(self, matches: set[tuple[int, int, int, int]]) -> list[dict]:
        def priority_key(match: tuple[int, int, int, int]) -> tuple:
            template_id, n_shared, start, end = match
            return (
                -n_shared / len(self.phrases[template_id]),
                -self.lengths[template_id],
                template_id,
                end,
                -start,
            )

        notices = []
        covered = np.zeros(max(end for *_, end in matches), bool)
        for template_id, n_shared, start, end in sorted(matches, key=priority_key):
            if not covered[start:end].any():
                covered[start:end], template = True, self.templates[template_id]
                span = {
                    "containment": n_shared / len(self.phrases[template_id]),
                    "first_word": start,
                    "end_word": end,
                }
                notices.append(
                    {"license": template.license, "category": template.category} | span
                )
        return sorted(notices, key=lambda notice: notice["first_word"])


def _hash_shingles32(word_hashes: np.ndarray) -> np.ndarray:
    return (hash_shingles(word_hashes, SHINGLE_WORDS) >> np.uint64(32)).astype(
        np.uint32
    )


def _sliding_minima(blocks: np.ndarray, n_blocks: int) -> np.ndarray:
    """Compute each row's sliding-window minimum over ``n_blocks`` columns."""
    window_size = 1
    while window_size < n_blocks:
        step = min(window_size, n_blocks - window_size)
        blocks = np.minimum(blocks[:, :-step], blocks[:, step:])
        window_size = window_size + step
    return blocks


def _band_keys(minhashes: np.ndarray) -> np.ndarray:
    """Combine a band's MinHash rows into one 32-bit key per column."""
    keys = minhashes[0]
    for row in minhashes[1:]:
        keys = keys * np.uint32(0x85EBCA6B) + row
    return keys


def _find_key_positions(targets: list[int], keys: np.ndarray) -> np.ndarray:
    """Return the indices of ``keys`` found in the small list ``targets``. A low-bit prefilter rejects most non-matches."""
    targets = np.array(targets, np.uint32)
    bitmap = np.zeros(1 << KEY_BITS, bool)
    bitmap[targets & len(bitmap) - 1] = True
    candidates = np.flatnonzero(bitmap.take(keys & len(bitmap) - 1, mode="clip"))
    return candidates[(keys[candidates, None] == targets).any(axis=1)]
