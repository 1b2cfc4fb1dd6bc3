"""Dense text features for the toxicity classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellcycle.llm.batches import (
    TokenizedTexts,
    normalize_words,
    to_byte_buffer,
    offsets_to_segment_ids,
    split_words,
)

# Common English insults and profanity. Terms from other languages and communities are learned from the labels.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "coward",
        "crap",
        "creep",
        "disgusting",
        "dumb",
        "filth",
        "fool",
    ),
    *(
        "freak",
        "fuck",
        "fucking",
        "garbage",
        "idiot",
        "idiotic",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "pathetic",
    ),
    *("scum", "shit", "stupid", "trash", "ugly", "useless", "vile", "worthless"),
)
# Second-person forms in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "you're", "you’re", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "vous", "votre"),
    *("tú", "eres", "usted", "ustedes", "vosotros"),
)
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", ".-_'*")
PROXIMITY_WINDOW_WORDS = 3
# A learned term is a whole word (0) or a fixed-length prefix of a longer word, which also matches its inflections.
STEM_LENGTHS = (0, 3, 4, 5, 7)
FEATURES = (
    *("log_words", "insult_count", "insult_density"),
    *(
        f"{kind}_{measure}"
        for kind in ("word", "stem")
        for measure in ("density", "evidence", "variety", "strongest")
    ),
    *("second_person_density", "aimed_density"),
    *("capital_share", "shouted_share", "exclamation_share", "symbol_share"),
    *("obfuscated_share", "obfuscated_insult_density"),
)


class Lexicon(NamedTuple):
    """A fixed list of ``insults``, plus learned ``terms`` and their ``weights`` (one row per term) by stem length.

    Weight column ``k`` is fitted with fold ``k`` held out. The last column is fitted on all examples.
    """

    insults: tuple[str, ...]
    terms: dict[int, pa.Array]
    weights: dict[int, np.ndarray]


def extract_terms(vocabulary: pa.Array, stem_length: int) -> pa.Array:
    """Return each word's term for this stem length, or null if the word is not longer than the stem."""
    if not stem_length:
        return vocabulary
    is_longer = pc.greater(pc.utf8_length(vocabulary), stem_length)
    return pc.if_else(
        is_longer, pc.utf8_slice_codeunits(vocabulary, 0, stem_length), None
    )


def compute_dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text, using the lexicon weight column selected by ``folds``."""
    raw_words = split_words(texts)
    words = normalize_words(raw_words)
    text_indices = offsets_to_segment_ids(words.bounds)
    n_texts = len(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selection], minlength=n_texts)

    is_obfuscated, is_obfuscated_insult = _detect_obfuscation(
        words.vocabulary, lexicon.insults
    )
    is_insult = (
        _is_in(words.vocabulary, _with_plurals(lexicon.insults)) | is_obfuscated_insult
    )[words.codes]
    is_second_person = _is_in(words.vocabulary, SECOND_PERSON_PRONOUNS)[words.codes]
    columns = [
        np.log(n_words),
        count_per_text(is_insult),
        count_per_text(is_insult) / n_words,
    ]
    is_offensive = is_insult.copy()
    for stem_lengths in (STEM_LENGTHS[:1], STEM_LENGTHS[1:]):
        positions, weights = _match_learned_terms(
            words, text_indices, lexicon, stem_lengths, folds
        )
        is_offensive[positions] = True
        # Deduplicate matches within each text so a repeated word counts as evidence only once.
        _, first_hits = np.unique(
            text_indices[positions] * len(words.vocabulary) + words.codes[positions],
            return_index=True,
        )
        hit_texts = text_indices[positions[first_hits]]
        weights = weights[first_hits]
        max_weights = np.zeros(n_texts)
        np.maximum.at(max_weights, hit_texts, weights)
        evidence = np.bincount(hit_texts, weights * weights, n_texts)
        columns += [
            count_per_text(positions) / n_words,
            evidence / n_words,
            evidence / np.sqrt(n_words),
            max_weights,
        ]
    targeted_positions = _find_near_anchors(
        is_offensive & ~is_second_person, is_second_person, words, text_indices
    )
    columns += [
        count_per_text(is_second_person) / n_words,
        count_per_text(targeted_positions) / n_words,
    ]
    columns += _compute_typography_features(texts, raw_words)
    columns += [
        count_per_text(is_obfuscated[words.codes]) / n_words,
        count_per_text(is_obfuscated_insult[words.codes]) / n_words,
    ]
    return np.column_stack(columns)


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _is_in(vocabulary: pa.Array, values: tuple[str, ...]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(vocabulary, pa.array(values, vocabulary.type)))


def _with_plurals(insults: tuple[str, ...]) -> tuple[str, ...]:
    return (*insults, *(f"{insult}s" for insult in insults))


def _normalize_obfuscated_word(word: str) -> str:
    """Decode leetspeak, strip separators and collapse consecutive repeated letters."""
    decoded = word.translate(LEETSPEAK_TRANSLATION)
    return "".join(
        letter for letter, previous in zip(decoded, f" {decoded}") if letter != previous
    )


def _detect_obfuscation(
    vocabulary: pa.Array, insults: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the obfuscated words (elongated, or mixing letters and symbols) and the insults among them."""
    data, offsets = to_byte_buffer(vocabulary)
    run_starts = np.flatnonzero(
        (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]) & (data[2:] >= ord("a"))
    )
    elongated = np.searchsorted(offsets, run_starts, "right") - 1
    is_obfuscated = np.zeros(len(vocabulary), bool)
    is_obfuscated_insult = np.zeros(len(vocabulary), bool)
    is_obfuscated[elongated[run_starts + 3 <= offsets[elongated + 1]]] = True
    non_alpha = np.flatnonzero(~_to_numpy_mask(pc.utf8_is_alpha(vocabulary)))
    obfuscation_pattern = r"\pL[\d@$!*#%]|[\d@$!*#%]\pL|\pL[._-]\pL[._-]\pL"
    is_obfuscated[
        non_alpha[
            _to_numpy_mask(
                pc.match_substring_regex(
                    vocabulary.take(non_alpha), obfuscation_pattern
                )
            )
        ]
    ] = True
    normalized_insults = set(map(_normalize_obfuscated_word, _with_plurals(insults)))
    candidates = np.flatnonzero(is_obfuscated)
    is_obfuscated_insult[candidates] = [
        _normalize_obfuscated_word(word) in normalized_insults
        for word in vocabulary.take(candidates).to_pylist()
    ]
    return is_obfuscated, is_obfuscated_insult


def _match_learned_terms(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    lexicon: Lexicon,
    stem_lengths: tuple[int, ...],
    folds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and maximum weight of each word that matches a learned term of these stem lengths."""
    weights = np.zeros((len(words.vocabulary), lexicon.weights[0].shape[1]), np.float32)
    for length in stem_lengths:
        terms = extract_terms(words.vocabulary, length)
        rows = (
            pc.index_in(terms, lexicon.terms[length].cast(terms.type))
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(rows >= 0)
        weights[matched] = np.maximum(
            weights[matched], lexicon.weights[length][rows[matched]]
        )
    positions = np.flatnonzero(weights.any(axis=1)[words.codes])
    fold_weights = weights[words.codes[positions], folds[text_indices[positions]]]
    return positions[fold_weights > 0], fold_weights[fold_weights > 0]


def _find_near_anchors(
    is_candidate: np.ndarray,
    is_anchor: np.ndarray,
    words: TokenizedTexts,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Return the positions of candidate words within ``PROXIMITY_WINDOW_WORDS`` of an anchor in the same text."""
    positions = np.flatnonzero(is_candidate)
    anchor_positions = np.flatnonzero(is_anchor)
    window_starts = np.maximum(
        positions - PROXIMITY_WINDOW_WORDS, words.bounds[text_indices[positions]]
    )
    window_ends = np.minimum(
        positions + PROXIMITY_WINDOW_WORDS + 1,
        words.bounds[text_indices[positions] + 1],
    )
    return positions[
        np.searchsorted(anchor_positions, window_ends)
        > np.searchsorted(anchor_positions, window_starts)
    ]


def _compute_typography_features(
    texts: pa.Array, raw_words: TokenizedTexts
) -> list[np.ndarray]:
    """Return the per-text fractions of uppercase letters (A-Z), all-caps words, ``!`` and ``?``, and other symbols."""
    data, byte_offsets = to_byte_buffer(texts)

    def fraction_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    def is_any_of(chars: bytes) -> np.ndarray:
        return np.logical_or.reduce([data == char for char in chars])

    is_all_caps = _to_numpy_mask(
        pc.and_(
            pc.utf8_is_upper(raw_words.vocabulary),
            pc.greater(pc.utf8_length(raw_words.vocabulary), 2),
        )
    )
    return [
        fraction_per_text((data >= ord("A")) & (data <= ord("Z")), byte_offsets),
        fraction_per_text(is_all_caps[raw_words.codes], raw_words.bounds),
        fraction_per_text(is_any_of(b"!?"), byte_offsets),
        fraction_per_text(is_any_of(b"#$%&*@|"), byte_offsets),
    ]
