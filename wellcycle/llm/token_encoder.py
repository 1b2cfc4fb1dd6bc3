"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wellcycle.llm.batches import (
    lengths_to_offsets,
    to_byte_buffer,
    split_words,
    to_python_strings,
    from_byte_buffer,
)

REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
# End of the Latin range. Unlike some later code points, these letters normalize the same way in any context.
LATIN_CODEPOINT_END = 0x250
# Tokenizer steps known to process each word independently. The normalizers only look at a character and its combining
# marks; the pre-tokenizers drop whitespace and end a run of letters at a period or comma.
WORD_LOCAL_NORMALIZERS = (
    *({"type": kind} for kind in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}


def encodes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer definition guarantees the same ids for word-by-word and full-text encoding."""

    def get_steps(component_key: str, sequence_key: str) -> list[dict]:
        step = definition.get(component_key)
        return step.get(sequence_key, [step]) if step else []

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    added_tokens = definition.get("added_tokens", [])
    return (
        all(
            step in WORD_LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and splitter in WORD_PRE_TOKENIZERS
        and all(
            BYTE_LEVEL_PRE_TOKENIZER.items() <= step.items() for step in remaining_steps
        )
        and all(
            re.fullmatch(r"[<\[][^\s.,]*[>\]]", token["content"])
            for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


class TokenEncoder:
    """Encodes texts without special tokens, truncation or padding.

    Most words in a corpus repeat, so if ``encodes_words_independently`` holds, each distinct word is encoded once and
    up to ``REMEMBERED_WORDS`` are cached. Words made of Latin letters are passed directly to the tokenizer's model.
    Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.model, self.spellings = self.tokenizer.model, _build_latin_char_map(
            self.tokenizer
        )
        self.letters = frozenset(map(chr, self.spellings))
        self.by_word = encodes_words_independently(json.loads(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in to_python_strings(texts)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(_separate_punctuation(texts))
        vocabulary = to_python_strings(words.vocabulary)
        encoded = list(map(self.known.get, vocabulary))
        encoded = [
            self._encode_word(word) if ids is None else ids
            for word, ids in zip(vocabulary, encoded)
        ]
        data, offsets = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(words.codes)
        )
        return data.view(np.uint32), offsets[words.bounds] // 4

    def _encode_word(self, word: str) -> bytes:
        """Return a word's token ids as packed 32-bit integers."""
        if self.letters.issuperset(word):
            ids = (
                [
                    token.id
                    for token in self.model.tokenize(word.translate(self.spellings))
                ]
                if word
                else []
            )
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(self.known) < REMEMBERED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self.known[word] = packed
        return packed


def _build_latin_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter that does not split a word to its normalized, pre-tokenized form."""
    char_map = {}
    for letter in (
        filter(str.isalpha, map(chr, range(LATIN_CODEPOINT_END)))
        if tokenizer.pre_tokenizer
        else ()
    ):
        word = (
            tokenizer.normalizer.normalize_str(f"a{letter}a")
            if tokenizer.normalizer
            else f"a{letter}a"
        )
        match tokenizer.pre_tokenizer.pre_tokenize_str(word):
            case [(piece, _)] if piece[0] == piece[-1] == "a":
                char_map[ord(letter)] = piece[1:-1]
    return char_map


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter (a-z) and a following period or comma, so the word reuses its cache entry."""
    data, offsets = to_byte_buffer(texts)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    insert_at = (
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    )
    return from_byte_buffer(
        np.insert(data, insert_at, ord(" ")),
        offsets + np.searchsorted(insert_at, offsets),
    )
