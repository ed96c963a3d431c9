"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from churnloom.llm.batches import lengths_to_offsets, decode_texts
from churnloom.session import register_module_by_value

register_module_by_value(__name__)

# Character classes for tokenization. In scripts written without spaces, each character is its own word.
GAP, PART, WHOLE_WORD = range(3)

WHITE_SPACE = " \t\n\v\f\r"

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_CODE_POINT_BITS = 21


def classify_non_whitespace(character: str) -> int:
    """Classify a character so that words are delimited by ASCII whitespace."""
    return GAP if character in WHITE_SPACE else PART


def classify_letter(character: str) -> int:
    """Classify a character so that words are runs of letters and combining marks."""
    if unicodedata.category(character)[0] not in "LM":
        return GAP
    return WHOLE_WORD if unicodedata.east_asian_width(character) == "W" else PART


def classify_alphanumeric(character: str) -> int:
    """Classify a character so that words are runs of letters and digits."""
    return PART if character.isdigit() else classify_letter(character)


def lower_case(character: str) -> str:
    """Lowercase a character, truncating the result to a single code point."""
    return character.lower()[0]


class WordBatch:
    """The words of a batch of texts, stored as one flat sequence.

    Text `i` spans words `bounds[i]` to `bounds[i + 1]`, exclusive. `starts` and `ends` are offsets into
    `codes`, the concatenated code points of all texts with a newline after each text. `spelling` holds
    the normalized code points of the words, without separators.
    """

    def __init__(
        self,
        texts: pa.Array,
        classifier: Callable[[str], int],
        normalize: Callable[[str], str] = lower_case,
    ) -> None:
        strings = decode_texts(texts)
        self.codes = np.frombuffer(
            ("\n".join(strings) + "\n").encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.text_bounds = lengths_to_offsets([len(string) + 1 for string in strings])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

        char_classes = self.classify(classifier, np.uint8)
        in_word = char_classes != GAP
        same_word = (char_classes[1:] == PART) & (char_classes[:-1] == PART)
        self.starts = np.flatnonzero(in_word & ~np.insert(same_word, 0, False))
        self.ends = np.flatnonzero(in_word & ~np.append(same_word, False)) + 1
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.spelling = self.classify(
            lambda character: ord(normalize(character)), np.uint32
        )[in_word]
        self.spelling_starts = lengths_to_offsets(self.lengths)[:-1]

    def classify(
        self, classifier: Callable[[str], int], dtype: type = bool
    ) -> np.ndarray:
        """Map `classifier` over `codes`, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            classifier(chr(code)) for code in self._alphabet
        ]
        return lookup_table.take(self.codes)

    def count_characters(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters in each text that are selected by a mask over `codes`."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_bounds))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each normalized word, stable across batches."""
        return mix64(self.stem_hashes(self.lengths))

    def stem_hashes(self, prefix_length: int | np.ndarray) -> np.ndarray:
        """Hash the first `prefix_length` characters of each normalized word."""
        ends = self.spelling_starts + np.minimum(self.lengths, prefix_length)
        return self._running_hash[ends] - self._running_hash[self.spelling_starts]

    @cached_property
    def _running_hash(self) -> np.ndarray:
        """Prefix sums of the hashes of each (position in word, code point) pair."""
        packed = np.arange(1, len(self.spelling) + 1) - np.repeat(
            self.spelling_starts, self.lengths
        )
        packed <<= _CODE_POINT_BITS
        packed += self.spelling
        prefix_sums = np.zeros(len(packed) + 1, np.uint64)
        np.cumsum(mix64(packed.view(np.uint64)), out=prefix_sums[1:])
        return prefix_sums


class HashFilter:
    """A fast membership filter for 64-bit hashes, with no false negatives and few false positives."""

    def __init__(self, members: np.ndarray) -> None:
        index_bits = min(max(len(members).bit_length() + 5, 16), 26)
        self._shift = np.uint64(64 - index_bits)
        self._taken = np.zeros(1 << index_bits, bool)
        self._taken[members >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for possible membership. False means it is definitely absent."""
        return self._taken.take((hashes >> self._shift).view(np.int64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _HASH_MULTIPLIERS[0]
    for multiplier in _HASH_MULTIPLIERS[1:]:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end."""
    ngrams = hashes.copy()
    for offset in range(1, ngram_size):
        ngrams *= _HASH_MULTIPLIERS[0]
        ngrams[:-offset] += hashes[offset:]
    return ngrams
