"""Encode batches of texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import os
import re
from array import array
from itertools import islice, product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from churnloom.llm.batches import decode_texts
from churnloom.session import register_module_by_value

register_module_by_value(__name__)

ENCODING_BATCH_BYTES = 4 << 20

# Limit each worker's cache of encoded pieces to about 100 MB.
_REMEMBERED_PIECES = 690_000
_LONGEST_REMEMBERED = 16
_MISSES_BEFORE_FORGETTING = 10_000_000

# The Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

# One sample of each character class that tokenizers distinguish.
_CHARACTER_KINDS = (
    " ",
    " the",
    "\n",
    "\xa0",
    "a",
    "S",
    "'s",
    "7",
    ".",
    ",",
    "é",
    chr(0x301),
    "Σ",
    "語",
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """A caching encoder that matches the tokenizer's output for each full text and appends `end_id`.

    BPE merging is the bottleneck and most words recur, so texts are pre-tokenized into pieces at
    boundaries the tokenizer would split on anyway, and only cache misses are encoded. If tokens can
    span those boundaries, full texts are encoded instead. Special token strings are treated as plain text.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._type_code = "H" if self.id_bytes == 2 else "I"
        self._known, self._misses = {}, 0

        # Plain-letter words need no splitting, so map them to the BPE alphabet and call the model directly.
        char_map = {char: "".join(self._split(char)) for char in " " + _LETTERS}
        plain_letters = [
            c
            for c in _LETTERS
            if self._split(f" {c}{c}") == [char_map[" "] + 2 * char_map[c]]
        ]
        self._spellings = str.maketrans(char_map)
        self._plain_word = re.compile(
            f" ?[{''.join(plain_letters)}]+" if plain_letters else "(?!)"
        )

        probe_text = " ".join(map("".join, product(_CHARACTER_KINDS, repeat=3)))
        piecewise_ids = b"".join(
            self._encode_pieces(decode_texts(_pretokenize(pa.array([probe_text]))[0]))
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._may_cut = piecewise_ids == self._encode_whole(probe_text) and all(
            token.special for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the `len(texts) + 1` offsets delimiting them."""
        if self._may_cut:
            pieces, first_piece_indices = _pretokenize(texts)
            dict_array = pieces.dictionary_encode()
            encoded = pa.array(
                self._recall(decode_texts(dict_array.dictionary)), pa.large_binary()
            )
            encoded = encoded.take(dict_array.indices)
        else:
            first_piece_indices = np.arange(len(texts) + 1)
            encoded = pa.array(
                map(self._encode_whole, decode_texts(texts)), pa.large_binary()
            )
        byte_offsets, data = _offsets_and_bytes(encoded)
        offsets = byte_offsets[first_piece_indices] // self.id_bytes
        return np.insert(
            data.view(self._type_code), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _recall(self, pieces: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        new_pieces = [pieces[i] for i in miss_indices]
        new_ids = self._encode_pieces(new_pieces)
        for i, ids in zip(miss_indices, new_ids):
            encoded[i] = ids

        # The earliest pieces tend to be the most frequent, so keep them until the miss count marks the cache stale.
        self._misses += len(miss_indices)
        if self._misses > _MISSES_BEFORE_FORGETTING:
            self._known, self._misses = {}, 0
        cacheable = (
            entry
            for entry in zip(new_pieces, new_ids)
            if len(entry[0]) <= _LONGEST_REMEMBERED
        )
        self._known.update(islice(cacheable, _REMEMBERED_PIECES - len(self._known)))
        return encoded

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        is_plain_word = self._plain_word.fullmatch
        char_map = self._spellings
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                array(
                    self._type_code,
                    [token.id for token in tokenize(piece.translate(char_map))],
                ).tobytes()
                if is_plain_word(piece)
                else self._encode_whole(piece)
            )
            for piece in pieces
        ]

    def _encode_whole(self, text: str) -> bytes:
        # Set here because this flag is lost when the tokenizer is serialized to the executors.
        self._tokenizer.encode_special_tokens = True
        return array(
            self._type_code, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the words that the BPE model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning the pieces and the index of each text's first piece.

    A piece starts at a space before a word, at a period or comma after a lowercase ASCII letter, and at
    a word that follows a period and a newline.
    """
    text_offsets, data = _offsets_and_bytes(
        pa.concat_arrays([texts.cast(pa.large_binary())])
    )
    can_start_word = np.arange(256) > ord(" ")
    can_start_word[list(_WIDE_SPACE_LEADS)] = False
    in_word = np.append(can_start_word[data], False)
    in_word[text_offsets] = False

    is_boundary = np.append((data == ord(" ")) & in_word[1:], True)
    is_period = data == ord(".")
    is_boundary[1:-1] |= ((data >= ord("a")) & (data <= ord("z")))[:-1] & (
        is_period | (data == ord(","))
    )[1:]
    is_boundary[2:] |= is_period[:-1] & (data[1:] == ord("\n")) & in_word[2:]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_string(), len(piece_offsets) - 1, buffers
    ), np.searchsorted(piece_offsets, text_offsets)


def _offsets_and_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a newly built (unsliced) Arrow array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return offsets, np.frombuffer(data_buffer, np.uint8, offsets[-1])
