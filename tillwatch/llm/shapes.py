"""Tokenize texts and extract word shape features such as ``Xxxx`` or ``ddd-dddd``."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import JoinedTexts, strings_from_offsets

# Context words that often appear next to PII, grouped by category.
CUE_WORDS = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "madame",
        "monsieur",
        "sra",
    ),
    "street": ("street", "avenue", "road", "lane", "boulevard", "drive", "ave", "blvd"),
    "phone": ("phone", "tel", "telephone", "telefon", "mobile", "fax", "call"),
    "card": ("card", "visa", "mastercard", "amex"),
    "number": ("version", "release", "isbn", "order", "invoice", "page", "section"),
}

_JOINERS = ".-_@+%'"
_FLAG_OF_BYTE = np.zeros(128, np.uint8)
_FLAG_OF_BYTE[list(b"Xxd")], _FLAG_OF_BYTE[list(_JOINERS.encode())] = 1, 2


class Tokens:
    """A tokenized batch of texts, with ``starts``, ``ends`` and ``types`` for each token.

    A token is either an alphanumeric run, which may contain single joiners such as "." or "@", or
    any other single non-whitespace character. Offsets are relative to the ``joined`` texts.
    ``lengths`` holds the token count of each text and ``traits`` the features of each token type.
    """

    def __init__(self, texts: Sequence[str]):
        self.joined = JoinedTexts(texts)
        char_shapes = self.joined.translated(_char_shape, np.uint8)
        flags = _FLAG_OF_BYTE[char_shapes]
        in_word = flags == 1
        in_word[1:-1] |= (flags[1:-1] == 2) & in_word[:-2] & in_word[2:]
        is_continuation = np.append(False, in_word[1:] & in_word[:-1])
        is_visible = char_shapes != ord(" ")
        self.starts = np.flatnonzero(is_visible & ~is_continuation)
        self.ends = np.flatnonzero(is_visible[:-1] & ~is_continuation[1:]) + 1
        self.lengths = np.diff(np.searchsorted(self.starts, self.joined.starts))

        offsets = np.append(self.starts, len(char_shapes))
        token_shapes = strings_from_offsets(char_shapes, offsets).dictionary_encode()
        cue_kinds = ["", *CUE_WORDS]
        codes = token_shapes.indices.to_numpy().astype(np.intp) * len(
            cue_kinds
        ) + self._cues(offsets)
        is_present = np.bincount(codes) > 0
        self.types = (np.cumsum(is_present) - 1)[codes]
        shape_vocab = token_shapes.dictionary.to_pylist()
        id_pairs = (divmod(code, len(cue_kinds)) for code in np.flatnonzero(is_present))
        self.traits = [
            _shape_features(shape_vocab[shape_id].rstrip(), cue_kinds[cue_id])
            for shape_id, cue_id in id_pairs
        ]

    def _cues(self, offsets: np.ndarray) -> np.ndarray:
        """Return each token's 1-based cue category index, or 0 if it is not a cue word."""
        lowercased = pc.ascii_rtrim(
            strings_from_offsets(self.joined.translated(_lower, np.uint8), offsets), " "
        )
        cue_ids = {
            word: cue_id
            for cue_id, words in enumerate(CUE_WORDS.values(), 1)
            for word in words
        }
        word_indices = pc.index_in(
            lowercased, pa.array(list(cue_ids), pa.large_string())
        ).fill_null(-1)
        return np.array([*cue_ids.values(), 0])[word_indices.to_numpy()]


def _shape_features(shape: str, cue: str) -> tuple[str, str, str, str]:
    """Return the shape with and without digit counts, its character classes and its cue feature."""
    detailed_shape = re.sub(r"([Xx])\1+", r"\1\1", shape)
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    char_classes = "@" if "@" in shape else "".join(sorted(set(short_shape)))
    return detailed_shape, short_shape, char_classes, cue and f"{cue} {short_shape}"


def _char_shape(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    return "d" if character.isdigit() else _lower(character)


def _lower(character: str) -> str:
    if character.isspace():
        return " "
    return character.lower() if character.isascii() else "?"
