"""Cutting texts into pieces that can be tokenized on their own, so that each is tokenized only once."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridlark.llm.ragged import (
    Ragged,
    to_string_list,
    from_binary,
    from_lists,
    merge_by_mask,
)

# Larger slices of text hold fewer distinct pieces per word.
PIECE_SLICE_BYTES = 2 * 2**20
# A run of Latin or Cyrillic letters, with the space before it.
PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ſЀ-ѿ]+$"

_TOKENIZER_BATCH_SIZE = 128


def _build_byte_table(members: Iterable[int]) -> bytes:
    chosen = set(members)
    return bytes(value in chosen for value in range(256))


# Brackets and bars are left out, since special tokens are written with them.
_PUNCTUATION = _build_byte_table(set(string.punctuation.encode()) - set(b"<>[]|_"))
_LETTERS = _build_byte_table(string.ascii_letters.encode())
# In UTF-8, the two bytes of accented Latin and of Cyrillic letters, leaving out the signs × and ÷.
_LETTER_LEAD_BYTES = _build_byte_table([0xC3, 0xC4, 0xC5, 0xD0, 0xD1])
_LETTER_CONTINUATION_BYTES = _build_byte_table(set(range(0x80, 0xC0)) - {0x97, 0xB7})
# Bytes that begin neither a special token nor, in UTF-8, any white space character.
_SAFE_BOUNDARY_BYTES = _build_byte_table(
    {*range(0x21, 0x7F), *range(0xC3, 0x100)} - {*b"<[", 0xE1, 0xE2, 0xE3}
)


class Pieces(NamedTuple):
    """The ``distinct`` pieces of some texts, and for each text the numbers of its pieces in order."""

    distinct: pa.Array
    texts: Ragged

    def assemble(self, encoded: pa.Array) -> pa.Array:
        """Given a binary value for each distinct piece, those of each text joined together."""
        return (
            from_binary(encoded.take(self.texts.values))
            .joined(self.texts.offsets)
            .to_binary()
        )


def split_into_pieces(texts: pa.Array) -> Pieces:
    """Cut texts where the usual byte-level split patterns are certain to end a pre-token.

    That is before the space, and around the line feed, that comes last before a word, and between
    a letter and punctuation. Nearly every piece is one pre-token, and none is part of one.
    """
    data, bounds = from_binary(texts)
    raw = data.tobytes()
    letter, lead, tail, punctuation, solid = (
        np.frombuffer(raw.translate(kind), bool)
        for kind in (
            _LETTERS,
            _LETTER_LEAD_BYTES,
            _LETTER_CONTINUATION_BYTES,
            _PUNCTUATION,
            _SAFE_BOUNDARY_BYTES,
        )
    )
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    word_follows = solid[1:] & ~cut[1:-1]
    line_feed = (data[:-1] == ord("\n")) & word_follows
    cut[:-2] |= (data[:-1] == ord(" ")) & word_follows | line_feed
    cut[1:-1] |= letter[:-1] & punctuation[1:] | line_feed
    cut[2:-1] |= lead[:-2] & tail[1:-1] & punctuation[2:]
    starts = np.flatnonzero(cut)
    return _dictionary_encode_pieces(
        Ragged(data, starts).to_binary(), np.searchsorted(starts, bounds)
    )


def _dictionary_encode_pieces(pieces: pa.Array, offsets: np.ndarray) -> Pieces:
    encoded = pieces.dictionary_encode()
    return Pieces(
        encoded.dictionary.cast(pa.large_string()),
        Ragged(encoded.indices.to_numpy(), offsets),
    )


class PieceTokenizer:
    """A tokenizer of the ``tokenizers`` library, given as its JSON text, applied piece by piece.

    A probe shows whether the tokenizer treats pieces independently. If it does not, as when it
    adds a space to the start of its input, each whole text is one piece. The probe also shows
    whether it ignores case and leading space, in which case pieces that differ only so are equal.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, on which the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.highest_id = max(vocabulary.values())
        self._word_ends = np.array(
            [
                vocabulary[token]
                for token in vocabulary
                if suffix and token.endswith(suffix)
            ]
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

        probe = "".join(
            f"It's {word}.  So,\n\n{word} of 12 e.g. (é)\nnew-line.\n"
            for word in ["word", *self._added]
        )
        pieces = split_into_pieces(pa.array([probe]))
        whole = self._encode_each([probe]).to_binary()

        def keeps_ids(distinct: pa.Array) -> bool:
            return (
                pieces.assemble(self._encode_each(to_string_list(distinct)).to_binary())
                == whole
            )

        self.cuts_texts = keeps_ids(pieces.distinct)
        self._folds = keeps_ids(pc.ascii_lower(pc.ascii_ltrim(pieces.distinct, " ")))

    def cut(self, texts: pa.Array) -> Pieces:
        """The pieces of some texts; null is the empty text."""
        if not self.cuts_texts:
            return _dictionary_encode_pieces(
                from_binary(texts).to_binary(), np.arange(len(texts) + 1)
            )
        pieces = split_into_pieces(texts)
        return (
            pieces._replace(distinct=self._folded(pieces.distinct))
            if self._folds
            else pieces
        )

    def encode(self, pieces: pa.Array) -> Ragged:
        """The ids of each piece, without begin or end tokens.

        If the vocabulary marks the ends of words, plain words are encoded many to a text and told
        apart by those marks, which halves the library's work.
        """
        if self.cuts_texts and len(self._word_ends):
            is_word = np.asarray(pc.match_substring_regex(pieces, PLAIN_WORD))
            words = to_string_list(pieces.filter(is_word))
            ids = self._encode_each(
                [" ".join(batch) for batch in _iter_batches(words)]
            ).values
            by_word = Ragged(
                ids, np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
            )
            if len(by_word.lengths) == len(words):
                others = self._encode_each(to_string_list(pieces.filter(~is_word)))
                return from_binary(
                    merge_by_mask(is_word, by_word.to_binary(), others.to_binary()),
                    "<u4",
                )
        return self._encode_each(to_string_list(pieces))

    def _encode_each(self, texts: list[str]) -> Ragged:
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in _iter_batches(texts)
        )
        return from_lists(
            encoding.ids for encodings in encoded for encoding in encodings
        )

    def _folded(self, pieces: pa.Array) -> pa.Array:
        """The pieces without leading space and, unless that might spell a special token, with A to Z in lower case."""
        trimmed = pc.ascii_ltrim(pieces, " ")
        lowered = pc.ascii_lower(trimmed)
        spelled = from_binary(lowered).values.tobytes()
        return (
            trimmed
            if any(token.lower().encode() in spelled for token in self._added)
            else lowered
        )


def _iter_batches(texts: list[str]) -> Iterable[list[str]]:
    return (
        texts[start : start + _TOKENIZER_BATCH_SIZE]
        for start in range(0, len(texts), _TOKENIZER_BATCH_SIZE)
    )
