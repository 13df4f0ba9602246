"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from termgrid.llm.arrays import sizes_to_offsets, split_words, to_lists

# Bytes of text encoded per batch, and the maximum number of stems whose token ids each task caches.
BATCH_BYTES = 6 * 2**20
STEM_CACHE_SIZE = 400_000

# A plain word is a stem of Latin-1 letters, optionally followed by ASCII punctuation.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = string.punctuation
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[[:punct:]]*$"

# Encoded both word by word and whole, to check that a vocabulary tokenizes words and punctuation independently of context.
PROBE_TEXT = f" The  cat's\tmat,\n\nof the {LETTERS}. (12) a{PUNCTUATION} " + " ".join(
    f"É{mark}" for mark in PUNCTUATION
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, which are shipped to executors, and the end-of-document token id."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def load(cls, filename: str, end_id: int, directory: str | None = None) -> Self:
        """Load ``filename`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        return cls(
            definition,
            end_id,
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1,
        )

    @property
    def narrowest_type(self) -> str:
        """The ``array`` and NumPy type code of the smallest unsigned type that fits every token id."""
        return "H" if self.size <= 2**16 else "I"


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by the end-of-document id.

    The library spends most of its time normalising and splitting repeated words. If the vocabulary
    ignores whitespace and case, each distinct word in a batch is therefore encoded once, and the
    stem of a plain word is passed directly to the library's subword model. Any other vocabulary
    falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary, id_type: str):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._end = array(id_type, [vocabulary.end_id]).tobytes()
        self._stems: dict[str, bytes] = {}
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in LETTERS.lower()
        }
        self._by_word = self._encode_by_word(
            pa.array([PROBE_TEXT])
        ).to_pylist() == self._encode_whole([PROBE_TEXT])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value of packed token ids per text."""
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else _encode_distinct(texts, self._encode_whole)
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _as_the_model_sees(self, letter: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        word_counts, words = split_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(distinct_words, PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct_words, PUNCTUATION)), ""
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(distinct_words, LETTERS), distinct_words
        )
        ids = pc.binary_join_element_wise(
            _encode_distinct(stems, self._encode_stems),
            _encode_distinct(remainders, self._encode_whole),
            b"",
        )
        return pc.binary_join(
            to_lists(ids.take(dict_encoded.indices), sizes_to_offsets(word_counts)), b""
        )

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        cache = self._stems
        tokenize = self._tokenizer.model.tokenize
        id_type = self._id_type

        def encode_and_cache(stem: str) -> bytes:
            model_input = stem if stem.isascii() else stem.translate(self._spelling)
            ids = array(
                id_type, [token.id for token in tokenize(model_input)]
            ).tobytes()
            if len(cache) < STEM_CACHE_SIZE:
                cache[stem] = ids
            return ids

        return [cache.get(stem) or encode_and_cache(stem) for stem in stems]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            array(self._id_type, encode(text, add_special_tokens=False).ids).tobytes()
            for text in texts
        ]


def _encode_distinct(
    texts: pa.Array, encode: Callable[[list[str]], list[bytes]]
) -> pa.Array:
    dict_encoded = texts.dictionary_encode()
    return pa.array(
        encode(dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()),
        pa.binary(),
    ).take(dict_encoded.indices)
