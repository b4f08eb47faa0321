"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
from tokenizers import Tokenizer

from pulsemill.llm.texts import byte_view, split_words

# Ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4
_REMEMBERED_WORDS = 700_000
_REMEMBERED_LENGTH = 64
# Matches a run of Latin-1 letters and an optional suffix starting with an ASCII non-letter.
_WORD_SUFFIX_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]++)([!-~].*)?", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is shipped to executors, and the end-of-document token id.

    Set ``word_level`` for a tokenizer that folds case, drops whitespace and splits runs of letters
    from all other characters. Each distinct word is then tokenized once and cached, which gives
    the same ids as tokenizing every text at a fraction of the cost.
    """

    definition: str
    end_id: int
    word_level: bool = False

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, word_level: bool = False) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, word_level)

    def encoder(self) -> Callable[[pa.Array], list[bytes]]:
        """Return a function that encodes each text as packed token ids ending in ``end_id``.

        Create it once per task and reuse it.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        end_bytes = _pack_ids([self.end_id])
        if self.word_level:
            cache = _WordIdCache(tokenizer)
            return lambda texts: [ids + end_bytes for ids in cache.encode(texts)]
        return lambda texts: [
            _encode(tokenizer, text.as_py()) + end_bytes for text in texts
        ]


class _WordIdCache(dict):
    """A bounded cache of packed token ids per word, populated on first lookup."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letters = filter(_WORD_SUFFIX_PATTERN.fullmatch, map(chr, range(256)))
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.alphabet = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

    def __missing__(self, word: str) -> bytes:
        match = _WORD_SUFFIX_PATTERN.fullmatch(word)
        if match is None:
            ids = _encode(self.tokenizer, word)
        elif word != (letters := match[1].lower()):
            ids = self[letters] + self[match[2] or ""]
        else:
            tokens = self.model.tokenize(word.translate(self.alphabet))
            ids = _pack_ids([token.id for token in tokens])
        if len(word) <= _REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        words, offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        packed_ids = [
            self[word] for word in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        data, word_offsets = byte_view(
            pa.array(packed_ids, pa.large_binary()).take(dict_array.indices)
        )
        bounds = word_offsets[offsets].tolist()
        return [data[start:stop].tobytes() for start, stop in zip(bounds, bounds[1:])]


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
