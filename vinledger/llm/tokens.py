"""Turns texts into token ids inside a task, with a vocabulary of the `tokenizers` library."""

import os
import string
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vinledger.llm.batches import offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_WORD_BATCH_SIZE = 200
_OTHER, _BLANK, _LETTER, _STOP = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _BLANK
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b'.,;:!?")#$%&*')] = _STOP


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, and the id that ends each document.

    `by_word` declares that the tokenizer drops white space and never joins a letter with the
    punctuation after it. Each distinct word is then encoded only once, which gives the same ids
    several times faster.
    """

    definition: str
    end_id: int = 0
    by_word: bool = False

    @classmethod
    def load(cls, name: str, folder: str | None = None, **options) -> "Vocabulary":
        """Read a file, by default from the folder `TOKENIZER_DIR`. Executors need no copy of it."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), **options)


class Encoder:
    """Encodes the texts of one task, remembering a bounded number of words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        known = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(known.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [n for token, n in known.items() if token.endswith(suffix)]
            ] = True
        self._forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text in UTF-8, with the end id but no other token added."""
        if self._vocabulary.by_word:
            encoded = self._encode_by_word(texts)
        else:
            encoded = (
                self._tokenizer.encode(
                    text.decode(errors="replace"), add_special_tokens=False
                ).ids
                for text in texts
            )
        end = np.array([self._vocabulary.end_id], TOKEN_ID_DTYPE)
        return [
            np.concatenate([np.asarray(ids, TOKEN_ID_DTYPE), end]) for ids in encoded
        ]

    def _encode_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        words, first_words = _split_words(texts)
        coded = words.dictionary_encode()
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        places = (
            pc.index_in(coded.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        (unknown,) = np.nonzero(places < 0)
        fresh = [
            word.decode(errors="replace")
            for word in coded.dictionary.take(unknown).tolist()
        ]
        unknown = unknown[np.argsort([word.isalpha() for word in fresh], kind="stable")]
        places[unknown] = len(self._words) + np.arange(len(unknown))
        self._words = pa.concat_arrays([self._words, coded.dictionary.take(unknown)])
        self._learn(sorted(fresh, key=str.isalpha))
        ids = self._ids.take(places).take(coded.indices)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[first_words[1:]])

    def _learn(self, words: list[str]) -> None:
        learnt = [self._encode_words(some) for some in batched(words, _WORD_BATCH_SIZE)]
        self._ids = pa.concat_arrays([self._ids, *learnt])

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        """Words of letters are told apart by their closing tokens, which saves tracking offsets."""
        if all(map(str.isalpha, words)):
            joined = " ".join(words)
            (found,) = self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            ids = np.array(found.ids, np.uint32)
            (ends,) = self._ends_word[ids].nonzero()
            if len(ends) == len(words):
                return pa.LargeListArray.from_arrays(np.append(0, ends + 1), ids)
        found = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(found.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(bounds, np.array(found.ids, np.uint32))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words, apart from the punctuation behind them, and the place of each text's first."""
    joined = b" " + b" ".join(texts)
    classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    before, own = classes[:-1], classes[1:]
    filled = own != _BLANK
    begins = filled & (before == _BLANK) | (own == _STOP) & (before == _LETTER)
    letters = np.frombuffer(joined, np.uint8)[1:][filled]
    bounds = np.append(np.flatnonzero(begins[filled]), len(letters))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    text_starts = offsets([len(text) + 1 for text in texts])[:-1]
    return words, np.searchsorted(np.flatnonzero(begins), text_starts)
