"""Encoding Arrow arrays of texts with a tokenizer of the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfwise.llm.batches import CachedWordEncoder

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TEXTS_PER_CALL = 128
_WORDS_PER_TEXT = 64
_SEPARATOR = " ~"


class JsonTokenizer:
    """A tokenizer that neither truncates, pads nor adds special tokens."""

    def __init__(self, definition: str) -> None:
        # A task has one core; the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def largest_id(self) -> int:
        """The largest id that a text can be encoded to."""
        return max(self._tokenizer.get_vocab().values())

    def encoder(self, wordwise: bool) -> Callable[[pa.Array], pa.ListArray]:
        """A function from an array of texts to the lists of their ids."""
        if wordwise:
            return CachedWordEncoder(self._encode_words)
        return lambda texts: self._encode(texts.to_pylist())

    def _encode(self, texts: Sequence[str]) -> pa.ListArray:
        def call(some: Sequence[str]) -> pa.ListArray:
            encodings = self._tokenizer.encode_batch_fast(
                list(some), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

        return pa.chunked_array(
            map(call, _iter_chunks(texts, _TEXTS_PER_CALL)), _TOKEN_IDS_TYPE
        ).combine_chunks()

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        opens_word = np.array(
            [word[0] == " " and word[1:2].strip() != "" for word in words]
        )
        listed = np.array(words, object)
        parts = [
            self._encode(listed[~opens_word]),
            self._encode_joined(listed[opens_word]),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(opens_word, kind="stable"))
        )

    def _encode_joined(self, words: Sequence[str]) -> pa.ListArray:
        """Encode many words as one text with separators, since each text has a high fixed cost."""
        separator = self._encode([_SEPARATOR]).flatten().to_numpy()
        texts = [
            _SEPARATOR.join([*some, ""])
            for some in _iter_chunks(words, _WORDS_PER_TEXT)
        ]
        parts = []
        for some, encoded in zip(
            _iter_chunks(words, _WORDS_PER_TEXT), self._encode(texts)
        ):
            ids = encoded.values.to_numpy()
            ends = np.flatnonzero(ids == separator[0]) if len(separator) == 1 else []
            if len(ends) == len(some):
                offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
                parts.append(
                    pa.ListArray.from_arrays(offsets, ids[ids != separator[0]])
                )
            else:
                parts.append(self._encode(some))
        return pa.chunked_array(parts, _TOKEN_IDS_TYPE).combine_chunks()


def _iter_chunks(items: Sequence[str], length: int) -> Iterator[Sequence[str]]:
    return (items[at : at + length] for at in range(0, len(items), length))
