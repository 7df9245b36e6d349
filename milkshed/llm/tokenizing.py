"""Batch encoding of texts into token ids with a tokenizer from the ``tokenizers`` library."""

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from milkshed.llm.texts import (
    buffers,
    from_buffers,
    lower_ascii,
    sizes_to_offsets,
    split_words,
)

MAX_CACHE_BYTES = 48 << 20

# Synthetic texts covering the edge cases where per-word encoding could differ from full-text encoding.
_PROBE_TEXTS = [
    "The quick,  brown FOX's den;\tit'LL do...\r\nWon't it? x=1+22 (a_b) e.g.'s A1b2 !'t unbelievably",
    " \u00c9t\u00e9 Stra\u00dfe e\u0301 \u0301a \u03a3\u039f\u03a3 \u4e2d\u6587",
    "no\u00a0break \U0001f600! \x00 \x0b\x0c ",
]


class TextEncoder:
    """Encodes full texts without adding special tokens, matching the tokenizer's own output exactly.

    If a probe shows that the tokenizer ignores whitespace and ASCII case and splits words at punctuation,
    each distinct word is encoded once and cached, which is many times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = pa.array([], pa.binary())
        self._ids = _to_list_array([])

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def goes_by_words(self) -> bool:
        probe = pa.array(_PROBE_TEXTS).cast(pa.binary())
        return self._by_words(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        if not self.goes_by_words:
            return self._whole(texts)
        # Added tokens are matched first and can span words, so texts containing one bypass per-word encoding.
        has_added_token = np.zeros(len(texts), bool)
        if patterns := [
            rf"\Q{token.content}\E"
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]:
            has_added_token = np.asarray(
                pc.match_substring_regex(
                    texts.view(pa.string()), "|".join(patterns), ignore_case=True
                )
            )
        if not has_added_token.any():
            return self._by_words(texts)
        encoded = pa.concat_arrays(
            [
                self._by_words(texts.filter(~has_added_token)),
                self._whole(texts.filter(has_added_token)),
            ]
        )
        return encoded.take(np.argsort(np.argsort(has_added_token, kind="stable")))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        return _to_list_array([self._encode_one(text) for text in texts.to_pylist()])

    def _encode_one(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(_insert_spaces_after_letters(lower_ascii(texts)))
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        tokenize = self.tokenizer.model.tokenize
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        # Words of lowercase ASCII letters reach the tokenizer's model unchanged, so call the model directly.
        new_ids = [
            (
                [token.id for token in tokenize(word.decode())]
                if word.isalpha()
                else self._encode_one(word)
            )
            for word in new_words.to_pylist()
        ]
        words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays([self._ids, _to_list_array(new_ids)])
        if words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = words, ids
        return ids.take(cache_indices)


def _to_list_array(lists: list[list[int]]) -> pa.ListArray:
    offsets = sizes_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(lists), np.uint32, offsets[-1])
    )


def _insert_spaces_after_letters(texts: pa.Array) -> pa.Array:
    """Insert a space wherever a lowercase ASCII letter is followed by ASCII punctuation or a digit."""
    data, offsets = buffers(texts)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    split_points = (
        np.flatnonzero(
            is_letter[:-1] & ((data > ord(" ")) & (data < 127) & ~is_letter)[1:]
        )
        + 1
    )
    return from_buffers(
        np.insert(data, split_points, ord(" ")),
        offsets + split_points.searchsorted(offsets),
    )
