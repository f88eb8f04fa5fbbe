"""Encode texts as token IDs using a tokenizer file in the ``tokenizers`` library's JSON format."""

import os
from collections.abc import Callable
from itertools import chain, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from linemine.llm import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 14
_WORDS_PER_CHUNK = 64
_MARKER, _LETTER_MARKER = " \a ", " 0 "
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_WORDS = (
    "a",
    "Word's",
    "'t",
    "42",
    "(é).",
    "\u0301",
    "語",
    "The",
    "Élan,",
    "ETC.",
    "café.",
)
_PROBE_WHITESPACE = (" ", "  ", "\t\v\f", "\r\n\n")


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace and call ``encode`` on their distinct words."""
    split = pc.ascii_split_whitespace(texts)
    word_offsets = split.offsets
    dict_encoded = split.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    starts = arrays.sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    batch_offsets = arrays.run_offsets(starts // _BYTES_PER_CALL)
    ids, sizes = [np.empty(0, TOKEN_ID_DTYPE)], []
    for start, end in zip(batch_offsets[:-1], batch_offsets[1:]):
        batch = texts[start:end].to_pylist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE))
        sizes.extend(map(len, id_lists))
    return arrays.to_list_array(
        np.concatenate(ids), arrays.sizes_to_offsets(np.array(sizes, np.int64))
    )


def _encode_words_in_chunks(
    tokenizer: Tokenizer, separator: str, words: pa.Array
) -> pa.ListArray:
    """Encode words in chunks joined by ``separator`` to amortize the per-text overhead."""
    separator_ids = tokenizer.encode(separator, add_special_tokens=False).ids
    delimited = pc.binary_join_element_wise(words, "", separator)
    chunk_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CHUNK), len(words))
    chunks = pc.binary_join(arrays.to_list_array(delimited, chunk_offsets), "")
    ids = _encode_texts(tokenizer, chunks).values.to_numpy()
    ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(ends) != len(words):
        return _encode_texts(tokenizer, words)
    return arrays.to_list_array(
        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
    )


def _build_lowercase_tokenizer(
    tokenizer: Tokenizer, added_tokens: list[str]
) -> Tokenizer:
    """Return a model-only tokenizer if preprocessing leaves a-z words as is, else the original."""
    model_only = Tokenizer(tokenizer.model)
    model_only.pre_tokenizer = WhitespaceSplit()
    pairs = [*map("".join, product(ascii_lowercase, repeat=2))]
    probes = pa.array([*ascii_lowercase, *pairs, "".join(pairs)])
    is_equivalent = _encode_texts(model_only, probes).equals(
        _encode_texts(tokenizer, probes)
    )
    return (
        model_only
        if is_equivalent and not any(map(str.isalpha, added_tokens))
        else tokenizer
    )


class Encoder:
    """Encode each text as a list of token IDs, without adding special tokens.

    Many tokenizers drop whitespace and never merge across it, and some also ignore case and split
    a trailing period or comma from a word. The encoder probes the tokenizer for these properties.
    If they hold, it encodes each distinct word once and stores the result in a size-bounded cache,
    which is several times faster and gives the same IDs. Otherwise it encodes whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._for_letters = _build_lowercase_tokenizer(self._tokenizer, added_tokens)
        probes = pa.array(
            [
                *added_tokens,
                *map("".join, product(*[_PROBE_WHITESPACE, _PROBE_WORDS] * 2)),
            ]
        )
        expected = self.whole_texts(probes)
        strategies = Encoder.bare_words, Encoder.words, Encoder.whole_texts
        self.way = next(
            strategy
            for strategy in strategies
            if strategy(self, probes).equals(expected)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.way(self, texts)

    def whole_texts(self, texts: pa.Array) -> pa.ListArray:
        return _encode_texts(self._tokenizer, texts)

    def words(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_word(texts, self._remembered)

    def bare_words(self, texts: pa.Array) -> pa.ListArray:
        def encode(words: pa.Array) -> pa.ListArray:
            normalized = pc.ascii_lower(words)
            normalized = pc.replace_substring(
                pc.replace_substring(normalized, ".", " ."), ",", " ,"
            )
            return self.words(
                pc.if_else(
                    pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
                    normalized,
                    words,
                )
            )

        return _encode_by_word(texts, encode)

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = self.whole_texts(self._known)

    def _remembered(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words, encoding only the cache misses."""
        if self._known.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        matches = arrays.lookup_indices(distinct_words, self._known)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_lowercase = np.asarray(
            pc.match_substring_regex(distinct_words.take(misses), "^[a-z]+$"), bool
        )
        miss_groups = misses[is_lowercase], misses[~is_lowercase]
        cache_indices[np.concatenate(miss_groups)] = len(self._known) + np.arange(
            len(misses)
        )
        lowercase, others = (
            distinct_words.take(group).cast(pa.string()) for group in miss_groups
        )
        lowercase_ids = _encode_words_in_chunks(
            self._for_letters, _LETTER_MARKER, lowercase
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                lowercase_ids,
                _encode_words_in_chunks(self._tokenizer, _MARKER, others),
            ]
        )
        self._known = pa.concat_arrays([self._known, lowercase, others])
        return self._ids.take(cache_indices)


def max_token_id(tokenizer_file: str) -> int:
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values())


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Broadcast the tokenizer and return an encode function, so tasks need no access to the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        # Workers keep broadcast values between tasks, so the encoder's cache is reused too.
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"].encode(texts)

    return encode
