"""Tokenization with a `tokenizers` model, using a per-process cache of token IDs for each word."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wickline.llm.texts import (
    WHITESPACE,
    Texts,
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
)

MAX_CACHED_BYTES = 1 << 26
# Control bytes, plus the UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
_ALPHANUMERIC = bytes(value for value in range(128) if chr(value).isalnum())
_PUNCTUATION = b".,;:!?"
_WORDS_PER_CALL = 128
_CACHE_SCHEMA = pa.schema([("word", pa.large_binary()), ("ids", pa.list_(pa.uint32()))])


class CachedEncoder:
    """Caching encoder whose IDs exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges a word with the whitespace before the next word or
    with punctuation, so texts can be split at those boundaries and cached by word. Any other
    tokenizer encodes whole texts without the cache.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuttable = _is_plain_byte_level(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        self._unsafe_starts = _WHITESPACE_LEAD_BYTES + bytes(
            text[0] for text in tokens.values()
        )
        # A byte-level vocabulary represents each byte as one character.
        tokens = {
            token_id: text for text, token_id in self._tokenizer.get_vocab().items()
        } | tokens
        self._token_bytes = np.zeros(max(tokens) + 1, np.int64)
        self._token_bytes[list(tokens)] = list(map(len, tokens.values()))
        self._cache = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token IDs of each text."""
        if not self._cuttable:
            return pa.array(
                self._ask(texts.raw, texts.bounds), _CACHE_SCHEMA.field("ids").type
            )
        word_ends = texts.among(_ALPHANUMERIC)[:-1] & texts.among(_PUNCTUATION)[1:]
        words = texts.cut(texts.cuts(self._word_starts(texts)[1:] | word_ends))
        if self._cache.nbytes > MAX_CACHED_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            self._cache = self._cache[: len(self._cache) // 2]
        cache_rows = words.rows_in(self._cache["word"])
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._cache) + np.arange(len(misses))
        self._cache = pa.concat_tables(
            [self._cache, self._entries(words.vocabulary.take(misses))]
        )
        return words.spell_out(self._cache["ids"].take(cache_rows).combine_chunks())

    def _word_starts(self, texts: Texts) -> np.ndarray:
        starts = texts.among(WHITESPACE) & ~np.roll(
            texts.among(self._unsafe_starts), -1
        )
        starts[texts.bounds[texts.bounds > 0] - 1] = False
        return starts

    def _entries(self, new_words: pa.Array) -> pa.Table:
        """Build cache entries, concatenating words where the tokenizer is sure to split them."""
        words = Texts.of(new_words)
        is_batch_start = ~self._word_starts(words)[words.bounds[:-1]]
        is_batch_start[::_WORDS_PER_CALL] = True
        batch_ids = self._ask(words.raw, words.bounds[np.append(is_batch_start, True)])
        ids = np.fromiter(chain.from_iterable(batch_ids), np.uint32)
        bounds = np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), words.bounds)
        return pa.table([new_words, to_list_array(ids, bounds)], schema=_CACHE_SCHEMA)

    def _ask(self, raw: bytes, bounds: np.ndarray) -> list[list[int]]:
        texts = (
            text.decode(errors="replace")
            for text in to_binary_array(raw, bounds).to_pylist()
        )
        encode = self._tokenizer.encode_batch_fast
        return [encode([text], add_special_tokens=False)[0].ids for text in texts]


@lru_cache(maxsize=1)
def process_encoder(definition: str) -> CachedEncoder:
    """Return the encoder shared by all tasks in a worker process, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedEncoder(definition)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    for token in tokenizer.get_added_tokens_decoder().values():
        is_context_dependent = token.lstrip or token.rstrip or token.single_word
        if is_context_dependent or set(token.content.encode()) & set(
            WHITESPACE + _PUNCTUATION
        ):
            return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    return (
        config["type"] == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )
