"""Encode texts as token IDs using a Hugging Face ``tokenizers`` tokenizer file."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Word cache capacity; uses about 40 MB per worker.
REMEMBERED_WORDS = 900_000
WORD_BATCH_SIZE = 2_000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_PROBE_TEXT = " It's  12 o'clock,\tnaïve\nfriend ! "
# Non-combining Latin, Greek and Cyrillic letters, and common trailing punctuation.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Encoder that tokenizes whole texts, which is correct for any tokenizer."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, treating nulls as empty."""
        ids = pa.array(
            [self._ids(text or "") for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class PlainWordEncoder:
    """Fast path that passes plain alphabetic words directly to the tokenizer's model.

    This skips the slower normalizer and pre-tokenizer, which for such words only map each letter
    and split off trailing punctuation. Each letter and punctuation mark is probed once, and any
    that behaves differently is excluded from the fast path. The fast path is disabled entirely if
    an added token could occur inside a plain word.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode: Callable[[str], list[int]]
    ) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._encode = encode
        self._encode_signs = lru_cache(maxsize=1024)(encode)
        self._signs = "".join(
            s for s in _TRAILING_PUNCTUATION if self._pieces(f"a{s}") == ["a", s]
        )
        self._spellings = {}
        for letter in _LETTERS:
            normalized = "".join(self._pieces(letter))
            if normalized and self._pieces(f"{letter}a{letter}") == [
                f"{normalized}a{normalized}"
            ]:
                self._spellings[ord(letter)] = normalized
        self._letters = set(map(chr, self._spellings))
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            self._letters.issuperset(token.content.rstrip(self._signs))
            for token in added_tokens
        ):
            self._letters = set()

    def ids(self, word: str) -> list[int]:
        """Return a word's token IDs, falling back to ``encode`` if it is not a plain word."""
        stem = word.rstrip(self._signs)
        if not stem or not self._letters.issuperset(stem):
            return self._encode(word)
        ids = [
            token.id for token in self._model.tokenize(stem.translate(self._spellings))
        ]
        return ids if stem == word else ids + self._encode_signs(word[len(stem) :])

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class CachingWordEncoder(TextEncoder):
    """Encoder that caches token IDs per distinct word, making it several times faster.

    Output matches ``TextEncoder`` if the tokenizer discards whitespace and never merges across it.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        if self._ids(_PROBE_TEXT) != [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]:
            raise ValueError(
                "This tokenizer encodes white space, so it cannot work word by word."
            )
        self._plain = PlainWordEncoder(self._tokenizer, self._ids)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        dict_encoded = word_lists.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        pa.default_memory_pool().release_unused()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the token IDs of distinct words, encoding and caching any cache misses."""
        # Probe the input words with the cached words, so the hash table is built on the small side.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        words = pa.concat_arrays([self._words, new_words])
        word_ids = pa.concat_arrays([self._word_ids, *self._learn(new_words)])

        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        cache_size = (
            len(words) if len(words) <= REMEMBERED_WORDS else REMEMBERED_WORDS // 2
        )
        self._words, self._word_ids = words[:cache_size], word_ids[:cache_size]
        return word_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> list[pa.Array]:
        batches = (
            words[i : i + WORD_BATCH_SIZE]
            for i in range(0, len(words), WORD_BATCH_SIZE)
        )
        return [
            pa.array([*map(self._plain.ids, batch.to_pylist())], _TOKEN_IDS_TYPE)
            for batch in batches
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str, by_word: bool) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return CachingWordEncoder(definition) if by_word else TextEncoder(definition)
