"""Tests that per-word encoding produces the same token IDs as encoding the full text."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from kerbtime.llm.tokenizing import TextEncoder, CachingWordEncoder

# Synthetic fragments: combining marks, irregular case mappings, contractions and special tokens.
FRAGMENTS = [
    *"abJIİıßẞΣςǅéÉñя한字7.,;:!?-'",
    *(
        "\u030c",
        "\u0307",
        "\u00a0",
        "'s",
        "'LL",
        "the",
        "ab",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
    *" " * 8,
]


def assert_same_ids(definition, texts):
    texts = pa.array(texts)
    expected = TextEncoder(definition).encode(texts)
    actual = CachingWordEncoder(definition).encode(texts)
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]


def make_random_texts(fragments):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )


def test_ids_match_for_each_character_at_each_word_position(definition):
    characters = [*map(chr, range(0x600))]
    assert_same_ids(definition, [f"{c} {c}a A{c}b a{c}. {c}{c}?!" for c in characters])
    assert_same_ids(definition, make_random_texts(characters + [" "] * 500))


def test_ids_match_for_adjacent_edge_case_fragments(definition):
    assert_same_ids(definition, make_random_texts(FRAGMENTS))


@pytest.mark.parametrize("added", ["ab", "b.", "!?"])
def test_ids_match_for_added_token_within_word(definition, added):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_tokens([added])
    assert_same_ids(tokenizer.to_str(), make_random_texts(FRAGMENTS))


@pytest.mark.parametrize(
    ("normalizer", "splitter"),
    [
        (normalizers.BertNormalizer(), pre_tokenizers.BertPreTokenizer()),
        (None, pre_tokenizers.WhitespaceSplit()),
    ],
)
def test_ids_match_for_wordpiece_tokenizers(normalizer, splitter):
    vocab = [
        "[UNK]",
        *(prefix + char for prefix in ("", "##") for char in "abeijJIéthn.,!"),
    ]
    tokenizer = Tokenizer(models.WordPiece({token: n for n, token in enumerate(vocab)}))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizer, splitter
    assert_same_ids(tokenizer.to_str(), make_random_texts(FRAGMENTS))
