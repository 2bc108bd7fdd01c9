"""Tests that token files round-trip the exact IDs the tokenizer produces for each full text."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbtime.llm import pfor, queries, tokenizing
from kerbtime.llm.arrays import lengths_to_offsets
from kerbtime.llm.corpus import read_table
from kerbtime.llm.token_files import ShardReader, read_tokens, write_tokens
from kerbtime.llm.tokenizing import CachingWordEncoder
from tests.llm.support import collect_by_id, with_conflicting_columns, documents, prose
from tests.support.sessions import inject_first_attempt_failure

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZ9 .'sΣİe\u0301\t\n\x0b\x1c\x85\xa0\u2003漢😀\x00",
    "<|endoftext|>",
    "'re",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoders():
    definition = Path(tokenizer_path(BY_WORD)).read_text(encoding="utf-8")
    return tokenizing.TextEncoder(definition), CachingWordEncoder(definition)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**32 - 1) | st.integers(0, 9), st.integers(1, 90))
    ),
    st.sampled_from([1, 50, 95, 100]),
)
def test_pfor_blocks_round_trip(runs, percentile):
    values = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    encoded, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(encoded, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_block_has_expected_byte_layout():
    values = np.array([1000, 1001] * 128)
    values[6] = 1000 + 0x20202
    header = bytes([0xE8, 3, 0, 0, 1, 1, 3])
    bit_plane = bytes([0b10101010] * 32)
    assert pfor.encode(values)[0] == header + bit_plane + bytes([6]) + bytes([1, 1, 1])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    expected, actual = (
        encoder.encode(pa.array(["", *texts])[1:]) for encoder in encoders
    )
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 30)
    for seed in (1, 2, 1, 3, 2):
        expected, actual = (
            encoder.encode(pa.array([prose(25, seed)])) for encoder in encoders
        )
        assert actual[0].tolist() == expected[0].tolist()


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        CachingWordEncoder(Path(tokenizer_path(BY_BYTE)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_edge_case_rows_round_trip_despite_task_failures(spark, tmp_path, name):
    texts = {
        -5: None,
        0: "",
        3: prose(90_000, 1),
        4: "".join(EDGE_CASE_FRAGMENTS),
        2**62: "z",
    }
    texts |= {doc_id: prose(doc_id, doc_id) for doc_id in range(10, 60)}
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (2**62, "a"), (0, ""), (None, "lost")])
    )
    output_dir = str(tmp_path / "with blank")
    options = {"by_word": name == BY_WORD, "shard_tokens": 1000}
    write_tokens(
        inject_first_attempt_failure(docs),
        output_dir,
        tokenizer_path(name),
        2,
        **options,
    )

    rows = read_tokens(spark, output_dir).orderBy("start").collect()
    expected = reference_token_ids(name, [texts[doc_id] for doc_id in sorted(texts)])
    assert [row.doc_id for row in rows] == sorted(texts)
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start for row in rows] == lengths_to_offsets([*map(len, expected)])[
        :-1
    ].tolist()


def test_shard_reader_reads_arbitrary_ranges_without_spark(spark, tmp_path):
    text = prose(2000, 1)
    output_dir = tmp_path / "tokens"
    write_tokens(
        documents(spark, [(1, text)]), str(output_dir), tokenizer_path(BY_WORD), 2
    )
    (expected,), (shard_path,) = reference_token_ids(BY_WORD, [text]), output_dir.glob(
        "*.tokens"
    )
    reader = ShardReader(pa.BufferReader(shard_path.read_bytes()))
    for start, stop in [(0, 1), (255, 257), (512, 768), (700, len(expected))]:
        assert reader.tokens(start, stop).tolist() == expected[start:stop]
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(shard_path.read_bytes()[:-1]))


def test_writes_empty_corpus_and_refuses_to_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path / "tokens"), tokenizer_path(BY_WORD), 2
    write_tokens(*args)
    assert read_tokens(spark, args[1]).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(*args)


def test_sample_corpus_checksums_match_reference(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    actual = collect_by_id(queries.token_checksums(spark, data_dir))
    start = 0
    for doc, ids in zip(
        docs, reference_token_ids(BY_WORD, [doc.text for doc in docs]), strict=True
    ):
        assert actual[doc.doc_id][1:] == (
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        start += len(ids)
