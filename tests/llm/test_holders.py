"""Tests that each entry gets the same per-key totals regardless of block partitioning."""

import numpy as np
import pytest

from kerbtime.llm.holders import KEYS_PER_BLOCK, map_with_key_totals, build_records

RECORD_DTYPE = np.dtype([("key", "<i8"), ("weight", "?")])


@pytest.mark.parametrize("n_keys", [0, 40 * KEYS_PER_BLOCK])
def test_every_entry_gets_count_and_first_occurrence_of_its_key(spark, n_keys):
    rng = np.random.default_rng(1)
    keys = np.append(rng.integers(-(2**63), 2**63, 200), [-(2**63), 0, 2**63 - 1])
    keys_by_piece = {
        (doc_id, piece): rng.choice(keys, rng.integers(20))
        for doc_id in (-(2**63), *range(-9, 9), 2**63 - 1)
        for piece in range(3)
    }
    rows = [
        (*ids, build_records(RECORD_DTYPE, key=piece_keys, weight=1).tobytes())
        for ids, piece_keys in keys_by_piece.items()
    ]
    pieces = spark.createDataFrame(rows, "doc_id long, piece long, entries binary")

    def extract_totals(block):
        fields = {name: block.totals[name] for name in ("weight", "doc_id", "piece")}
        return {"key": block.entries["key"], **fields}

    schema = "key long, weight long, doc_id long, piece long"
    actual = map_with_key_totals(
        pieces, RECORD_DTYPE, n_keys, extract_totals, schema
    ).collect()
    occurrences_by_key = {}
    for ids, piece_keys in keys_by_piece.items():
        for key in piece_keys.tolist():
            occurrences_by_key.setdefault(key, []).append(ids)
    expected = [
        (key, len(occurrences), *min(occurrences))
        for key, occurrences in occurrences_by_key.items()
        for _ in occurrences
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
