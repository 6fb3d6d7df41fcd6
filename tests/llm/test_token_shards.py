"""Test token shard contents, indexing and tokenization."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordergauge.llm import packing, tokenizing
from ordergauge.llm.perfect_hash import PerfectHash
from ordergauge.llm.queries import stored_token_ids
from ordergauge.llm.token_shards import DEFAULT_TOKENIZER, TokenShards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    generate_fuzz_rows,
    pack_token_ids,
    read_stored_rows,
    vocabulary_path,
)
from tests.support.compare import assert_same_rows


def encode_with_reference(texts, definition, end_id):
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, end_id]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def read_tokenizer_definition(name):
    return Path(vocabulary_path(name)).read_bytes()


def expected_documents(rows, end_id=0):
    texts = get_texts_by_id(rows)
    encoded_docs = encode_with_reference(
        list(texts.values()), read_tokenizer_definition(DEFAULT_TOKENIZER), end_id
    )
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for doc_id, ids, offset in zip(texts, encoded_docs, offsets, strict=False)
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, packing.DEFAULT_TOKENIZER])
def test_segmented_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_SEGMENTS", 1000)
    texts = list(get_texts_by_id(EDGE_CASE_ROWS + generate_fuzz_rows()).values())
    definition = read_tokenizer_definition(name)
    expected = [
        pack_token_ids(ids) for ids in encode_with_reference(texts, definition, 7)
    ]
    for _ in range(2):
        for batch_slice in (slice(0, 1500), slice(1500, None)):
            actual = tokenizing.encode_documents(
                pa.array(texts[batch_slice]), definition, 7
            )
            assert actual.to_pylist() == expected[batch_slice]


def test_context_dependent_tokenizer_falls_back_to_full_text():
    config = json.loads(read_tokenizer_definition(DEFAULT_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["one,two\nthree"]
    definition = json.dumps(config).encode()
    actual = tokenizing.encode_documents(pa.array(texts), definition, 0).to_pylist()
    assert actual == [
        pack_token_ids(ids) for ids in encode_with_reference(texts, definition, 0)
    ]


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_shards_preserve_token_order_and_support_index_lookup(
    spark, settings, tmp_path, end_id, id_type
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(spark, EDGE_CASE_ROWS)
    location = tmp_path / "token ids"
    write_shards(docs, str(location), end_id=end_id, keys_per_part=4)
    shards = TokenShards(spark, str(location))
    expected = expected_documents(EDGE_CASE_ROWS, end_id)
    assert_same_rows(shards.fetch(docs), expected)

    shard_files = shards.shard_files().orderBy("shard").collect()
    token_stream = np.concatenate(
        [np.fromfile(location / row.file, id_type) for row in shard_files]
    )
    assert len(shard_files) > 1 and pack_token_ids(token_stream) == b"".join(
        row[-1] for row in expected
    )

    lookup_rows = [(row[0], "") for row in expected[::2]] + [
        (n, "") for n in range(2000, 2500)
    ]
    assert_same_rows(shards.fetch(documents(spark, lookup_rows)), expected[::2])


def test_sample_documents_match_reference(spark, sample_dir):
    expected = [
        (*r[:3], zlib.crc32(r[3]))
        for r in expected_documents(read_stored_rows(sample_dir))
    ]
    assert_same_rows(stored_token_ids(spark, sample_dir), expected)


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    shards = write_shards(documents(spark, []), str(tmp_path / "ids"))
    assert shards.fetch(documents(spark, [(1, "")])).isEmpty()
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), str(tmp_path / "ids"))


@settings(deadline=None, database=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1)))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    keys = np.array(list(keys), np.int64)
    perfect_hash = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes())
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))


def test_perfect_hash_uses_under_four_bits_per_key():
    keys = np.arange(100_000)
    perfect_hash = PerfectHash.of(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), keys)
    assert 8 * len(perfect_hash.to_bytes()) < 4 * len(keys)
    with pytest.raises(ValueError):
        PerfectHash.of(np.array([1, 1]))
