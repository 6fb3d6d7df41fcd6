"""Byte-level BPE encoding and decoding using a ``.tiktoken`` ranks file."""

import base64
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_binary_rows,
)
from ordergauge.llm.corpus import select_id_and_text
from ordergauge.llm.merge_trees import NO_TOKEN, merge_pairs
from ordergauge.llm.tasks import map_column, broadcast_vocabulary
from ordergauge.llm.tokenizing import TOKEN_ID_DTYPE, Encode, SegmentCache

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern that the default ranks were built for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode(
    docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids`` (little-endian uint32 token ids).

    Each match of ``pattern`` is encoded independently, with no special tokens. Among pairs of
    equal rank, the leftmost merges first. Null or empty text produces no tokens. Duplicate rows
    and rows with a null ``doc_id`` are encoded normally. Text is never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path, DEFAULT_RANKS)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_load_encoder(ranks.value, pattern)(texts)]

    return map_column(select_id_and_text(docs), "text", encode_batch, "ids binary")


def decode(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Replace ``ids`` with a ``decoded`` column of token bytes, keeping all other columns.

    Null decodes to empty bytes. An out-of-vocabulary token id raises an error.
    """
    ranks = broadcast_vocabulary(encoded_df.sparkSession, ranks_path, DEFAULT_RANKS)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        data, offsets = to_bytes_and_offsets(ids)
        token_bytes = _load_token_bytes(ranks.value).take(data.view(TOKEN_ID_DTYPE))
        if token_bytes.null_count:
            raise ValueError("the ids were not made with these ranks")
        return [concat_binary_rows(token_bytes, offsets // TOKEN_ID_DTYPE.itemsize)]

    input_df = encoded_df.drop("decoded").withColumn(
        "ids", F.coalesce("ids", F.lit(b""))
    )
    return map_column(input_df, "ids", decode_batch, "decoded binary")


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("a split pattern must not have capturing groups")
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        merge_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merge_ranks, np.int64))
        self._merged = np.array([*merge_ranks.values(), NO_TOKEN])

    def __call__(self, texts: pa.Array) -> pa.Array:
        matches = [*map(self._pattern.findall, texts.to_numpy(zero_copy_only=False))]
        words = pa.array([*chain.from_iterable(matches)], pa.string()).cast(pa.binary())
        data, offsets = to_bytes_and_offsets(words)
        tokens, offsets = merge_pairs(self._byte_ranks[data], offsets, self._pair_ranks)
        ids = pc.coalesce(
            self._whole_words(words),
            to_binary_array(tokens.astype(TOKEN_ID_DTYPE), offsets),
        )
        return concat_binary_rows(ids, lengths_to_offsets([*map(len, matches)]))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _whole_words(self, words: pa.Array) -> pa.Array:
        """Encode each in-vocabulary word as one token, even if no merge sequence produces it."""
        ranks = pa.array(
            [*map(self._ranks.get, words.to_numpy(zero_copy_only=False))], pa.uint32()
        )
        ids = to_binary_array(
            ranks.fill_null(0).to_numpy().astype(TOKEN_ID_DTYPE),
            np.arange(len(words) + 1),
        )
        return pc.if_else(ranks.is_valid(), ids, None)


def _read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in ranks_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _load_encoder(ranks_file: bytes, pattern: str) -> Encode:
    encoder = _Encoder(_read_ranks(ranks_file), pattern)
    return SegmentCache(encoder) if pattern == SPLIT_PATTERN else encoder


@lru_cache(maxsize=1)
def _load_token_bytes(ranks_file: bytes) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in _read_ranks(ranks_file).items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )
