"""Context-triggered piecewise hashing: short fuzzy fingerprints that are robust to text edits.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing"
(2006). A rolling hash of the last seven bytes determines chunk boundaries, so an edit shifts only
nearby boundaries. Each chunk maps to one symbol. The fingerprint format is ``size:fine:coarse``:
the block size, the signature at that size and the signature at twice that size.

A chunk ends at the minimum hash between 0.5 and 1.5 blocks from its start. With a fixed threshold,
repetitive text would get either a boundary in every repetition or none at all.
"""

import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.llm.arrays import splitmix64
from ordergauge.llm.tasks import prepare_workers

SIGNATURE_SYMBOLS = 64

_SYMBOLS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 2
# Set 1/8 below the symbol limit, so texts within 1/8 in length always share a block size.
_MAX_BLOCKS = SIGNATURE_SYMBOLS * 7 // 8
# Shorter signatures often match by chance, so their similarity is scaled down.
_MIN_SIGNIFICANT_SYMBOLS = 8


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null IDs.

    Null text is treated as empty.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text. Null or empty text yields ``2::``.

    The block size is the smallest power of two that fits the text in 56 blocks and yields at most
    ``SIGNATURE_SYMBOLS`` chunks. Any text over 32 bytes therefore has more than eight chunks.
    """
    prepare_workers(SparkSession.active())
    return F.arrow_udf(_compute_fingerprints, "string")(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is the highest normalized Levenshtein similarity of the signatures at any shared
    block size. Fingerprints with no shared block size score 0, and identical ones score 1.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _fields(left),
        _fields(right),
    )
    best_similarity = F.greatest(
        _signature_similarity(left_fine, right_fine),
        _signature_similarity(left_coarse, right_coarse),
    )
    return (
        F.when(left == right, 1.0)
        .when(left_size == right_size, best_similarity)
        .when(
            left_size * 2 == right_size, _signature_similarity(left_coarse, right_fine)
        )
        .when(
            left_size == right_size * 2, _signature_similarity(left_fine, right_coarse)
        )
        .when(left != right, 0.0)
    )


def _fields(fingerprint_col: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        F.split_part(fingerprint_col, F.lit(":"), F.lit(n)) for n in (1, 2, 3)
    )
    return block_size.cast("long"), fine, coarse


def _signature_similarity(left: Column, right: Column) -> Column:
    max_length = F.greatest(F.length(left), F.length(right))
    return (max_length - F.levenshtein(left, right)) / F.greatest(
        max_length, F.lit(_MIN_SIGNIFICANT_SYMBOLS)
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([_piecewise_hash(text.as_py()) for text in texts], pa.string())


def _piecewise_hash(data: bytes) -> str:
    hashes = _rolling_hashes(data)
    block_size = _MIN_BLOCK_SIZE
    while block_size * _MAX_BLOCKS < len(data):
        block_size *= 2
    while len(ends := _find_chunk_ends(hashes, block_size)) > SIGNATURE_SYMBOLS:
        block_size *= 2
    return f"{block_size}:{_compute_signature(data, ends)}:{_compute_signature(data, _find_chunk_ends(hashes, 2 * block_size))}"


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the sliding window ending at each byte. Each window fits in one 64-bit word."""
    windows = np.ndarray(len(data), "<u8", bytes(8) + data, offset=1, strides=(1,))
    return splitmix64(windows >> 8 * (8 - _WINDOW_BYTES))


def _find_chunk_ends(hashes: np.ndarray, block_size: int) -> list[int]:
    min_length = block_size // 2
    max_length = 3 * block_size // 2
    # Break ties between equal windows using the preceding half block. Picking the first would split
    # similar lines into fixed-size groups, so deleting one line would shift every later boundary.
    context_hashes = np.cumsum(hashes)
    context_hashes[min_length:] -= context_hashes[:-min_length]
    ranks = (hashes >> 32 << 32 | context_hashes >> 32)[:-1]
    ends, end = [], 0
    while end + min_length < len(hashes):
        end += min_length + int(ranks[end + min_length - 1 : end + max_length].argmin())
        ends.append(end)
    return [*ends, len(hashes)] if len(hashes) else []


def _compute_signature(data: bytes, ends: list[int]) -> str:
    checksums = [zlib.crc32(data[start:end]) for start, end in pairwise([0, *ends])]
    # Salt consecutive duplicate chunks with a counter, so one collision can't match two whole runs.
    keys = np.array(checksums, np.uint64)
    repeat_counts = Counter()
    for i in (np.flatnonzero(keys[1:] == keys[:-1]) + 1).tolist():
        repeat_counts[checksums[i]] += 1
        keys[i] = repeat_counts[checksums[i]] << 32 | checksums[i]
    return "".join([_SYMBOLS[symbol] for symbol in (splitmix64(keys) % 64).tolist()])
