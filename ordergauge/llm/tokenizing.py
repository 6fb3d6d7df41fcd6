"""Encode text with a ``tokenizers`` file. Token ids are serialized as little-endian uint32."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordergauge.llm.arrays import iter_batch_slices, to_binary_array, lengths_to_offsets
from ordergauge.llm.splitting import split_segments

TOKEN_ID_DTYPE = np.dtype("<u4")

Encode = Callable[[pa.Array], pa.Array]

_REMEMBERED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 32
_BYTES_PER_CALL = 64 * 1024

# Normalizer and pre-tokenizer steps that need no context across a ``split_segments`` boundary.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Pre-tokenizer steps that split at every segment boundary.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class SegmentCache:
    """Encode texts segment by segment, calling ``encode`` only on cache misses."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments = split_segments(texts)
        cached_ids = map(
            self._known.get, segments.distinct.to_numpy(zero_copy_only=False)
        )
        ids = pa.array(list(cached_ids), pa.binary())
        cache_misses = segments.distinct.filter(ids.is_null())
        if len(cache_misses):
            encoded = self._encode(cache_misses.cast(pa.string()))
            self._remember(cache_misses, encoded)
            ids = pc.replace_with_mask(ids, ids.is_null(), encoded)
        return segments.joined(ids)

    def _remember(self, segments: pa.Array, encoded: pa.Array) -> None:
        # Frequent segments tend to be cached early, so evict the newest entries first.
        if len(self._known) > _REMEMBERED_SEGMENTS:
            for _ in range(len(self._known) - _REMEMBERED_SEGMENTS * 3 // 4):
                self._known.popitem()
        is_cacheable = pc.less_equal(
            pc.binary_length(segments), _MAX_CACHED_SEGMENT_LENGTH
        )
        keys_and_values = (
            array.filter(is_cacheable).to_numpy(zero_copy_only=False)
            for array in (segments, encoded)
        )
        self._known.update(zip(*keys_and_values, strict=True))


def encode_documents(texts: pa.Array, tokenizer_file: bytes, end_id: int) -> pa.Array:
    """Encode each text and append ``end_id``. Special token strings are treated as plain text."""
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    return pc.binary_join_element_wise(
        _load_encoder(tokenizer_file)(texts), end_bytes, b""
    )


def get_max_token_id(tokenizer_file: bytes) -> int:
    return max(Tokenizer.from_buffer(tokenizer_file).get_vocab().values())


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: bytes) -> Encode:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            lengths_to_offsets([*map(len, ids)]),
        )

    def encode(texts: pa.Array) -> pa.Array:
        batch_slices = iter_batch_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        )
        return pa.concat_arrays(
            [encode_batch(texts[batch_slice]) for batch_slice in batch_slices]
        )

    return (
        SegmentCache(encode)
        if _supports_segment_encoding(json.loads(tokenizer_file))
        else encode
    )


def _supports_segment_encoding(config: dict) -> bool:
    """Return whether per-segment encoding is guaranteed to match encoding the full text."""
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config.get(stage):
            steps += step.get(sequence_key, [step])

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    return (
        all(matches_any(step, _LOCAL_STEPS + _SPLITTING_STEPS) for step in steps)
        and any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(token["special"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )
