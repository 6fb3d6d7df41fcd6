"""Token ids stored as raw binary shards, with an index for constant-time document lookup.

    <location>/shards/*.ids     raw little-endian token ids, sorted by ascending doc_id
    <location>/index/*.mph      a perfect hash and its slots for one hash partition of the documents
    <location>/shard_files      Parquet: shard, file, start (token count of all preceding shards)
    <location>/index_files      Parquet: part, file
    <location>/layout.json      the token id dtype and the number of index partitions; written last

Each task attempt writes to a unique file name, and the Parquet manifests list only files from
attempts that Spark committed. A failed or duplicate attempt leaves at worst an orphaned file.
Tasks open these files with Arrow, so the location has to be on a file system that Arrow supports.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergauge.llm.arrays import (
    iter_batch_slices,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    iter_key_runs,
    splitmix64,
)
from ordergauge.llm.corpus import deduplicate_by_doc_id
from ordergauge.llm.perfect_hash import PerfectHash
from ordergauge.llm.tasks import (
    SLICE_BYTES,
    prepare_workers,
    slice_batches,
    broadcast_vocabulary,
)
from ordergauge.llm.tokenizing import TOKEN_ID_DTYPE, encode_documents, get_max_token_id
from ordergauge.sources import files
from ordergauge.sources.scratch import workspace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Index file layout: an 8-byte length prefix, the serialized hash function, then these slots.
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_FINGERPRINT_SEED = 2**32
_LAYOUT_FILE = "layout.json"


def write_shards(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    keys_per_part: int = 50_000,
) -> "TokenShards":
    """Tokenize documents, append ``end_id`` to each, and write them as indexed shards.

    ``location`` must not exist yet. Token ids are stored as uint16 if all fit, otherwise uint32.
    A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` cannot be looked
    up and are dropped; the rest are deduplicated by ``doc_id``, keeping the maximum text value.
    Texts are never truncated, other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    filesystem = files.FileSystem(spark, location)
    location = filesystem.absolute(str(location))
    if filesystem.exists(location):
        raise FileExistsError(location)
    for folder in ("shards", "index"):
        filesystem.make_folder(files.join(location, folder))
    tokenizer = broadcast_vocabulary(spark, tokenizer_path, DEFAULT_TOKENIZER)
    id_type = "<u2" if max(get_max_token_id(tokenizer.value), end_id) < 2**16 else "<u4"

    prepare_workers(spark)
    with workspace(spark) as materialize_temp:
        doc_locations = materialize_temp(
            _write_payloads(
                deduplicate_by_doc_id(docs), location, tokenizer, end_id, id_type
            )
        )
        num_partitions = doc_locations.count() // keys_per_part + 1
        _list_shards(doc_locations).write.parquet(files.join(location, "shard_files"))
        _write_index(doc_locations, location, num_partitions).write.parquet(
            files.join(location, "index_files")
        )
    layout = {"id_type": id_type, "end_id": end_id, "index_parts": num_partitions}
    filesystem.write_text(files.join(location, _LAYOUT_FILE), json.dumps(layout))
    return TokenShards(spark, location)


class TokenShards:
    """Reader for the token shards and index written by ``write_shards``."""

    def __init__(self, spark: SparkSession, location: str):
        filesystem = files.FileSystem(spark, location)
        self._spark = spark
        self.location = filesystem.absolute(str(location))
        self.layout = json.loads(
            filesystem.read_text(files.join(self.location, _LAYOUT_FILE))
        )

    def shard_files(self) -> DataFrame:
        """Return the shard manifest: ``shard``, ``file`` and ``start``.

        Read in shard order, the files form one contiguous token stream.
        """
        return self._listing("shard_files")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up ``shard``, ``offset`` and ``n_tokens`` for each distinct ``doc_id`` found."""
        location = self.location
        lookup_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        lookup_keys = lookup_keys.withColumn(
            "part", _index_partition_id(self.layout["index_parts"])
        )

        def probe_partition(
            partition_keys: pa.Table, index_files: pa.Table
        ) -> pa.Table:
            if not (len(partition_keys) and len(index_files)):
                return _build_locations_table(
                    np.empty(0, np.int64), np.empty(0, _SLOT_DTYPE)
                )
            with _open_input(location, index_files["file"][0].as_py()) as index_file:
                return _probe_index(index_file, partition_keys["doc_id"].to_numpy())

        prepare_workers(self._spark)
        cogrouped = lookup_keys.groupBy("part").cogroup(
            self._listing("index_files").groupBy("part")
        )
        return cogrouped.applyInArrow(probe_partition, _LOCATION_SCHEMA)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read documents by ``doc_id``, skipping null and unknown keys.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` as
        little-endian unsigned 32-bit integers.
        """
        location = self.location
        id_type = np.dtype(self.layout["id_type"])

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_slice in iter_key_runs(batch["shard"].to_numpy()):
                    with _open_input(
                        location, batch["file"][shard_slice.start].as_py()
                    ) as shard_file:
                        yield from _read_documents(
                            shard_file, batch[shard_slice], id_type
                        )

        doc_locations = self.locate(keys).join(self.shard_files(), "shard")
        doc_locations = doc_locations.withColumn(
            "start", F.col("start") + F.col("offset")
        )
        # Location rows are tiny relative to their token data, so Spark must not coalesce partitions.
        num_partitions = max(self.shard_files().count(), 1)
        sorted_locations = doc_locations.repartition(
            num_partitions, "shard"
        ).sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _listing(self, name: str) -> DataFrame:
        return self._spark.read.parquet(
            files.literal_glob(files.join(self.location, name))
        )


def _write_payloads(
    docs: DataFrame, location: str, tokenizer: Broadcast, end_id: int, id_type: str
) -> DataFrame:
    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches(batches, "text")
        if (first_chunk := next(chunks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        file_name = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.ids"
        with _open_output(location, file_name) as shard_file:
            for chunk in chain([first_chunk], chunks):
                data, byte_offsets = to_bytes_and_offsets(
                    encode_documents(chunk["text"], tokenizer.value, end_id)
                )
                shard_file.write(data.view(TOKEN_ID_DTYPE).astype(id_type))
                token_offsets = tokens_written + byte_offsets // TOKEN_ID_DTYPE.itemsize
                tokens_written = token_offsets[-1]
                location_arrays = [
                    np.full(len(chunk), shard_id),
                    token_offsets[:-1],
                    np.diff(token_offsets),
                ]
                columns = [
                    chunk["doc_id"],
                    *location_arrays,
                    pa.repeat(file_name, len(chunk)),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", *_LOCATION_COLUMNS, "file"]
                )

    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted_docs.mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, file string")


def _list_shards(doc_locations: DataFrame) -> DataFrame:
    shard_sizes = doc_locations.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("size")
    )
    # The unpartitioned window is safe because there is only one row per shard.
    start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    return shard_sizes.select("shard", "file", start.alias("start"))


def _write_index(
    doc_locations: DataFrame, location: str, num_partitions: int
) -> DataFrame:
    def write_partition(table: pa.Table) -> pa.Table:
        keys = table["doc_id"].to_numpy()
        partition_id = table["part"][0].as_py()
        perfect_hash = PerfectHash.of(keys)
        slots = np.empty(len(keys), _SLOT_DTYPE)
        slot_indices = perfect_hash.slots(keys)
        slots["fingerprint"][slot_indices] = splitmix64(keys, _FINGERPRINT_SEED)
        for field in _LOCATION_COLUMNS:
            slots[field][slot_indices] = table[field].to_numpy()
        file_name = f"index/{partition_id:06d}-{uuid.uuid4().hex}.mph"
        header = perfect_hash.to_bytes()
        with _open_output(location, file_name) as index_file:
            index_file.write(
                len(header).to_bytes(8, "little") + header + slots.tobytes()
            )
        return pa.table({"part": [partition_id], "file": [file_name]})

    grouped = doc_locations.select(
        "doc_id", *_LOCATION_COLUMNS, _index_partition_id(num_partitions).alias("part")
    ).groupBy("part")
    return grouped.applyInArrow(write_partition, "part long, file string")


def _index_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions))


def _probe_index(index_file: pa.NativeFile, keys: np.ndarray) -> pa.Table:
    """Look up keys in an index file. The fingerprint hash is bijective, so matches are exact."""
    perfect_hash = PerfectHash.from_bytes(
        index_file.read(int.from_bytes(index_file.read(8), "little"))
    )
    slots = np.frombuffer(index_file.read(), _SLOT_DTYPE)[perfect_hash.slots(keys)]
    is_match = slots["fingerprint"] == splitmix64(keys, _FINGERPRINT_SEED)
    return _build_locations_table(keys[is_match], slots[is_match])


def _build_locations_table(keys: np.ndarray, slots: np.ndarray) -> pa.Table:
    return pa.table(
        {"doc_id": keys}
        | {name: slots[name].astype(np.int64) for name in _LOCATION_COLUMNS}
    )


def _read_documents(
    shard_file: pa.NativeFile, doc_locations: pa.RecordBatch, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Read documents from one shard, coalescing adjacent ranges into a single read.

    ``doc_locations`` must be sorted by offset.
    """
    for batch_slice in iter_batch_slices(
        doc_locations["n_tokens"].to_numpy() * TOKEN_ID_DTYPE.itemsize, SLICE_BYTES
    ):
        shard_offsets, token_counts = (
            doc_locations[name][batch_slice].to_numpy()
            for name in ("offset", "n_tokens")
        )
        output_offsets, bytes_per_token = (
            lengths_to_offsets(token_counts),
            id_type.itemsize,
        )
        data = b"".join(
            shard_file.read_at(
                token_counts[run].sum() * bytes_per_token,
                shard_offsets[run.start] * bytes_per_token,
            )
            for run in iter_key_runs(shard_offsets - output_offsets[:-1])
        )
        if len(data) != output_offsets[-1] * bytes_per_token:
            raise EOFError("a shard is shorter than its index says")
        token_ids = to_binary_array(
            np.frombuffer(data, id_type).astype(TOKEN_ID_DTYPE), output_offsets
        )
        yield doc_locations[batch_slice].select(
            ["doc_id", "start", "n_tokens"]
        ).append_column("ids", token_ids)


def _resolve_path(location: str, file_name: str) -> tuple[fs.FileSystem, str]:
    uri = files.join(location, file_name)
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _open_output(location: str, file_name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(location, file_name)
    return filesystem.open_output_stream(path)


def _open_input(location: str, file_name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(location, file_name)
    return filesystem.open_input_file(path)
