"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

A store is a directory containing:

- ``dictionary``: the Zstandard dictionary, empty if there was too little data to train one.
- ``shards/part-<number>-<attempt>.zst``: a skippable frame with the dictionary's SHA-256, then one frame per
  document, by default in ascending ``doc_id`` order. A frame holds little-endian unsigned ids.
- ``index``: Parquet with each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens``,
  and the ``shard``, byte ``offset`` and ``length`` of its frame. A single range read fetches a document.
- ``manifest.json``: the dictionary and tokenizer hashes, the id width and the end-of-document id. Written last.

Each task attempt writes its own file, and the index references only files from attempts that Spark committed.
A lost executor may therefore leave an orphaned file but cannot corrupt the store. Executors access shards through
``pyarrow.fs``, so the directory may be on a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import json
import math
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmill.filesystem import (
    list_data_paths,
    join_path,
    make_folder,
    read_bytes,
    resolve,
    write_bytes,
)
from tripmill.functions.columns import column
from tripmill.llm.arrays import sizes_to_offsets, run_start_mask
from tripmill.llm.documents import broadcast_if_small, sanitized_text
from tripmill.llm.tokenizer import encoder_for
from tripmill.llm.workers import (
    BATCH_BYTES,
    map_texts,
    python_steps,
    ship_package,
    text_chunks,
)
from tripmill.scratch import Transform
from tripmill.session import get_shuffle_partitions

_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_READ_BYTES = 1024 * 1024
_FRAME_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, length bigint"

# A dictionary helps texts up to about this size; longer ones have enough context to compress well without it.
_SHORT_TEXT_BYTES = 8 * 1024


@dataclass(frozen=True)
class _ShardFormat:
    """Shard location and encoding settings shared by a store's writers and readers."""

    shards_uri: str
    id_bytes: int
    end_id: int
    dictionary: bytes = b""

    @property
    def header(self) -> bytes:
        return struct.pack(
            "<II32s",
            _SKIPPABLE_FRAME_MAGIC,
            32,
            hashlib.sha256(self.dictionary).digest(),
        )

    @property
    def zstd_dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )

    def serialize(self, texts: pa.Array, tokenizer: Broadcast) -> list[bytes]:
        """Tokenize each text and serialize its ids, followed by ``end_id``, in the storage format."""
        terminator = self.end_id.to_bytes(self.id_bytes, "little")
        dtype = f"<u{self.id_bytes}"
        encoded = encoder_for(tokenizer.value).encode(texts)
        return [
            np.frombuffer(ids.as_buffer(), "<u4").astype(dtype).tobytes() + terminator
            for ids in encoded
        ]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    level: int = 3,
    dictionary_bytes: int = 110 * 1024,
    sample_documents: int = 2_000,
    shard_text_bytes: int = 256 * 1024 * 1024,
    order_by: Sequence[str] = (),
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write a token store to a new or empty directory.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is read only on the driver.
    The dictionary is trained on at most ``sample_documents`` short texts, sampled by hash; it affects file size
    but not the token ids. Rows are sorted by the ``order_by`` columns, such as the shard and position of a data
    mixture, and then by ``doc_id``.

    A null or empty text is stored as just ``end_id``. Every row is written, so duplicates in a mixture are kept.
    Null ids sort first, and ties on ``doc_id`` are broken by a hash of the text. Other columns are ignored. Empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    if list_data_paths(spark, make_folder(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    sort_keys = [column(name).alias(f"key_{i}") for i, name in enumerate(order_by)]
    texts = docs.select(
        *sort_keys,
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
    )
    is_short = F.octet_length("text") <= _SHORT_TEXT_BYTES
    text_bytes, n_short_texts = texts.agg(
        F.sum(F.octet_length("text")), F.count_if(is_short)
    ).first()

    make_folder(spark, join_path(folder, "shards"))
    base_layout = _ShardFormat(_shards_uri(spark, folder), id_bytes, end_id)
    samples = _collect_samples(
        texts.filter(is_short), n_short_texts, sample_documents, base_layout, tokenizer
    )
    layout = _ShardFormat(
        base_layout.shards_uri,
        id_bytes,
        end_id,
        _train_dictionary(samples, dictionary_bytes, level),
    )
    write_bytes(spark, join_path(folder, "dictionary"), layout.dictionary)

    n_shards = max(
        get_shuffle_partitions(spark), math.ceil((text_bytes or 0) / shard_text_bytes)
    )
    with python_steps(spark) as checkpoint:
        write_shard = partial(
            _write_shard, layout=layout, tokenizer=tokenizer, level=level
        )
        index = checkpoint(
            _range_partition_and_sort(texts, n_shards).mapInArrow(
                write_shard, _FRAME_INDEX_SCHEMA
            )
        )
        _with_global_starts(index, checkpoint).write.parquet(join_path(folder, "index"))
    tokenizer.destroy()

    manifest = {
        "dictionary_sha256": hashlib.sha256(layout.dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "id_bytes": id_bytes,
        "end_id": end_id,
    }
    write_bytes(
        spark,
        join_path(folder, "manifest.json"),
        json.dumps(manifest, indent=2).encode(),
    )


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``stored_bytes`` and ``ids`` from a token store.

    ``ids`` is binary: little-endian unsigned 32-bit integers, regardless of their width on disk. ``where`` filters
    the index, so only matching frames are read. A dictionary mismatch or a corrupt frame raises an error.
    """
    manifest = json.loads(read_bytes(spark, join_path(folder, "manifest.json")))
    dictionary = read_bytes(spark, join_path(folder, "dictionary"))
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that the store was written with"
        )
    layout = _ShardFormat(
        _shards_uri(spark, folder), manifest["id_bytes"], manifest["end_id"], dictionary
    )
    index = spark.read.schema(_FRAME_INDEX_SCHEMA).parquet(join_path(folder, "index"))
    ship_package(spark)
    return (index if where is None else index.filter(where)).mapInArrow(
        partial(_read_frames, layout=layout),
        "doc_id bigint, start bigint, n_tokens bigint, stored_bytes bigint, ids binary",
    )


def _shards_uri(spark: SparkSession, folder: str) -> str:
    filesystem, path = resolve(spark, join_path(folder, "shards"))
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _collect_samples(
    texts: DataFrame,
    n_rows: int,
    limit: int,
    layout: _ShardFormat,
    tokenizer: Broadcast,
) -> list[bytes]:
    """Collect the serialized ids of up to ``limit`` distinct texts, downsampling by hash before sorting."""
    row_hash = F.xxhash64("doc_id", "text")
    candidates = (
        texts.filter(F.pmod(row_hash, F.lit(max(n_rows // (2 * limit), 1))) == 0)
        .select("text")
        .distinct()
    )
    sampled = candidates.orderBy(F.xxhash64("text")).limit(limit)
    encoded = map_texts(
        sampled,
        lambda chunk: pa.record_batch(
            {"ids": layout.serialize(chunk["text"], tokenizer)}
        ),
        "ids binary",
    )
    return encoded.toArrow()["ids"].to_pylist()


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=64, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, in which case a dictionary would not save space anyway.
        return b""


def _range_partition_and_sort(texts: DataFrame, n_shards: int) -> DataFrame:
    """Range-partition and sort by all non-text columns. The text hash breaks ties to avoid skew from null ids."""
    sort_keys = *texts.drop("text").columns, F.xxhash64("text")
    return texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    layout: _ShardFormat,
    tokenizer: Broadcast,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield its index rows, with ``start`` relative to the shard."""
    # Pass whole batches to the encoder to amortize its fixed per-call overhead.
    chunks = text_chunks(batches, 2 * BATCH_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level, layout.zstd_dictionary, write_checksum=True, write_dict_id=False
    )
    filesystem, folder = FileSystem.from_uri(layout.shards_uri)
    filename = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    token_offset = 0
    with filesystem.open_output_stream(
        f"{folder}/{filename}", compression=None
    ) as shard:
        shard.write(layout.header)
        for chunk in chain([first_chunk], chunks):
            serialized = layout.serialize(chunk["text"], tokenizer)
            frames = [compressor.compress(ids) for ids in serialized]
            n_tokens = np.array([len(ids) for ids in serialized]) // layout.id_bytes
            lengths = np.array([len(frame) for frame in frames])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": token_offset + sizes_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                    "shard": pa.repeat(filename, len(chunk)),
                    "offset": shard.tell() + sizes_to_offsets(lengths)[:-1],
                    "length": lengths,
                }
            )
            shard.write(b"".join(frames))
            token_offset += n_tokens.sum()


def _with_global_starts(index: DataFrame, checkpoint: Transform) -> DataFrame:
    """Convert shard-relative ``start`` values to global token offsets. The window sorts only one row per shard."""
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offsets = checkpoint(
        sizes.select(
            "shard",
            (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias(
                "shift"
            ),
        )
    )
    global_index = index.join(broadcast_if_small(offsets), "shard").withColumn(
        "start", F.col("start") + F.col("shift")
    )
    return global_index.select(index.columns).sortWithinPartitions("start")


def _read_frames(
    batches: Iterable[pa.RecordBatch], layout: _ShardFormat
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(layout.zstd_dictionary)
    filesystem, folder = FileSystem.from_uri(layout.shards_uri)
    header = layout.header
    dtype = f"<u{layout.id_bytes}"
    for batch in batches:
        for shard_rows in _split_batch(
            batch, run_start_mask(batch["shard"].to_numpy(zero_copy_only=False))
        ):
            with filesystem.open_input_file(
                f"{folder}/{shard_rows['shard'][0]}"
            ) as shard:
                if shard.read(len(header)) != header:
                    raise ValueError(
                        f"{shard_rows['shard'][0]} was written with another dictionary"
                    )
                for rows, frames in _read_adjacent_frames(shard, shard_rows):
                    decoded = [
                        np.frombuffer(decompressor.decompress(frame), dtype).astype(
                            "<u4"
                        )
                        for frame in frames
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": rows["doc_id"],
                            "start": rows["start"],
                            "n_tokens": [len(ids) for ids in decoded],
                            "stored_bytes": rows["length"],
                            "ids": [ids.tobytes() for ids in decoded],
                        }
                    )


def _read_adjacent_frames(
    shard: pa.NativeFile, index: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield groups of index rows with their frames, coalescing adjacent frames into one read of bounded size."""
    offsets = index["offset"].to_numpy()
    lengths = index["length"].to_numpy()
    for rows in _split_batch(
        index,
        run_start_mask(offsets // _READ_BYTES)
        | (offsets != np.roll(offsets + lengths, 1)),
    ):
        bounds = sizes_to_offsets(rows["length"].to_numpy())
        data = shard.read_at(bounds[-1], rows["offset"][0].as_py())
        yield rows, [data[start:end] for start, end in pairwise(bounds)]


def _split_batch(
    batch: pa.RecordBatch, start_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for start, end in pairwise([*np.flatnonzero(start_mask), len(batch)])
    )
