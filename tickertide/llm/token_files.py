"""Binary files of token ids with Elias-Fano encoded document boundaries.

A corpus is a directory of shard files and a Parquet ``manifest`` that lists them in order. A shard contains:

- the concatenated token ids of its documents, as little-endian integers of two or four bytes;
- the Elias-Fano encoded start offsets of the documents, plus the end offset of the last one;
- the Elias-Fano encoded ``doc_id`` values, relative to the first;
- a fixed-size footer.

Each task attempt writes to unique file names, and Spark commits the manifest rows of only
one attempt. Orphaned files from a lost executor are therefore never read.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertide.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    split_batches,
    sizes_to_offsets,
    configure_python_workers,
)
from tickertide.llm.chunks import ID_TYPE, create_worker_cache
from tickertide.llm.elias_fano import EliasFano
from tickertide.llm.tokenizing import DocumentTokenizer
from tickertide.session import get_shuffle_partitions
from tickertide.sources.files import Location
from tickertide.sources.scratch import stage

_MAGIC = b"TTOKENS1"
# Byte sizes of the three sections, the first doc_id, the byte width of a token id, and the magic bytes.
_FOOTER_FORMAT = "<QQQqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_IDS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: DocumentTokenizer,
    shard_ids: int = 2**24,
) -> None:
    """Tokenize each ``text`` in full and write the ids to a new ``output_dir``, in ascending ``doc_id`` order.

    A shard is closed once it holds ``shard_ids`` token ids, and no document spans two shards. A null or
    empty text is stored as just the end token. Null ``doc_id`` values sort first, and rows with the same
    ``doc_id`` are all stored, ordered by a hash of their text. Other columns are not read. Empty input
    produces an empty manifest. Executors access the directory through PyArrow file systems.
    """
    spark = docs.sparkSession
    target = Location(spark, output_dir)
    if (target / "manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    target.make_folder()
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    id_type = np.dtype("<u2" if tokenizer.greatest_id() < 2**16 else "<u4")
    configure_python_workers()
    cache = create_worker_cache()
    write = partial(
        _write_partition,
        target.uri(),
        lambda: tokenizer.start(cache.value),
        id_type,
        shard_ids,
    )
    shards = stage(
        sorted_docs.mapInArrow(
            write, "range long, part long, file string, n_documents long, n_ids long"
        )
    )

    totals = dict(shards.groupBy("range").sum("n_ids").collect())
    range_starts = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    range_start = F.expr(
        f"array({', '.join(f'{start}L' for start in range_starts)})[range]"
    )
    offset_in_range = F.sum("n_ids").over(
        Window.partitionBy("range").orderBy("part")
    ) - F.col("n_ids")
    manifest = shards.select(
        "file", (range_start + offset_in_range).alias("start"), "n_documents", "n_ids"
    )
    manifest.write.parquet((target / "manifest").path)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and packed ``ids``."""
    source = Location(spark, input_dir)
    manifest = spark.read.parquet((source / "manifest").path).repartition(
        get_shuffle_partitions(spark), "start"
    )
    configure_python_workers()
    read = partial(_read_shards, source.uri())
    return manifest.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random access to the documents of an open shard file, by their index in the shard."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        id_bytes, boundary_bytes, doc_id_bytes, self._first_doc_id, width, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self._boundaries = EliasFano.from_bytes(file.read_at(boundary_bytes, id_bytes))
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, id_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of one document."""
        return self.ids(*self.offsets(index, index + 1).tolist())

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of the documents in ``[start, stop)``, plus the end offset of the last one."""
        return self._boundaries.values(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids between two offsets."""
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * width, start * width), self._id_type
        )

    def doc_ids(self) -> pa.Array:
        """Return every document's ``doc_id``, in order."""
        non_null_ids = (
            self._doc_ids.values(0, self._doc_ids.count).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _write_partition(
    uri: str,
    create_encoder: Callable,
    id_type: np.dtype,
    shard_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = _resolve_filesystem(uri)
    encode = create_encoder()
    partition_id = TaskContext.get().partitionId()
    blocks = (
        (block["doc_id"], encode(block["text"]))
        for block in split_batches(batches, "text")
    )
    for shard_index, first_block in enumerate(blocks):
        filename = f"{partition_id:06}-{shard_index:04}-{uuid4().hex}.tokens"
        with filesystem.open_output_stream(f"{directory}/{filename}") as file:
            n_documents, n_ids = _write_shard(
                file, chain([first_block], blocks), id_type, shard_ids
            )
        row = {
            "range": partition_id,
            "part": shard_index,
            "file": filename,
            "n_documents": n_documents,
            "n_ids": n_ids,
        }
        yield pa.RecordBatch.from_pylist([row])


def _write_shard(
    file: pa.NativeFile,
    blocks: Iterable[tuple[pa.Array, pa.Array]],
    id_type: np.dtype,
    shard_ids: int,
) -> tuple[int, int]:
    """Write blocks of documents until the shard is full, and return its document and token counts."""
    doc_ids, lengths, n_ids = [], [], 0
    for block_doc_ids, packed_ids in blocks:
        data, offsets = flatten_to_bytes(packed_ids)
        file.write(data.view(ID_TYPE).astype(id_type))
        doc_ids.append(block_doc_ids.drop_null().to_numpy().copy())
        lengths.append(np.diff(offsets) // ID_TYPE.itemsize)
        n_ids += len(data) // ID_TYPE.itemsize
        if n_ids >= shard_ids:
            break
    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    boundaries = EliasFano.encode(sizes_to_offsets(lengths)).to_bytes()
    encoded_doc_ids = EliasFano.encode(
        (doc_ids - first_doc_id).view(np.uint64)
    ).to_bytes()
    section_sizes = (n_ids * id_type.itemsize, len(boundaries), len(encoded_doc_ids))
    file.write(
        boundaries
        + encoded_doc_ids
        + struct.pack(
            _FOOTER_FORMAT, *section_sizes, first_doc_id, id_type.itemsize, _MAGIC
        )
    )
    return len(lengths), n_ids


def _read_shards(
    uri: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with filesystem.open_input_file(f"{directory}/{entry['file']}") as file:
            shard = TokenShard(file)
            doc_ids = shard.doc_ids()
            batch_size = max(_IDS_PER_READ * len(shard) // entry["n_ids"], 1)
            for start in range(0, len(shard), batch_size):
                offsets = shard.offsets(start, min(start + batch_size, len(shard)))
                ids = shard.ids(int(offsets[0]), int(offsets[-1])).astype(ID_TYPE)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start : start + batch_size],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets - offsets[0]),
                    }
                )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop and PyArrow have different names for the S3 scheme.
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
