"""Read and write a corpus as binary files of token ids, ordered by ``doc_id``.

The output directory contains one ``ids-NNNNNNN.s8b`` file per range partition, and ``index``, a
Parquet table with the file, byte offset and token offset of every segment. A file is a sequence of
independently readable segments, each holding complete documents. All numbers are little-endian:

    header     magic "S8B1", escape limit, documents, blocks, words, escapes   uint32 each
    words      the Simple-8b words                                             uint64 each
    documents  doc_id, token count, null-id flag                               int64, uint32, uint32
    offsets    word and escape offsets of each block, then the totals          uint32 each
    escapes    the escaped ids, zero-padded to an even count                   uint32 each
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from cardloom import storage
from cardloom.llm import simple8b
from cardloom.llm.arrays import pieces
from cardloom.llm.rows import with_prefix_sum
from cardloom.llm.tokenizing import TextEncoder
from cardloom.session import get_shuffle_partitions
from cardloom.workspace import materialize

EOS_TOKEN_ID = 2

_MAGIC = b"S8B1"
_HEADER_FORMAT = "<4s5I"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("anonymous", "<u4")])
_SEGMENTS_SCHEMA = (
    "file string, offset bigint, bytes bigint, documents bigint, tokens bigint"
)


def pack_segment(
    doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    limit, offsets, words, escapes = simple8b.encode(token_ids)
    documents = np.empty(len(token_counts), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["tokens"] = (
        doc_ids.fill_null(0).to_numpy(),
        token_counts,
    )
    documents["anonymous"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    sizes = len(documents), len(offsets) - 1, len(words), len(escapes)
    sections = (
        words.astype("<u8"),
        documents,
        offsets.astype("<u4"),
        escapes.astype("<u4"),
    )
    header = struct.pack(_HEADER_FORMAT, _MAGIC, limit, *sizes)
    padding = bytes(len(escapes) % 2 * 4)
    return b"".join([header, *(section.tobytes() for section in sections), padding])


def unpack_segment(segment: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a segment into document ids, per-document token counts and concatenated token ids."""
    magic, limit, n_documents, n_blocks, n_words, n_escapes = struct.unpack_from(
        _HEADER_FORMAT, segment
    )
    if magic != _MAGIC:
        raise ValueError("this is not a segment of token ids")
    sizes = n_words, n_documents, 2 * (n_blocks + 1), n_escapes
    sections = []
    byte_offset = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in zip(("<u8", _DOCUMENT_DTYPE, "<u4", "<u4"), sizes, strict=True):
        sections.append(np.frombuffer(segment, dtype, count, byte_offset))
        byte_offset += sections[-1].nbytes
    words, documents, offsets, escapes = sections
    token_ids = simple8b.decode(
        simple8b.PackedIds(limit, offsets.reshape(-1, 2), words, escapes)
    )
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["anonymous"] != 0)
    return doc_ids, documents["tokens"].astype(np.int64), token_ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, eos_id: int = EOS_TOKEN_ID
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids to the new directory ``path``.

    A null text is treated as empty and produces only the EOS token. Every row is written, including
    duplicates. Null ids sort first, and rows with the same id are ordered by text hash. Empty input
    produces an empty index and no token files.

    Each task writes a temporary file and renames it on completion, and retries write identical
    bytes, so executor failures leave no partial token file. The index is written last and marks the
    output as complete.
    """
    spark = docs.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(path)
    qualified_path = storage.qualify_path(spark, path)
    # Workers retain broadcast values between tasks, so the encoder and its cache are reused.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        filesystem, base_dir = storage.get_arrow_filesystem(qualified_path)
        filesystem.create_dir(base_dir)
        file_name = f"ids-{TaskContext.get().partitionId():07d}.s8b"
        index_rows = []
        temp_path = f"{base_dir}/.{file_name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for batch in chain([first_batch], batches):
                for start_row, texts in pieces(batch["text"]):
                    token_ids, token_counts = tokenizer_broadcast.value[
                        "encoder"
                    ].encode(texts, eos_id)
                    segment = pack_segment(
                        batch["doc_id"][start_row : start_row + len(texts)],
                        token_counts,
                        token_ids,
                    )
                    index_rows.append(
                        (
                            file_name,
                            stream.tell(),
                            len(segment),
                            len(texts),
                            len(token_ids),
                        )
                    )
                    stream.write(segment)
        filesystem.move(temp_path, f"{base_dir}/{file_name}")
        column_names = ["file", "offset", "bytes", "documents", "tokens"]
        yield pa.record_batch(
            list(map(list, zip(*index_rows, strict=True))), names=column_names
        )

    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .withColumn("text", make_valid_utf8("text"))
    )
    segments = materialize(
        sorted_docs.mapInArrow(write_partition, _SEGMENTS_SCHEMA), "segments"
    )
    index, _ = with_prefix_sum(segments, ["file", "offset"], "tokens")
    index.withColumnRenamed("before", "start").write.parquet(f"{path}/index")


def _read_segment(stream: pa.NativeFile, entry: dict) -> pa.RecordBatch:
    doc_ids, token_counts, token_ids = unpack_segment(
        stream.read_at(entry["bytes"], entry["offset"])
    )
    bounds = np.concatenate([[0], np.cumsum(token_counts)])
    buffers = [
        None,
        pa.py_buffer((4 * bounds).astype(np.int32)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": entry["start"] + bounds[:-1],
            "n_tokens": token_counts,
            "ids": pa.Array.from_buffers(pa.binary(), len(token_counts), buffers),
        }
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` is binary with four little-endian bytes per token, the layout training loaders expect.
    """
    qualified_path = storage.qualify_path(spark, path)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = storage.get_arrow_filesystem(qualified_path)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{base_dir}/{entry['file']}") as stream:
                yield _read_segment(stream, entry)

    index = spark.read.schema(f"{_SEGMENTS_SCHEMA}, start bigint").parquet(
        f"{path}/index"
    )
    return index.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
