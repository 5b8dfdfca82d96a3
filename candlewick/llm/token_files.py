"""Store a tokenised corpus with random access to individual documents.

Each document's token ids are stored as one zstandard frame. Short frames compress poorly on their own, so all frames
share a dictionary trained on a sample of serialised id arrays. The folder layout is:

``frames/``         files of concatenated frames in ascending ``doc_id`` order; ids are little-endian unsigned integers
``index/``          Parquet: ``doc_id, file, byte_offset, byte_length, n_tokens, file_start``
``files/``          Parquet: ``file, first_doc_id, n_tokens``; unlisted files are orphans from uncommitted task attempts
``dictionary.bin``  the shared compression dictionary
``manifest.json``   the id width, the end token id, and the dictionary and tokenizer hashes; written last

Tasks access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from candlewick.llm.arrays import lengths_to_offsets, split_batches
from candlewick.llm.corpus import deduplicate_by_id, select_texts, with_ids
from candlewick.llm.learning import draw_stratified_sample
from candlewick.llm.tokens import Encoder
from candlewick.operators.skew import broadcast_if_small
from candlewick.sources.filesystem import Folder

# Approximate compressed bytes read per task, and held in memory per read.
_TASK_BYTES, _READ_BYTES = 1 << 23, 1 << 20

_INDEX_SCHEMA = "doc_id long, file string, byte_offset long, byte_length long, n_tokens long, file_start long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    dictionary_bytes: int = 1 << 16,
    max_sample_docs: int = 2_000,
    max_sample_bytes: int = 1 << 22,
    compression_level: int = 3,
) -> None:
    """Tokenise all documents into a new folder, training the dictionary on a sample capped by count and size.

    A null or empty text is stored as just the end token id, and texts are never truncated. Documents are deduplicated
    with ``deduplicate_by_id``, extra columns are ignored, and empty input produces a folder that reads back as no rows.
    Each task attempt writes its own file, and only the attempt that Spark commits is indexed.
    """
    fs, root = _resolve_filesystem(docs.sparkSession, folder)
    if fs.get_file_info(pyarrow.fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(folder)
    fs.create_dir(f"{root}/frames")
    docs = select_texts(deduplicate_by_id(docs))
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    sample = draw_stratified_sample(
        docs.selectExpr("text", "0 AS label"), max_sample_docs, max_sample_bytes
    ).rows
    sample = pa.record_batch(
        {"text": pa.array([row.text for row in sample], pa.string())}
    )
    payloads = [
        payload
        for batch in split_batches([sample])
        for payload in _serialise_tokens(encoder, batch["text"], id_bytes)
    ]
    dictionary = _train_dictionary(payloads, dictionary_bytes, compression_level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_batches = split_batches(batches, Encoder.SLICE_BYTES)
        if (first_batch := next(remaining_batches, None)) is None:
            return
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        file_name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.bin"
        tokens_written = 0
        with fs.open_output_stream(f"{root}/frames/{file_name}") as file:
            for batch in itertools.chain([first_batch], remaining_batches):
                payloads = _serialise_tokens(encoder, batch["text"], id_bytes)
                frames = [compressor.compress(payload) for payload in payloads]
                byte_offsets = file.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                token_offsets = tokens_written + lengths_to_offsets(
                    [len(payload) // id_bytes for payload in payloads]
                )
                file.write(b"".join(frames))
                tokens_written = token_offsets[-1]
                extents = (
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    np.diff(token_offsets),
                    token_offsets[:-1],
                )
                columns = [batch["doc_id"], [file_name] * len(batch), *extents]
                yield pa.record_batch(
                    columns,
                    names=[field.split()[0] for field in _INDEX_SCHEMA.split(",")],
                )

    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    sorted_docs.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    files = (
        docs.sparkSession.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("file")
    )
    files = files.agg(
        F.min("doc_id").alias("first_doc_id"), F.sum("n_tokens").alias("n_tokens")
    )
    files.write.parquet(f"{folder}/files")
    manifest = {
        "id_bytes": id_bytes,
        "end_id": encoder.end_id,
        "tokenizer_sha256": encoder.sha256,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    for file_name, content in (
        ("dictionary.bin", dictionary),
        ("manifest.json", json.dumps(manifest, indent=1).encode()),
    ):
        with fs.open_output_stream(f"{root}/{file_name}") as file:
            file.write(content)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only the frames for ``doc_ids``, and return ``doc_id, start, ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` are little-endian unsigned 32-bit integers.
    Raises if the folder is incomplete, the dictionary does not match the manifest, or a frame is corrupt.
    """
    fs, root = _resolve_filesystem(spark, folder)
    with fs.open_input_stream(f"{root}/manifest.json") as file:
        manifest = json.loads(file.read())
    with fs.open_input_stream(f"{root}/dictionary.bin") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its frames were compressed with"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in itertools.chain.from_iterable(map(_coalesce_frame_reads, batches)):
            offsets = lengths_to_offsets(batch["byte_length"].to_numpy()).tolist()
            with fs.open_input_file(f"{root}/frames/{batch['file'][0]}") as file:
                frames = file.read_at(offsets[-1], batch["byte_offset"][0].as_py())
            payloads = (
                decompressor.decompress(frames[start:stop])
                for start, stop in itertools.pairwise(offsets)
            )
            ids = [
                np.frombuffer(payload, f"<u{manifest['id_bytes']}")
                .astype("<u4")
                .tobytes()
                for payload in payloads
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "start": batch["start"], "ids": ids}
            )

    preceding_files = Window.orderBy("first_doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    files = spark.read.parquet(f"{folder}/files").select(
        "file", F.sum("n_tokens").over(preceding_files).alias("before")
    )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    index = index if doc_ids is None else with_ids(index, doc_ids)
    index = index.join(broadcast_if_small(files), "file").selectExpr(
        "*", "coalesce(before, 0) + file_start AS start"
    )
    split_id = expr(f"byte_offset DIV {_TASK_BYTES}")
    partitioned_index = index.repartition("file", split_id).sortWithinPartitions(
        "file", "byte_offset"
    )
    return partitioned_index.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _serialise_tokens(encoder: Encoder, texts: pa.Array, id_bytes: int) -> list[bytes]:
    ids, offsets = encoder.encode(texts)
    return [
        token_ids.tobytes()
        for token_ids in np.split(ids.astype(f"<u{id_bytes}"), offsets[1:-1])
    ]


def _train_dictionary(
    samples: list[bytes], dictionary_bytes: int, compression_level: int
) -> bytes:
    """Train a zstandard dictionary, falling back to a raw-content dictionary if the sample is too small."""
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=8, level=compression_level
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[:dictionary_bytes]


def _coalesce_frame_reads(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows, sorted by file and offset, into contiguous byte ranges that each take one bounded read."""
    file_indices = rows["file"].dictionary_encode().indices.to_numpy()
    offsets = rows["byte_offset"].to_numpy()
    lengths = rows["byte_length"].to_numpy()
    is_boundary = (
        (np.diff(file_indices) != 0)
        | (np.diff(offsets) != lengths[:-1])
        | (np.diff(offsets // _READ_BYTES) != 0)
    )
    for start, stop in itertools.pairwise(
        [0, *(np.flatnonzero(is_boundary) + 1), len(rows)]
    ):
        yield rows.slice(start, stop - start)


def _resolve_filesystem(
    spark: SparkSession, folder: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve the path as Spark does, so that a path without a scheme is not mistaken for an executor-local one."""
    return pyarrow.fs.FileSystem.from_uri(
        Folder(spark, folder).uri().replace("s3a://", "s3://", 1)
    )
