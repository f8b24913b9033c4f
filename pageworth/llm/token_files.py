"""Store a tokenized corpus in binary files that support random access to individual tokens.

The output folder contains `data/*.dac` files, each a sequence of segments (see `dac`), and a
Parquet `index` table with one row per segment. Each task attempt writes a uniquely named file. The
index is written last and lists only the attempts that Spark committed, so executor loss can leave
orphaned files but cannot corrupt the result.

Tasks access the files through `pyarrow.fs`. If the storage is accessible only to Spark, `data` is
instead a Parquet table with one segment per row, and Spark handles the I/O.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.llm.batches import chunks, task_step
from pageworth.llm.corpus import Corpus
from pageworth.llm.dac import Segment, encode_segment
from pageworth.llm.parcels import MAX_TASKS
from pageworth.llm.tokens import (
    ENCODING_BYTES,
    END_ID,
    Encoder,
    to_binary,
    tokenizer_path,
)
from pageworth.operators.lookups import look_up
from pageworth.operators.sequences import Sequences, agg_preceding
from pageworth.runtime import materialize, scratch_scope, task_count

_SEGMENT_SCHEMA = (
    "file string, offset long, bytes long, file_doc_id long, first_doc_id long, "
    "last_doc_id long, n_tokens long, content binary"
)
# Bin size in tokens for the join key, so positions can be matched to segments with an equi-join.
_TOKENS_PER_KEY = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    file_text_bytes: int = 64 * 2**20,
) -> None:
    """Tokenize the documents and write them to a new `folder` in ascending `doc_id` order.

    Every document ends with `end_id`, so null or empty text encodes to that single token. Long
    texts are never truncated. Each file covers about `file_text_bytes` of text, or more if the file
    count would exceed `MAX_TASKS`. See `Corpus` for how null and duplicate ids are handled. Other
    columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    corpus = Corpus(docs)
    tokenizer_file = tokenizer_path(tokenizer)
    data_path = filesystem.join(folder, "data")
    filesystem.make_folder(spark, data_path)
    uri = _data_uri(spark, folder) if _is_reachable(_data_uri(spark, folder)) else None
    write_partition = partial(_write_file, data=uri, path=tokenizer_file, end_id=end_id)
    num_files = task_count(spark, min(corpus.text_bytes / file_text_bytes, MAX_TASKS))
    sorted_df = corpus.texts.repartitionByRange(
        num_files, "doc_id"
    ).sortWithinPartitions("doc_id")
    with scratch_scope():
        segments = sorted_df.mapInArrow(write_partition, _SEGMENT_SCHEMA)
        if uri:
            segments = materialize(segments, drop_shuffles=True)
        else:
            segments.write.parquet(data_path, mode="append", compression="none")
            segments = _read_segment_table(spark, folder)
        segments = segments.drop("content")
        stream = Sequences(keys=["stream"], order=["first_doc_id"], slice="file_doc_id")
        index = stream.fold(
            segments.withColumn("stream", F.lit(0)),
            first_token=agg_preceding(F.sum, "n_tokens"),
        )
        index = index.fillna(0, "first_token").drop("stream", "file_doc_id")
        index.write.parquet(filesystem.join(folder, "index"))


def read_token_files(
    spark: SparkSession, folder: str, task_bytes: int = 64 * 2**20
) -> DataFrame:
    """Read all documents as `doc_id`, `start` (the global token offset) and `ids`.

    Each task decodes about `task_bytes` of data, keeping recomputation cheap after executor loss.
    """
    index = _read_index(spark, folder)
    stored_bytes = index.agg(F.sum("bytes")).first()[0] or 0
    num_tasks = task_count(spark, min(stored_bytes / task_bytes, MAX_TASKS))
    segments = _with_content(index.repartition(num_tasks, "file", "offset"), folder)
    read_partition = partial(_read_documents, data=_data_uri(spark, folder))
    return segments.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `doc_id` and `token` at each global `position`, decoding only those tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    key_bounds_sql = f"first_token div {_TOKENS_PER_KEY}, (first_token + n_tokens - 1) div {_TOKENS_PER_KEY}"
    segments = _read_index(spark, folder).withColumn(
        "key", F.expr(f"explode(sequence({key_bounds_sql}))")
    )
    requests = positions.selectExpr(
        "bigint(position)", f"position div {_TOKENS_PER_KEY} AS key"
    )
    read_partition = partial(_read_tokens, data=_data_uri(spark, folder))
    segment_requests = (
        look_up(requests, segments, ["key"])
        .filter("position >= first_token AND position < first_token + n_tokens")
        .groupBy(segments.columns)
        .agg(F.collect_set("position").alias("positions"))
    )
    tokens = _with_content(segment_requests, folder).mapInArrow(
        read_partition, "position long, doc_id long, token long"
    )
    return look_up(requests.drop("key"), materialize(tokens), ["position"])


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    schema = "file string, offset long, bytes long, first_token long, n_tokens long"
    return spark.read.schema(schema).parquet(filesystem.join(folder, "index"))


def _data_uri(spark: SparkSession, folder: str) -> str:
    return filesystem.qualify_path(spark, filesystem.join(folder, "data"))


def _is_reachable(uri: str) -> bool:
    """Return whether `pyarrow.fs` can access a folder created by Spark."""
    try:
        arrow_fs, path = fs.FileSystem.from_uri(uri)
        return arrow_fs.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _read_segment_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(filesystem.join(folder, "data"))


def _with_content(entries: DataFrame, folder: str) -> DataFrame:
    """Join segment `content` onto index entries if the segments are stored in a Parquet table."""
    spark = entries.sparkSession
    if not filesystem.holds(spark, filesystem.join(folder, "data"), "*.parquet"):
        return entries
    contents = _read_segment_table(spark, folder).select("file", "offset", "content")
    return entries.join(contents, ["file", "offset"])


@task_step
def _write_file(
    batches: Iterator[pa.RecordBatch], data: str | None, path: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    chunk_iter = chunks(batches, ENCODING_BYTES)
    first_chunk = next(chunk_iter, None)
    if first_chunk is None:
        return
    file_name = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.dac"
    encoder, bytes_written = Encoder(path), 0
    with ExitStack() as stack:
        if data:
            arrow_fs, folder = fs.FileSystem.from_uri(data)
            file = stack.enter_context(
                arrow_fs.open_output_stream(f"{folder}/{file_name}")
            )
        for chunk in chain([first_chunk], chunk_iter):
            doc_ids = chunk["doc_id"].to_numpy()
            token_ids, offsets = encoder.encode(chunk["text"], end_id)
            encoded = encode_segment(doc_ids, offsets, token_ids)
            if data:
                file.write(encoded)
            segment = {
                "file": file_name,
                "offset": bytes_written,
                "bytes": len(encoded),
                "file_doc_id": first_chunk["doc_id"][0].as_py(),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_tokens": len(token_ids),
                "content": b"" if data else encoded,
            }
            bytes_written += len(encoded)
            yield pa.RecordBatch.from_pylist([segment])


def _read_documents(
    batches: Iterator[pa.RecordBatch], data: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            segment = _open_segment(data, entry)
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": entry["first_token"] + segment.offsets[:-1],
                    "ids": to_binary(segment.all_ids(), segment.offsets),
                }
            )


def _read_tokens(
    batches: Iterator[pa.RecordBatch], data: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry, requested_positions in zip(
            batch.drop_columns("positions").to_pylist(), batch["positions"]
        ):
            positions = requested_positions.values.to_numpy()
            segment = _open_segment(data, entry)
            local_positions = positions - entry["first_token"]
            row_indices = (
                np.searchsorted(segment.offsets, local_positions, side="right") - 1
            )
            yield pa.record_batch(
                {
                    "position": positions,
                    "doc_id": segment.doc_ids[row_indices],
                    "token": segment.ids_at(local_positions).astype(np.int64),
                }
            )


def _open_segment(data: str, entry: dict) -> Segment:
    """Load a segment from inline `content` if present, else from its file (memory-mapped if local)."""
    if "content" in entry:
        return Segment(pa.py_buffer(entry["content"]))
    arrow_fs, path = fs.FileSystem.from_uri(f"{data}/{entry['file']}")
    is_local = isinstance(arrow_fs, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else arrow_fs.open_input_file(path) as file:
        file.seek(entry["offset"])
        return Segment(file.read_buffer(entry["bytes"]))
