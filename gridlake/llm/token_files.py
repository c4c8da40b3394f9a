"""Write a corpus as seekable files of token ids, and read documents back from them.

    <folder>/tokens/*.zst   the shards, range-partitioned by `doc_id`
    <folder>/index          Parquet: the shard and frame of each document
    <folder>/manifest       Parquet: each shard's file, size and token offset; written last

Every task attempt writes to a unique file name, and only the attempt that Spark commits is
recorded in the index. Orphan files left by a lost executor are never read.
"""

import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.columns import text_or_empty
from gridlake.llm.encoding import TextEncoder
from gridlake.llm.portions import MAX_BATCH_BYTES, batch_by_size
from gridlake.llm.shards import ShardReader, write_shard
from gridlake.operators.groups import MAX_ROWS_PER_TASK, split_by_group_size, semi_join
from gridlake.sources import files

_INDEX_SCHEMA = "doc_id long, shard int, file string, frame int, n_tokens long"
_MANIFEST_SCHEMA = "shard int, file string, n_docs long, n_tokens long, start long"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int = 0,
    shard_bytes: int = 128 * 2**20,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids by ascending `doc_id` to a new folder.

    `tokenizer_file` is a JSON file from the tokenizers library. Each shard covers about
    `shard_bytes` of text, or less if cores would otherwise be idle. A null or empty text produces
    only `end_id`. Null ids sort first, and ties on `doc_id` are broken by a hash of the text.
    Duplicate rows are preserved, and can span shards if there are more than `task_rows`. Other
    columns are ignored. Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    sharded_df = _partition_into_shards(texts, shard_bytes, task_rows)

    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    write_partition = partial(
        _write_partition,
        files.to_qualified_uri(spark, f"{folder}/tokens"),
        definition,
        end_id,
    )
    with _limit_arrow_batch_size(spark):
        sharded_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )

    by_shard = _read_index(spark, folder).groupBy("shard", "file")
    shard_sizes = by_shard.agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    # This unpartitioned window processes one row per shard: under a million rows for 100 TB.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as `doc_id`, `start`, `n_tokens` and `token_ids`, verifying checksums.

    `start` is the document's token offset in the corpus. If `requested_ids` is given, only the
    frames for its `doc_id` values are read. With `packed`, token ids are returned as binary
    (little-endian 32-bit integers) instead of an array.
    """
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    n_shards = shards.count()
    if requested_ids is None:
        shards = shards.withColumn("frames", F.lit(None).cast("array<int>"))
    else:
        index = semi_join(_read_index(spark, folder), requested_ids, ["doc_id"])
        frames = index.groupBy("shard").agg(
            F.sort_array(F.collect_list("frame")).alias("frames")
        )
        shards = shards.join(frames, "shard")

    read_partition = partial(
        _read_partition, files.to_qualified_uri(spark, f"{folder}/tokens"), packed
    )
    ids_type = "binary" if packed else "array<int>"
    return shards.repartitionById(max(n_shards, 1), "shard").mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    )


def _partition_into_shards(
    texts: DataFrame, shard_bytes: int, task_rows: int
) -> DataFrame:
    """Range-partition and sort the texts, one partition per shard, adding null-text padding rows.

    Spark balances ranges by row count. Each text gets one padding row per multiple of the mean
    text length, so that id ranges with long texts are split into more shards.
    """
    n_rows, n_bytes = texts.agg(F.count("*"), F.sum(F.length("text") + 1)).first()
    cores = texts.sparkSession.sparkContext.defaultParallelism
    # Round up to a multiple of the core count so the last wave of tasks leaves no cores idle.
    n_shards = cores * math.ceil((n_bytes or 1) / (cores * shard_bytes))

    n_padding_rows = (F.length("text") * (n_rows / (n_bytes or 1))).cast("int")
    salted_df = _salt_duplicates(texts, task_rows).withColumn(
        "hash", F.xxhash64("text")
    )
    padded_df = salted_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), n_padding_rows))
    )
    padded_df = padded_df.withColumn("text", F.when(F.col("slot") == 0, F.col("text")))
    sort_keys = "doc_id", "hash", "repeat"
    partitioned_df = padded_df.drop("slot").repartitionByRange(n_shards, *sort_keys)
    return partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")


def _salt_duplicates(texts: DataFrame, task_rows: int) -> DataFrame:
    """Add a salt column, `repeat`, that numbers duplicates for ids with over `task_rows` rows.

    Duplicates are counted and regenerated, because a random salt would change on task retry.
    """
    regular_df, skewed_df = split_by_group_size(texts, ["doc_id"], task_rows)
    regular_df = regular_df.withColumn("repeat", F.lit(0))
    if skewed_df is None:
        return regular_df
    chunk_start = F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(task_rows)))
    chunks = (
        skewed_df.groupBy("doc_id", "text").count().withColumn("first", chunk_start)
    )
    # An explicit partition count stops AQE from coalescing partitions before the explode.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.explode(
        F.sequence("first", F.least(F.col("first") + task_rows, "count") - 1)
    )
    return regular_df.union(
        chunks.repartition(n_partitions, *chunks.columns).select("doc_id", "text", salt)
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size in bytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _write_partition(
    folder_uri: str,
    definition: Broadcast,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    arrow_rows = chain.from_iterable(zip(*batch) for batch in batches)
    rows = (
        (doc_id.as_py(), text.as_py()) for doc_id, text in arrow_rows if text.is_valid
    )
    if (first_row := next(rows, None)) is None:
        return
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = TextEncoder(definition.value)
    end_token = np.array([end_id], "<u4")
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4

    def encode_documents() -> Iterator[tuple[int | None, np.ndarray]]:
        for doc_batch in batch_by_size(
            chain([first_row], rows), lambda row: len(row[1])
        ):
            doc_ids, texts = zip(*doc_batch)
            yield from zip(
                doc_ids,
                (np.concatenate([ids, end_token]) for ids in encoder.encode(texts)),
            )
            pa.default_memory_pool().release_unused()

    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:07d}-{uuid.uuid4().hex}.zst"
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        f"{folder}/{file_name}", None, buffer_size=2**20
    ) as file:
        index_entries = write_shard(file, encode_documents(), id_bytes)

    doc_ids, token_counts = zip(*index_entries)
    yield pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "shard": np.full(len(index_entries), shard_id, np.int32),
            "file": pa.repeat(file_name, len(index_entries)),
            "frame": np.arange(len(index_entries), dtype=np.int32),
            "n_tokens": pa.array(token_counts, pa.int64()),
        }
    )


def _read_partition(
    folder_uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri)

    def read_documents() -> Iterator[tuple[int | None, int, np.ndarray]]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{folder}/{shard['file']}") as file:
                reader = ShardReader(file)
                for frame in shard["frames"] or range(len(reader.doc_ids)):
                    token_offset = shard["start"] + reader.starts[frame]
                    yield reader.doc_ids[frame], token_offset, reader.token_ids(
                        frame
                    ).astype("<i4")

    for doc_batch in batch_by_size(
        read_documents(), lambda document: document[2].nbytes
    ):
        doc_ids, token_offsets, token_ids = zip(*doc_batch)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": pa.array(token_offsets, pa.int64()),
                "n_tokens": pa.array(map(len, token_ids), pa.int64()),
                "token_ids": pa.array(
                    map(np.ndarray.tobytes, token_ids) if packed else token_ids
                ),
            }
        )
