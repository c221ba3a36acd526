"""Write a corpus as shards of token ids and read documents back with random access.

Documents are range-partitioned by id, and each task streams its partition into files of bounded size
(:mod:`tieout.llm.seekable`). Each task attempt writes to unique file names, and only files listed in
the manifest belong to the corpus. A lost executor may therefore leave an orphaned file, but it cannot
corrupt or duplicate a shard. Tasks access the files through ``pyarrow.fs``.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.encoding import Encoder, WordEncoder
from tieout.llm.expressions import nested_literal, sanitize_utf8
from tieout.llm.seekable import ShardReader, ShardWriter
from tieout.operators.skew import running_total
from tieout.runtime.files import Folder
from tieout.runtime.settings import SHUFFLE_PARTITIONS

MANIFEST_NAME = "manifest"
SHARD_TOKENS = 2**26
SHARD_DOCUMENTS = 2**18
BATCH_TOKENS = 2**20
BUFFER_BYTES = 2**20

MANIFEST_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        *(
            (name, pa.int64())
            for name in ("first_doc_id", "last_doc_id", "n_docs", "n_tokens")
        ),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file on the submitting machine and the end-of-document token id.

    Set ``by_word`` if a :class:`WordEncoder` can replace the tokenizer. This compatibility is checked.
    """

    path: str
    end_id: int
    by_word: bool = False


def write_token_shards(
    docs: DataFrame, dest: str, vocabulary: Vocabulary, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Encode every row into shards under ``dest``, in ascending ``doc_id`` order, and return the manifest.

    The manifest is written last and is never overwritten. It lists each shard's ``file``, ``first_doc_id``,
    ``last_doc_id``, ``n_docs``, ``n_tokens`` and ``start``, the number of tokens in all preceding shards.

    Null or empty text is encoded as just the end id, and each text is one frame regardless of length.
    Null ids sort last. Rows with duplicate ids are all written, ordered by text hash. Empty input
    produces an empty manifest, and extra columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, dest)
    if folder.exists(MANIFEST_NAME):
        raise FileExistsError(f"{dest} already holds token shards")
    uri = folder.uri()
    # Python workers keep broadcast values between tasks, so the encoder and its cache are reused too.
    worker_state = spark.sparkContext.broadcast(
        {"json": Path(vocabulary.path).read_text(encoding="utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = (WordEncoder if vocabulary.by_word else Encoder)(
                state["json"]
            )
        encoder = state["encoder"]
        rows = chain.from_iterable(
            zip(
                batch["range"].to_pylist(),
                batch["doc_id"].to_pylist(),
                encoder.encode(batch["text"]),
            )
            for batch in batches
        )
        for shard_index, first_row in enumerate(rows):
            file_name = f"{first_row[0]:07d}-{shard_index:05d}-{uuid4().hex}.zst"
            shard = _write_shard(
                chain([first_row], rows),
                uri,
                file_name,
                encoder,
                vocabulary.end_id,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([shard], MANIFEST_SCHEMA)

    sort_keys = [asc_nulls_last("doc_id"), col("text_hash")]
    text = sanitize_utf8("text")
    keyed = docs.select(
        col("doc_id").cast("long"),
        text.alias("text"),
        xxhash64("text").alias("text_hash"),
    )
    # Salt with the source partition id so that large groups of identical rows spread across many partitions.
    partitioned = keyed.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).select(
        spark_partition_id().alias("range"), "doc_id", "text"
    )
    shards = ordered.mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    ).withColumn("corpus", lit(0))
    with_offsets = running_total(shards, ["corpus"], ["file"], "end", "n_tokens")
    with_offsets.selectExpr(
        *MANIFEST_SCHEMA.names, "end - n_tokens AS start"
    ).write.parquet(f"{folder.path}/{MANIFEST_NAME}")
    return spark.read.parquet(f"{folder.path}/{MANIFEST_NAME}")


def _write_shard(
    rows: Iterable[tuple],
    uri: str,
    file_name: str,
    encoder: Encoder,
    end_id: int,
    shard_tokens: int,
) -> dict:
    """Write rows until the shard is full and return its manifest entry."""
    filesystem, root = FileSystem.from_uri(uri)
    filesystem.create_dir(root)
    end_token = encoder.pack([end_id])
    doc_ids, n_tokens = [], 0
    with filesystem.open_output_stream(
        f"{root}/{file_name}", compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        writer = ShardWriter(file, encoder.id_bytes)
        for _, doc_id, packed in rows:
            writer.add(doc_id, packed + end_token)
            doc_ids.append(doc_id)
            n_tokens += len(packed) // encoder.id_bytes + 1
            if n_tokens >= shard_tokens or len(doc_ids) >= SHARD_DOCUMENTS:
                break
        writer.finish()
    last_doc_id = next(
        (doc_id for doc_id in reversed(doc_ids) if doc_id is not None), None
    )
    return dict(
        zip(
            MANIFEST_SCHEMA.names,
            (file_name, doc_ids[0], last_doc_id, len(doc_ids), n_tokens),
        )
    )


def read_token_shards(
    spark: SparkSession,
    source: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``token_ids`` for stored documents, optionally filtered by ``doc_ids``.

    Only the relevant shards are opened and only matching frames are decompressed. A checksum mismatch
    fails the job. Token ids are an array or, if ``packed``, little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, source)
    uri = folder.uri()
    shards = spark.read.parquet(f"{folder.path}/{MANIFEST_NAME}")
    requested_ids = None if doc_ids is None else set(doc_ids)
    if requested_ids is not None:
        id_array = nested_literal(sorted(requested_ids), "array<bigint>")
        shards = shards.where(
            exists(
                id_array,
                lambda doc_id: doc_id.between(shards.first_doc_id, shards.last_doc_id),
            )
        )
    token_ids_type = pa.binary() if packed else pa.list_(pa.int32())
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("token_ids", token_ids_type)]
    )

    def read_documents(
        reader: ShardReader, shard_start: int
    ) -> Iterator[pa.RecordBatch]:
        indices = np.flatnonzero(
            [
                requested_ids is None or doc_id in requested_ids
                for doc_id in reader.doc_ids
            ]
        )
        for chunk in np.split(
            indices, np.flatnonzero(np.diff(reader.starts[indices] // BATCH_TOKENS)) + 1
        ):
            arrays = [reader.token_ids(i).astype("<i4") for i in chunk]
            token_ids = [array.tobytes() for array in arrays] if packed else arrays
            yield pa.record_batch(
                [
                    [reader.doc_ids[i] for i in chunk],
                    shard_start + reader.starts[chunk],
                    token_ids,
                ],
                schema,
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{shard['file']}") as file:
                yield from read_documents(ShardReader(file), shard["start"])

    n_partitions = max(1, min(shards.count(), SHUFFLE_PARTITIONS.of(shards)))
    return (
        shards.select("file", "start")
        .repartition(n_partitions)
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )
