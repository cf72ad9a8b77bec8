"""Pre-shuffled shards of token ids, stored in training order.

A keyed permutation assigns each sequence a global slot, and each slot range is written as one file of fixed-stride
records. A trainer gets shuffled data from sequential reads and needs only a slot number to resume.

    shard-00000000.bin …   little-endian unsigned ids, `sequence_length` per slot, with no header
    _index/                Parquet: the sequence id, unpadded token count and documents of each slot
    _layout.json           the `ShardLayout`, written last as the completion marker
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthscope.llm.arrays import (
    BLOCK_BYTES,
    group_offsets,
    lengths_to_offsets,
    split_batches,
)
from hearthscope.llm.frames import (
    join_lookup_table,
    as_long_id,
    map_batches,
    as_valid_utf8,
)
from hearthscope.llm.permutation import FeistelPermutation
from hearthscope.llm.taskfiles import create_output_folder, open_file, whole_file
from hearthscope.llm.tokens import Vocabulary, serialize_token_ids, map_token_ids
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.workspace import materialize_as_table, releasing_shuffles

DOCUMENTS_PER_STREAM = 512
# Capped because one count per stream is collected and broadcast. Past the cap, streams get longer instead.
MAX_STREAMS = 1 << 18

_SEQUENCE_SCHEMA = pa.schema(
    [
        ("stream", pa.int64()),
        ("place", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int32())),
        ("ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot in the shard files."""

    n_sequences: int
    key: str
    sequence_length: int = 4096
    id_bytes: int = 2
    slots_per_shard: int = 4096
    pad_id: int = 0

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (2, 4)
            or min(self.sequence_length, self.slots_per_shard) < 1
        ):
            raise ValueError(f"not a usable layout: {self}")

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_sequences / self.slots_per_shard)

    def slots(self, shard: int) -> range:
        return range(
            shard * self.slots_per_shard,
            min((shard + 1) * self.slots_per_shard, self.n_sequences),
        )


def get_shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_training_shards(
    documents: DataFrame,
    path: str,
    key: str,
    *,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 4096,
    slots_per_shard: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ShardLayout:
    """Tokenize documents, pack the ids into sequences and write them under `path`, shuffled by `key`.

    `end_id` is appended to each text, so a null or empty text produces only that id. Long texts span multiple
    sequences. Duplicate rows are all written, and null ids are preserved in the index. Empty input returns a layout
    with no shards. The output depends only on the rows and arguments, not on row order or partitioning.
    """
    id_bytes = 2 if max(vocabulary.size - 1, end_id) < 1 << 16 else 4
    texts = documents.select(
        as_long_id(id_col).alias("doc_id"), as_valid_utf8(text_col).alias("text")
    )
    sequences = build_sequences(texts, vocabulary, end_id, sequence_length, id_bytes)
    layout = ShardLayout(
        sequences.count(),
        key,
        sequence_length,
        id_bytes,
        slots_per_shard,
        pad_id=end_id,
    )
    write_shards(sequences, path, layout)
    return layout


def build_sequences(
    texts: DataFrame, vocabulary: Vocabulary, end_id: int, length: int, id_bytes: int
) -> DataFrame:
    """Tokenize rows of `doc_id` and `text` and pack them into sequences of `length` tokens.

    Returns a 0-based `sequence_id`, `doc_ids`, the token count per document in `doc_tokens`, and `ids` as bytes.

    Documents are hash-partitioned into streams that are packed independently, so only the last sequence of a stream
    can be short. Duplicates of a document are placed later in its stream rather than right after the first copy. A
    row with more than `DOCUMENTS_PER_STREAM` copies is salted to spread it across all streams.
    """

    def to_record_batch(
        batch: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": serialize_token_ids(ids, offsets, id_bytes),
            }
        )

    def pack_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in split_batches(batches, "ids") for row in batch.to_pylist()
        )
        sequences = (
            {"stream": stream, "place": position, **sequence}
            for stream, stream_rows in groupby(rows, itemgetter("stream"))
            for position, sequence in enumerate(
                _split_stream(stream_rows, length * id_bytes, id_bytes)
            )
        )
        while chunk := list(
            islice(sequences, 1 + BLOCK_BYTES // (length * id_bytes + 256))
        ):
            yield pa.RecordBatch.from_pylist(chunk, _SEQUENCE_SCHEMA)

    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    n_streams = min(MAX_STREAMS, 1 + texts.count() // DOCUMENTS_PER_STREAM)
    streams = (
        _tokenize_with_salt(
            texts,
            lambda df: map_token_ids(
                df, vocabulary, end_id, to_record_batch, "doc_id long, ids binary"
            ),
        )
        .select(
            "doc_id",
            "ids",
            F.pmod(F.xxhash64("doc_id", "ids", "salt"), F.lit(n_streams)).alias(
                "stream"
            ),
        )
        .repartition("stream")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("stream", "doc_id").orderBy("ids")),
        )
        .sortWithinPartitions("stream", "copy", "doc_id")
    )
    with releasing_shuffles(texts.sparkSession):
        sequences = materialize_as_table(
            map_batches(streams, pack_sequences, from_arrow_schema(_SEQUENCE_SCHEMA)),
            compression="zstd",
        )
    counts = sequences.groupBy("stream").count().toArrow().sort_by("stream")
    stream_offsets = pa.table(
        {
            "stream": counts["stream"],
            "first": lengths_to_offsets(counts["count"].to_numpy())[:-1],
        }
    )
    with_offsets = sequences.join(
        F.broadcast(texts.sparkSession.createDataFrame(stream_offsets)), "stream"
    )
    return with_offsets.select(
        (F.col("first") + F.col("place")).alias("sequence_id"),
        "doc_ids",
        "doc_tokens",
        "ids",
    )


def write_shards(
    sequences: DataFrame, path: str, layout: ShardLayout, n_passes: int = 4
) -> None:
    """Write each sequence's `ids` to its slot, padded to the stride, and the remaining columns to the index.

    `sequence_id` must cover 0 … `n_sequences` - 1 without duplicates, and `path` must be empty. Each shard is one
    range partition of the slots. Shards are written in `n_passes` passes, each of which rereads `sequences` and
    shuffles only its own shard range, so executor disks never hold the whole corpus.
    """
    spark = sequences.sparkSession
    folder = create_output_folder(spark, path)
    permutation = FeistelPermutation(layout.n_sequences, layout.key)
    slot_udf = F.arrow_udf(
        lambda sequence_ids: pa.array(permutation.forward(sequence_ids.to_numpy())),
        "long",
    )
    with_slots = sequences.withColumn(
        "slot", slot_udf.asNondeterministic()("sequence_id")
    ).withColumns(
        {
            "shard": F.expr(f"slot div {layout.slots_per_shard}"),
            "n_tokens": F.expr(f"octet_length(ids) div {layout.id_bytes}"),
        }
    )
    write_partition = partial(_write_shard_files, folder=folder, layout=layout)
    n_partitions = max(1, layout.n_shards)
    shards_per_pass = math.ceil(n_partitions / n_passes)
    for first_shard in range(0, n_partitions, shards_per_pass):
        # Slots are dense, so the partition boundaries are known without sampling.
        partition_id = (F.col("shard") - first_shard).cast("int")
        partitioned = with_slots.where(
            partition_id.between(0, shards_per_pass - 1)
        ).repartitionById(shards_per_pass, partition_id)
        index = map_batches(
            partitioned.sortWithinPartitions("slot"),
            write_partition,
            with_slots.drop("ids").schema,
        )
        with releasing_shuffles(spark):
            index.write.mode("append").parquet(f"{folder}/_index/slots")
    if read_index(spark, folder).count() != layout.n_sequences:
        raise ValueError(f"the layout promises {layout.n_sequences} sequences")
    FileSystem(spark, folder).create_text(
        f"{folder}/_layout.json", json.dumps(asdict(layout))
    )


def read_layout(spark: SparkSession, path: str) -> ShardLayout:
    filesystem = FileSystem(spark, path)
    if not filesystem.exists(f"{path}/_layout.json"):
        raise FileNotFoundError(f"{path} holds no complete set of shards")
    return ShardLayout(**json.loads(filesystem.read_text(f"{path}/_layout.json")))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per `slot` with its `shard`, `sequence_id`, unpadded `n_tokens` and any extra columns."""
    return spark.read.parquet(f"{path}/_index/slots")


def read_shards(spark: SparkSession, path: str, start_slot: int = 0) -> DataFrame:
    """Read `slot` and padded `ids` from `start_slot` onward, seeking directly to it without opening earlier shards."""
    layout = read_layout(spark, path)
    folder = FileSystem(spark, path).address(path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slots = layout.slots(shard)
            for first_slot, ids in iter_slots(
                folder, layout, max(start_slot, slots.start), slots.stop
            ):
                serialized = serialize_token_ids(
                    ids.ravel(),
                    np.arange(len(ids) + 1) * layout.sequence_length,
                    layout.id_bytes,
                )
                yield pa.record_batch(
                    {
                        "slot": np.arange(first_slot, first_slot + len(ids)),
                        "ids": serialized,
                    }
                )

    shards = range(start_slot // layout.slots_per_shard, layout.n_shards)
    return map_batches(
        spark.range(shards.start, shards.stop, 1, max(1, len(shards))),
        read_partition,
        "slot long, ids binary",
    )


def iter_slots(
    folder: str, layout: ShardLayout, start: int, stop: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Read slots in training order, yielding each block's first slot number and an id matrix with one row per slot."""
    stop = min(stop, layout.n_sequences)
    while start < stop:
        shard, slot_offset = divmod(start, layout.slots_per_shard)
        end = min(stop, layout.slots(shard).stop)
        with open_file(get_shard_path(folder, shard)) as file:
            file.seek(slot_offset * layout.stride)
            while start < end:
                n_slots = min(end - start, 1 + BLOCK_BYTES // layout.stride)
                ids = np.frombuffer(
                    file.read(n_slots * layout.stride), f"<u{layout.id_bytes}"
                )
                yield start, ids.reshape(n_slots, layout.sequence_length)
                start += n_slots


def _tokenize_with_salt(
    texts: DataFrame, tokenize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Tokenize rows into `doc_id` and `ids`, with a `salt` that numbers duplicates of a hot key and is null otherwise.

    Hot-key rows are aggregated to counts and exploded again, so salts don't depend on row order or partitioning.
    """
    null_salt = F.lit(None).cast("long")
    keyed = texts.withColumn("key", F.xxhash64("doc_id"))
    hot_keys = materialize_as_table(
        keyed.groupBy("key").count().where(F.col("count") > DOCUMENTS_PER_STREAM)
    )
    if not (n_hot_keys := hot_keys.count()):
        return tokenize(texts).withColumn("salt", null_salt)
    with_counts = join_lookup_table(keyed, hot_keys, "key", "left", n_hot_keys)
    unsalted = tokenize(with_counts.where(F.col("count").isNull())).withColumn(
        "salt", null_salt
    )
    duplicate_counts = (
        tokenize(with_counts.where(F.col("count").isNotNull()))
        .groupBy("doc_id", "ids")
        .count()
    )
    # Explode in two stages with a shuffle in between, limiting each row's fan-out to ceil(sqrt(count)) per stage.
    step = F.ceil(F.sqrt("count"))
    max_salt = F.col("count") - 1
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_ranges = duplicate_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_salt, step))
    )
    salt = F.explode(
        F.sequence("first", F.least(F.col("first") + step - 1, max_salt))
    ).alias("salt")
    return unsalted.union(
        salt_ranges.repartition(n_partitions, "doc_id", "ids", "first").select(
            "doc_id", "ids", salt
        )
    )


def _split_stream(
    documents: Iterable[dict], stride: int, id_bytes: int
) -> Iterator[dict]:
    doc_ids, doc_tokens, ids = [], [], bytearray()
    for document in documents:
        remaining = memoryview(document["ids"])
        while remaining:
            chunk = remaining[: stride - len(ids)]
            remaining = remaining[stride - len(ids) :]
            doc_ids.append(document["doc_id"])
            doc_tokens.append(len(chunk) // id_bytes)
            ids += chunk
            if len(ids) == stride:
                yield {"doc_ids": doc_ids, "doc_tokens": doc_tokens, "ids": ids}
                doc_ids, doc_tokens, ids = [], [], bytearray()
    if ids:
        yield {"doc_ids": doc_ids, "doc_tokens": doc_tokens, "ids": ids}


def _write_shard_files(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    padding = np.full(
        layout.sequence_length, layout.pad_id, f"<u{layout.id_bytes}"
    ).tobytes()
    chunks = (
        batch.slice(start, stop - start)
        for batch in split_batches(batches, "ids")
        for start, stop in pairwise(group_offsets(batch, ["shard"]))
    )
    for shard, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        expected_slots = iter(layout.slots(shard))
        with whole_file(get_shard_path(folder, shard)) as file:
            for chunk in shard_chunks:
                for slot, ids in zip(
                    chunk["slot"].to_pylist(), chunk["ids"].to_pylist()
                ):
                    if (
                        slot != next(expected_slots, None)
                        or ids is None
                        or len(ids) > layout.stride
                    ):
                        raise ValueError(
                            f"a sequence at slot {slot} is missing, repeated or too long"
                        )
                    file.write(ids + padding[len(ids) :])
                yield chunk.drop_columns("ids")
