"""Store token ids as Arrow files that a training job can memory-map.

A token folder contains shards in the Arrow IPC file format, which is the stream format plus a
footer that indexes every batch. Documents are concatenated in ascending id order, each terminated
by an end-of-sequence (EOS) token, and packed into fixed-length rows:

* `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
* `attention_mask`: a fixed-size list of booleans, false for the padding in a shard's last row;
* `doc_ids` and `doc_starts`: the documents that start in the row, and their offsets within it.

Shards are uncompressed to allow zero-copy reads of any row. The Parquet table `manifest` lists the
shards. Each task attempt writes its own file, and Spark commits the manifest row of only one
attempt, so orphaned files from lost executors are never read.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from balcao.llm.arrays import from_lists, lengths_to_offsets, row_indices, to_lists
from balcao.llm.columns import sanitized_text
from balcao.llm.tasks import prepare
from balcao.llm.tokenizing import ChunkCache, pack_ids, read_tokenizer

_MANIFEST_SCHEMA = (
    "shard long, file string, n_documents long, n_tokens long, n_sequences long"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    pad_id: int = 0,
) -> None:
    """Encode full texts with the tokenizers library and write them to a new token folder.

    `folder` must be an absolute path or URI that all executors share and PyArrow can open. If it
    already has a manifest, the job fails without changing anything. Each `doc_id` range partition
    becomes one shard. A null or empty text is encoded as just the EOS token, and a long text spans
    as many rows as needed. Null ids sort first. Rows with duplicate ids are all written, ordered
    deterministically by text hash.
    """
    if sequence_length < 1 or min(eos_id, pad_id) < 0:
        raise ValueError(
            "The sequence length must be positive, and ids must not be negative."
        )
    spark = docs.sparkSession
    prepare(spark)
    encoder = _CachedEncoder(read_tokenizer(tokenizer_path), eos_id)
    id_type = np.uint16 if max(encoder.largest_id(), pad_id) < 1 << 16 else np.uint32
    layout = _ShardLayout(sequence_length, pad_id, id_type)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            encoded_batches = (
                (batch["doc_id"], *broadcast_encoder.value.encode(batch["text"]))
                for batch in chain([first_batch], batches)
            )
            yield _write_shard(
                folder, TaskContext.get().partitionId(), layout, encoded_batches
            )

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its counts and its global token offset, `first_token`."""
    # This unpartitioned window is small: it holds only one row per shard.
    window = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return shards.withColumn(
        "first_token", coalesce(F.sum("n_tokens").over(window), lit(0))
    )


def read_documents(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset without padding) and `token_ids`.

    If `packed` is set, return the ids as `token_bytes`: little-endian unsigned 32-bit integers.
    """
    prepare(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for docs in _iter_document_batches(
                _open(f"{folder}/{shard['file']}"), shard["first_token"]
            ):
                yield (
                    docs.set_column(2, "token_bytes", pack_ids(docs[2]))
                    if packed
                    else docs
                )

    shards = read_manifest(spark, folder)
    partitioned_shards = shards.repartitionById(
        max(shards.count(), 1), col("shard").cast("int")
    )
    token_field = "token_bytes binary" if packed else "token_ids array<int>"
    return partitioned_shards.mapInArrow(
        read_shards, f"doc_id long, start long, {token_field}"
    )


class TokenSequences:
    """Random-access dataset over a token folder for training loops. Requires no SparkSession."""

    def __init__(self, folder: str):
        fs, path = FileSystem.from_uri(f"{folder}/manifest")
        shards = pq.read_table(path, filesystem=fs).sort_by("shard")
        self._uris = [f"{folder}/{name}" for name in shards["file"].to_pylist()]
        self._offsets = lengths_to_offsets(shards["n_sequences"].to_numpy()).tolist()

    def __len__(self) -> int:
        return self._offsets[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a row's token ids and attention mask, as zero-copy views on a local filesystem."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard = bisect_right(self._offsets, index) - 1
        reader = _open(self._uris[shard])
        sequence_length = reader.schema.field("input_ids").type.list_size
        batch_index, row = divmod(
            index - self._offsets[shard], _rows_per_batch(sequence_length)
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class _CachedEncoder:
    """A `Tokenizer` wrapper with a word-level cache, serialized as its JSON definition."""

    def __init__(self, definition: str, eos_id: int):
        self._definition = definition
        self._end_id = eos_id

    def largest_id(self) -> int:
        return max(
            self._end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the start offsets."""
        ids, offsets = from_lists(self._cache.encode(texts))
        ids_with_eos = np.insert(ids.to_numpy(), offsets[1:], self._end_id)
        return ids_with_eos, offsets[:-1] + np.arange(len(texts))

    @cached_property
    def _cache(self) -> ChunkCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_chunks(chunks: list[str]) -> pa.ListArray:
            encoded = tokenizer.encode(
                chunks, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(chunks) + 1))
            return to_lists(pa.array(encoded.ids, pa.int32()), offsets)

        special_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return ChunkCache(encode_chunks, special_tokens)


@dataclass(frozen=True)
class _ShardLayout:
    """The row format of a shard: sequence length, padding id and token id dtype."""

    length: int
    pad_id: int
    id_type: type

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(self.id_type), self.length),
                "attention_mask": pa.list_(pa.bool_(), self.length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )

    def batch(
        self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray
    ) -> pa.RecordBatch:
        """Split token ids into fixed-length rows, padding the last row."""
        padded = np.append(
            ids, np.full(-len(ids) % self.length, self.pad_id, ids.dtype)
        )
        row_offsets = np.searchsorted(
            starts, np.arange(0, len(padded) + 1, self.length)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(padded.astype(self.id_type), self.length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), self.length
            ),
            to_lists(doc_ids, row_offsets),
            to_lists((starts % self.length).astype(np.int32), row_offsets),
        ]
        return pa.record_batch(columns, schema=self.schema)


class _TokenBuffer:
    """A FIFO buffer of token ids that tracks document start offsets."""

    def __init__(self):
        self.doc_ids = pa.array([], pa.int64())
        self.ids = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.taken = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        self.starts = np.concatenate((self.starts, starts + len(self.ids)))
        self.ids = np.concatenate((self.ids, ids), dtype=np.int32)

    def take(self, count: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Remove and return the first `count` token ids and the documents that start among them."""
        n_documents = np.searchsorted(self.starts, count)
        head = self.doc_ids[:n_documents], self.ids[:count], self.starts[:n_documents]
        self.doc_ids, self.ids = self.doc_ids[n_documents:], self.ids[count:]
        self.starts = self.starts[n_documents:] - count
        self.taken += count
        return head


def _write_shard(
    folder: str,
    shard: int,
    layout: _ShardLayout,
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Stream batches of encoded documents to a new shard file and return its manifest row."""
    file_name = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    batch_tokens = _rows_per_batch(layout.length) * layout.length
    buffer, n_documents = _TokenBuffer(), 0
    with (
        fs.open_output_stream(f"{path}/{file_name}") as sink,
        pa.ipc.new_file(sink, layout.schema) as writer,
    ):
        for doc_ids, ids, starts in encoded_batches:
            buffer.append(doc_ids, ids, starts)
            n_documents += len(doc_ids)
            while len(buffer.ids) > batch_tokens:
                writer.write_batch(layout.batch(*buffer.take(batch_tokens)))
        writer.write_batch(layout.batch(*buffer.take(len(buffer.ids))))
    counts = {
        "n_tokens": buffer.taken,
        "n_sequences": -(-buffer.taken // layout.length),
    }
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, "file": file_name, "n_documents": n_documents, **counts}]
    )


def _iter_document_batches(
    reader: pa.ipc.RecordBatchFileReader, first_token: int
) -> Iterator[pa.RecordBatch]:
    buffer = _TokenBuffer()
    for index in range(reader.num_record_batches):
        batch = reader.get_batch(index)
        doc_starts, offsets = from_lists(batch["doc_starts"])
        starts = (
            row_indices(offsets) * batch["input_ids"].type.list_size
            + doc_starts.to_numpy()
        )
        ids = batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        buffer.append(batch["doc_ids"].flatten(), ids.to_numpy(), starts)
        # Keep the last document buffered until the final batch, as it may continue in the next one.
        flush_size = (
            len(buffer.ids)
            if index == reader.num_record_batches - 1
            else buffer.starts[-1]
        )
        if flush_size:
            global_offset = first_token + buffer.taken
            doc_ids, ids, starts = buffer.take(flush_size)
            token_ids = to_lists(ids, np.append(starts, flush_size))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts + global_offset,
                    "token_ids": token_ids,
                }
            )


def _rows_per_batch(sequence_length: int) -> int:
    return max(_TOKENS_PER_BATCH // sequence_length, 1)


def _open(uri: str) -> pa.ipc.RecordBatchFileReader:
    fs, path = FileSystem.from_uri(uri)
    is_local = isinstance(fs, LocalFileSystem)
    return pa.ipc.open_file(
        pa.memory_map(path) if is_local else fs.open_input_file(path)
    )
