"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is a sequence of shards in ascending ``doc_id`` order. Each shard consists of three
little-endian files:

- ``.tokens``: the concatenated token ids of its documents, as uint16 if they fit, otherwise uint32
- ``.offsets``: uint64 offsets into ``.tokens``, one per document plus a final end offset
- ``.documents``: an int64 id and a one-byte null flag (1 if the id is null) per document

The Parquet table ``manifest`` lists the shards, each with its ``base``: the total number of tokens
in all preceding shards. Each task attempt writes under a unique name and the manifest is written
last, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.arrays import pack_binary_array
from estate_analytics.llm.crowds import has_skewed_key
from estate_analytics.llm.frames import slice_by_bytes
from estate_analytics.llm.storage import Workspace
from estate_analytics.llm.tokenizing import Encoder, WordCache
from estate_analytics.operators.running_totals import with_total_before
from estate_analytics.sinks.filesystem import to_arrow_uri, escape_glob

_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])
_OFFSET_DTYPE = np.dtype("<u8")
_PART_SCHEMA = "part int, name string, token_bytes int, n_documents long, n_tokens long"
_ROW_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"
_TEXT_BYTES_PER_BATCH = 2 << 20
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class RemoteArray:
    """Lazy array for a file that cannot be memory-mapped. Reads only the requested slices."""

    filesystem: FileSystem
    path: str
    dtype: np.dtype

    def __len__(self) -> int:
        return self.filesystem.get_file_info(self.path).size // self.dtype.itemsize

    def __getitem__(self, run: slice) -> np.ndarray:
        itemsize = self.dtype.itemsize
        with self.filesystem.open_input_file(self.path) as file:
            start, end, step = run.indices(file.size() // itemsize)
            data = file.read_at(max(0, end - start) * itemsize, start * itemsize)
        return np.frombuffer(data, self.dtype)[::step]


@dataclass(frozen=True)
class TokenShard:
    """The arrays of one shard. Document ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``."""

    tokens: np.ndarray | RemoteArray
    offsets: np.ndarray
    documents: np.ndarray

    @classmethod
    def open(cls, folder_uri: str, name: str, token_bytes: int) -> TokenShard:
        """Open a shard, memory-mapping local files. Tokens in remote storage are read lazily."""
        filesystem, folder = FileSystem.from_uri(folder_uri)
        is_local = isinstance(filesystem, LocalFileSystem)
        opener = pa.memory_map if is_local else filesystem.open_input_file

        def load_array(suffix: str, dtype: np.dtype | str) -> np.ndarray:
            with opener(f"{folder}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        token_dtype = np.dtype(f"<u{token_bytes}")
        if is_local:
            tokens = load_array("tokens", token_dtype)
        else:
            tokens = RemoteArray(filesystem, f"{folder}/{name}.tokens", token_dtype)
        return cls(
            tokens,
            load_array("offsets", _OFFSET_DTYPE),
            load_array("documents", _DOCUMENT_DTYPE),
        )


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str | Path, *, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the corpus to a new shared folder.

    A null or empty text produces only ``end_id``. Rows are not deduplicated. Rows with the same id
    are ordered by a hash of the text, and null ids sort first. Text that matches one of the
    tokenizer's special tokens is encoded as that token. Very long texts are encoded whole, using
    memory proportional to their length.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, Encoder(definition).largest_id)
    write_shard = partial(
        _write_shard,
        folder_uri=to_arrow_uri(spark, folder),
        definition=spark.sparkContext.broadcast(definition),
        end_id=end_id,
        token_bytes=2 if max_token_id < 2**16 else 4,
    )
    clean_text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    # Partition on the text hash only under skew, since range sampling must then read every text.
    partition_cols = (
        ["doc_id", F.xxhash64("text")] if has_skewed_key(documents) else ["doc_id"]
    )
    sorted_df = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .withColumn("text", clean_text)
    )
    with Workspace(spark) as workspace:
        shards = workspace.keep(sorted_df.mapInArrow(write_shard, _PART_SCHEMA))
        n_tokens = F.col("n_tokens")
        block = F.shiftright("part", 10)
        manifest = with_total_before(
            shards, "base", n_tokens, keys=[], order_by=["part"], block=block
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``tokens``.

    Tokens are returned as packed little-endian uint32 values, regardless of their width on disk.
    """
    manifest = spark.read.parquet(f"{escape_glob(folder)}/manifest")
    partitioned_by_shard = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return partitioned_by_shard.mapInArrow(
        partial(_read_shards, to_arrow_uri(spark, folder)), _ROW_SCHEMA
    )


def validate_output_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder, raising if tasks cannot write to its filesystem or it has a corpus."""
    filesystem, path = FileSystem.from_uri(to_arrow_uri(spark, folder))
    if filesystem.get_file_info(f"{path}/manifest").type != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds token files")
    filesystem.create_dir(path)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    *,
    folder_uri: str,
    definition: Broadcast[str],
    end_id: int,
    token_bytes: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder, cache = _get_cached_encoder(definition.value)
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    filesystem, folder = FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{folder}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{folder}/{name}.documents") as documents_file,
    ):
        offsets_file.write(np.zeros(1, _OFFSET_DTYPE))
        for chunk in chain([first_chunk], chunks):
            ids, ends = encoder.encode(chunk["text"], cache)
            tokens_file.write(np.insert(ids.astype(f"<u{token_bytes}"), ends, end_id))
            offsets_file.write(
                (n_tokens + ends + np.arange(1, len(chunk) + 1)).astype(_OFFSET_DTYPE)
            )
            documents_file.write(_pack_document_records(chunk["doc_id"]))
            n_documents += len(chunk)
            n_tokens += len(ids) + len(chunk)
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "name": [name],
            "token_bytes": pa.array([token_bytes], pa.int32()),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> tuple[Encoder, WordCache]:
    """Return the encoder and word cache that a worker reuses across tasks.

    Losing them only affects performance, not the token ids.
    """
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition), WordCache()


def _pack_document_records(doc_ids: pa.Array) -> bytes:
    fields = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    return np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE).tobytes()


def _read_shards(
    folder_uri: str, manifests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(manifest.to_pylist() for manifest in manifests):
        shard = TokenShard.open(folder_uri, entry["name"], entry["token_bytes"])
        if (len(shard.tokens), len(shard.offsets)) != (
            entry["n_tokens"],
            entry["n_documents"] + 1,
        ):
            raise OSError(
                f"the files of part {entry['name']} do not match the manifest"
            )
        offsets = shard.offsets.astype(np.int64)
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
        ).tolist()
        for start, end in zip(
            batch_starts, [*batch_starts[1:], entry["n_documents"]], strict=True
        ):
            batch_offsets = offsets[start : end + 1]
            documents = shard.documents[start:end]
            ids = shard.tokens[batch_offsets[0] : batch_offsets[-1]].astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["id"].copy(), mask=documents["is_null"].copy()
                    ),
                    "start": entry["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "tokens": pack_binary_array(ids, batch_offsets - batch_offsets[0]),
                }
            )
