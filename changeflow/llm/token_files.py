"""Write a corpus as compressed token ids for training, and read it back.

The output directory contains one file per shard (see ``shard_format``) and a Parquet ``manifest``
that lists them. Tasks open the shards through PyArrow file systems, so the directory may be on a
shared disk, HDFS or an object store. Each task attempt writes its own file, and Spark commits the
manifest row of only one attempt. A lost executor can therefore leave an orphan file, but never an
incorrect or duplicate id.
"""

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers.pre_tokenizers import ByteLevel

from changeflow.llm.arrays import to_binary_array, sizes_to_bounds, run_bounds
from changeflow.llm.chunked import (
    ID_TYPE,
    ChunkedEncoder,
    find_chunk_starts,
    supports_chunked_encoding,
    id_array,
    id_type,
    load_tokenizer,
)
from changeflow.llm.shard_format import ShardReader, ShardWriter
from changeflow.llm.tasks import Columns, map_batches
from changeflow.operators.ordered import scan, sum_before
from changeflow.session import shuffle_partitions
from changeflow.sources import files
from changeflow.sources.scratch import materialize

READ_BATCH_IDS = 1 << 20
# The tokenizers library is fastest on texts of a few thousand bytes.
_CHUNKS_PER_CALL = 256
_MANIFEST_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("first_doc_id", "last_doc_id", "n_docs", "n_tokens")
    ]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each text without truncation and write the token ids in ascending ``doc_id`` order.

    One shard is written per non-empty range partition. A null text is treated as empty and gets
    only the EOS token. Rows with the same id are all written, ordered by a hash of their text. Rows
    with a null id cannot be ordered and are dropped, and other columns are ignored. Empty input
    gives a manifest with no shards.

    Args:
        docs: The input documents.
        path: Output directory, which must not already contain a manifest.
        tokenizer_path: A ``tokenizers`` JSON file that every executor can read.
        eos_token_id: Token id appended to each document.
        chunk_ids: Number of token ids per compressed chunk, which is also the minimum read size.
        plane_bits: 8 for byte planes, 1 for bit planes.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("planes have 1 or 8 bits, and a chunk holds at least one id")
    files.make_folder(docs.sparkSession, path)
    uri = _to_pyarrow_path(docs.sparkSession, path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.ids"
        filesystem, directory = FileSystem.from_uri(uri)
        with filesystem.open_output_stream(f"{directory}/{file_name}") as sink:
            writer = ShardWriter(sink, chunk_ids, plane_bits)
            for batch in chain([first_batch], batches):
                token_ids, bounds = _load(tokenizer_path).encode(batch["text"])
                ids_with_eos = np.insert(token_ids, bounds[1:], eos_token_id)
                writer.append(
                    batch["doc_id"].to_numpy(), np.diff(bounds) + 1, ids_with_eos
                )
            doc_ids, token_counts = writer.finish().T
        yield [
            [shard_id],
            [file_name],
            doc_ids[:1],
            doc_ids[-1:],
            [len(doc_ids)],
            [token_counts.sum()],
        ]

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_batches(sorted_texts, write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read the tokenized documents from a directory written by ``write_token_files``.

    Returns:
        Each ``doc_id``, its global token offset ``start``, ``n_tokens``, and its ``ids`` including
        the EOS token: as a list, or ``packed`` as little-endian 32-bit integers.
    """
    uri = _to_pyarrow_path(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, directory = FileSystem.from_uri(uri)
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with filesystem.open_input_file(
                f"{directory}/{manifest_entry['file']}"
            ) as file:
                reader = ShardReader(file)
                for start_doc, end_doc in pairwise(
                    run_bounds(reader.doc_bounds[:-1] // READ_BATCH_IDS)
                ):
                    bounds = reader.doc_bounds[start_doc : end_doc + 1]
                    token_ids = id_array(
                        reader.read(bounds[0], bounds[-1]), bounds - bounds[0], packed
                    )
                    global_offsets = manifest_entry["start"] + bounds[:-1]
                    yield [
                        reader.doc_ids[start_doc:end_doc],
                        global_offsets,
                        np.diff(bounds),
                        token_ids,
                    ]

    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{path}/manifest"
    )
    shards = materialize(
        scan(manifest, [], ["shard"], start=sum_before(col("n_tokens")))
    )
    metadata_fields = [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens")]
    # Manifest rows are tiny but expensive to process, so Spark must not coalesce their partitions.
    repartitioned = shards.select("file", "start").repartition(
        shuffle_partitions(spark)
    )
    return map_batches(
        repartitioned,
        read_shards,
        pa.schema([*metadata_fields, ("ids", id_type(packed))]),
    )


def _to_pyarrow_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a PyArrow URI, replacing Hadoop's ``s3a:`` scheme with ``s3:``."""
    return re.sub("^s3a:", "s3:", files.qualify_path(spark, path))


class _TokenizersEncoder:
    """Encodes text with the ``tokenizers`` library, tokenizing each distinct word only once."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer = load_tokenizer(path)
        vocabulary = tokenizer.get_vocab()
        self._token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        supports_chunking = supports_chunked_encoding(tokenizer)
        is_byte_level = (
            isinstance(tokenizer.pre_tokenizer, ByteLevel) and not tokenizer.normalizer
        )
        encode_chunks = (
            self._encode_joined
            if supports_chunking and is_byte_level
            else self._encode_apart
        )
        self.encode = ChunkedEncoder(encode_chunks, supports_chunking).encode

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        decoded_texts = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(
            decoded_texts, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _encode_apart(self, chunks: list[bytes]) -> list[bytes]:
        return [
            np.array(token_ids, ID_TYPE).tobytes() for token_ids in self._ids(chunks)
        ]

    def _encode_joined(self, chunks: list[bytes]) -> list[bytes]:
        """Encode many chunks as one text, then split the ids using byte-level token lengths."""
        joined = b"".join(chunks)
        bounds = sizes_to_bounds(np.fromiter(map(len, chunks), np.int64))
        is_split_point = ~np.isin(
            bounds, find_chunk_starts(np.frombuffer(joined, np.uint8)), kind="table"
        )
        is_split_point[::_CHUNKS_PER_CALL] = True
        texts = [joined[start:end] for start, end in pairwise(bounds[is_split_point])]
        token_ids = np.fromiter(chain.from_iterable(self._ids(texts)), ID_TYPE)
        token_bounds = sizes_to_bounds(self._token_sizes[token_ids])
        if token_bounds[-1] != len(joined):
            return self._encode_apart(chunks)
        return to_binary_array(
            token_ids, np.searchsorted(token_bounds, bounds)
        ).to_pylist()


@lru_cache(maxsize=1)
def _load(path: str) -> _TokenizersEncoder:
    return _TokenizersEncoder(path)
