"""Store a tokenized corpus in compressed shards that can be queried without decoding the tokens.

Each shard is a Zstandard-compressed Parquet file with a single record: the wavelet matrix of its
tokens, plus its document ids and end offsets. Spark writes and commits the files, so any cluster
storage works and task retries do not create duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    expr,
    lit,
    spark_partition_id,
    substring,
)

from bindery.llm.batches import split_batches_by_bytes
from bindery.llm.encoding import TextEncoder
from bindery.llm.joins import broadcast_if_small
from bindery.llm.wavelet import WaveletMatrix
from bindery.operators.ordered import OrderedRows, RunningSum
from bindery.sources.scratch import WriteResult, stage

SHARD_SCHEMA = """
    shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>,
    alphabet array<int>, planes binary"""

_POSITIONS_PER_CHUNK = 1 << 20
# Range partitioning on a text prefix splits rows with the same id across tasks, preserving order.
_RANGE_KEY_CHARS = 64
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: Path,
    end_id: int,
    shard_text_bytes: int = 4 << 20,
) -> TokenShards:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``path`` must not exist. Each shard covers about ``shard_text_bytes`` of text; documents are
    never split, so a longer one produces a larger shard. A null or empty text is encoded as just
    ``end_id``. Null ids sort first, ties are broken by text, and duplicate rows are kept. Empty
    input produces no shards. Other columns are ignored.
    """
    # Worker processes reuse broadcast values across tasks, so the encoder is cached in this one.
    worker_cache = docs.sparkSession.sparkContext.broadcast(
        {"file": tokenizer_path.read_bytes()}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in worker_cache.value:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_cache.value["encoder"] = TextEncoder(
                worker_cache.value["file"].decode(), end_id
            )
        return worker_cache.value["encoder"]

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(
            split_batches_by_bytes(batches, shard_text_bytes)
        ):
            shard_id = (batch["task"][0].as_py() << 32) + batch_idx
            yield _build_shard_record(
                shard_id, batch["doc_id"], *get_encoder().encode(batch["text"])
            )

    shards = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id", substring("text", 1, _RANGE_KEY_CHARS))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("task", spark_partition_id())
        .mapInArrow(build_shards, SHARD_SCHEMA)
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(path)
    return TokenShards(docs.sparkSession, path)


def _build_shard_record(
    shard_id: int, doc_ids: pa.Array, tokens: np.ndarray, doc_ends: np.ndarray
) -> pa.RecordBatch:
    def to_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    matrix = WaveletMatrix.of(tokens)
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.size],
            "doc_ids": to_list_array(doc_ids),
            "doc_ends": to_list_array(doc_ends),
            "alphabet": to_list_array(matrix.alphabet),
            "planes": [matrix.planes],
        }
    )


class _Shard:
    """A shard record deserialized within a task."""

    def __init__(self, record: pa.StructScalar):
        self.doc_ids = record["doc_ids"].values
        self.bounds = np.append(0, record["doc_ends"].values.to_numpy())
        alphabet = record["alphabet"].values.to_numpy()
        planes = record["planes"].as_py()
        self.matrix = WaveletMatrix(alphabet, planes, record["n_tokens"].as_py())
        self.start: int = record["start"].as_py()
        self.record = record


@dataclass(frozen=True)
class TokenShards:
    """Reader for the shards under ``path``. Positions are zero-based, corpus-wide token offsets."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each document's start position and token ids (little-endian 32-bit integers)."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            tokens = shard.matrix.tokens().astype("<u4")
            buffers = [
                None,
                pa.py_buffer(tokens.itemsize * shard.bounds),
                pa.py_buffer(tokens),
            ]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(shard.doc_ids), buffers
            )
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": packed_ids.cast(pa.binary()),
            }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return _map_shards(self._shards(), decode_documents, schema)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count each of ``tokens`` per document using rank queries, omitting zero counts."""

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            for token in sorted(set(tokens)):
                counts = np.diff(shard.matrix.rank(token, shard.bounds))
                yield {
                    "token": np.full(np.count_nonzero(counts), token, np.int32),
                    "doc_id": shard.doc_ids.filter(counts > 0),
                    "count": counts[counts > 0],
                }

        return _map_shards(
            self._shards_with(tokens),
            count_tokens,
            "token int, doc_id long, count long",
        )

    def occurrences(self, token: int) -> DataFrame:
        """Find each position of ``token`` using select queries, with its document and offset in it."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token)
            doc_idx = np.searchsorted(shard.bounds, positions, side="right") - 1
            yield {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": positions - shard.bounds[doc_idx],
            }

        schema = "position long, doc_id long, offset long"
        return _map_shards(self._shards_with([token]), find_occurrences, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the token at each distinct ``position``, skipping out-of-range positions."""

        def lookup_tokens(shard: _Shard) -> Iterator[dict]:
            requested = shard.record["wanted"].values.to_numpy()
            yield {
                "position": requested,
                "token": shard.matrix.access(requested - shard.start),
            }

        last_position = "start + n_tokens - 1"
        chunk_size = _POSITIONS_PER_CHUNK
        chunk_ids = (
            f"sequence(start DIV {chunk_size}, ({last_position}) DIV {chunk_size})"
        )
        shard_chunks = self._starts.rows.selectExpr(
            "*", f"explode({chunk_ids}) AS stretch"
        )
        lookups = (
            positions.select(col("position").cast("bigint"))
            .distinct()
            .withColumn("stretch", expr(f"position DIV {chunk_size}"))
            .join(shard_chunks, "stretch")
            .where(f"position BETWEEN start AND {last_position}")
            .groupBy("shard", "start")
            .agg(collect_list("position").alias("wanted"))
        )
        return _map_shards(
            self._files.join(lookups, "shard"),
            lookup_tokens,
            "position long, token int",
        )

    @cached_property
    def _files(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)

    @cached_property
    def _starts(self) -> WriteResult:
        """The start position of each shard, computed by reading only the token counts."""
        sizes = stage(self._files.select("shard", "n_tokens"))
        ordered = OrderedRows.of(sizes.rows, [], ["shard"], sizes.count)
        end_offsets = ordered.compute(end=RunningSum("n_tokens"))
        return stage(
            end_offsets.rows.selectExpr("shard", "n_tokens", "end - n_tokens AS start")
        )

    def _shards(self) -> DataFrame:
        return self._files.join(
            broadcast_if_small(self._starts).drop("n_tokens"), "shard"
        )

    def _shards_with(self, tokens: Sequence[int]) -> DataFrame:
        query_tokens = lit(list(tokens)).cast("array<int>")
        return self._shards().where(arrays_overlap("alphabet", query_tokens))


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_struct_array():
                yield from map(pa.record_batch, func(_Shard(record)))

    return shards.mapInArrow(map_partition, schema)
