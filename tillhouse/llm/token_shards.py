"""Store a tokenized corpus as one compressed file per shard that can be decoded or queried directly.

Each file is Zstandard-compressed Parquet with a single row: the ``shard`` sort key, ``n_tokens``, the document
``ids`` and token ``lengths``, and the bit ``planes`` of the tokens' wavelet matrix. Spark's native writer commits
the files, so any storage backend works and task retries do not create duplicates. Shard sizes can be read
without scanning the planes.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from tillhouse.llm.batches import batch_by_weight, broadcast_value
from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.encoding import Encoder
from tillhouse.llm.wavelet import WaveletMatrix, pack_planes
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import running_sums
from tillhouse.sources.scratch import materialize

_MAX_BATCH_BYTES = 8 << 20
# Fixed per-row memory overhead, so that batches of empty texts are also bounded in size.
_BYTES_PER_ROW, _TOKENS_PER_ROW = 64, 32
_POSITION_BATCH_SIZE = 1 << 14
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


def _pack_shards(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast[Encoder], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    def encode_documents() -> Iterator[tuple[pa.Scalar, np.ndarray]]:
        rows = (
            (doc_id, text.as_py())
            for batch in batches
            for doc_id, text in zip(batch["id"], batch["text"])
        )
        for docs in batch_by_weight(
            rows, lambda doc: len(doc[1]) + _BYTES_PER_ROW, _MAX_BATCH_BYTES
        ):
            ids, texts = zip(*docs)
            yield from zip(ids, encoder.value.encode(texts))

    for docs in batch_by_weight(
        encode_documents(), lambda doc: max(len(doc[1]), _TOKENS_PER_ROW), shard_tokens
    ):
        ids, token_arrays = zip(*docs)
        tokens = np.concatenate(token_arrays)
        yield pa.record_batch(
            {
                "n_tokens": [len(tokens)],
                "ids": pa.ListArray.from_arrays([0, len(ids)], pa.array(ids)),
                "lengths": [[*map(len, token_arrays)]],
                "planes": [pack_planes(tokens)],
            }
        )


def write_token_shards(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> "TokenShards":
    """Tokenize each full text, append ``end_id``, and write the tokens in id order to the new directory ``path``.

    A shard is closed no later than the document that brings it to ``shard_tokens``; documents are never split.
    Null and empty texts produce only the end id. Null ids sort last, ties on id are broken by text hash, and
    duplicate rows are preserved. Empty input produces no shards, and other columns are dropped.
    """
    spark = docs_df.sparkSession
    encoder = broadcast_value(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    )
    texts_df = docs_df.select(
        col(id_col).alias("id"),
        make_valid_utf8(null_to_empty(text_col)).cast("binary").alias("text"),
    )
    sort_keys = [asc_nulls_last("id"), "text_hash"]
    schema = f"n_tokens long, ids array<{dict(texts_df.dtypes)['id']}>, lengths array<long>, planes binary"
    shards_df = (
        texts_df.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_pack_shards, encoder=encoder, shard_tokens=shard_tokens), schema
        )
    )
    shards_df.withColumn("shard", monotonically_increasing_id()).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)
    encoder.destroy()
    return TokenShards(spark, path)


class _ShardReader:
    """Executor-side reader for a single shard file."""

    def __init__(self, row: pa.StructScalar):
        self.number = row["shard"].as_py()
        self.ids = row["ids"].values
        self.lengths = row["lengths"].values.to_numpy()
        self.bounds = np.append(0, self.lengths.cumsum())
        self.matrix = WaveletMatrix(row["planes"].as_buffer(), row["n_tokens"].as_py())

    def documents(self) -> Iterator[dict]:
        tokens = self.matrix.decode()
        for doc_indices in batch_by_weight(
            range(len(self.ids)), self.lengths.__getitem__, 1 << 20
        ):
            yield {
                "id": self.ids.take(doc_indices),
                "offset": self.bounds[doc_indices],
                "n_tokens": self.lengths[doc_indices],
                "tokens": [
                    tokens[self.bounds[i] : self.bounds[i + 1]].astype("<u4").tobytes()
                    for i in doc_indices
                ],
            }

    def counts(self, tokens: Sequence[int]) -> Iterator[dict]:
        yield {
            "token": np.array(tokens, np.int64),
            "count": np.array([*map(self.matrix.count, tokens)], np.int64),
        }

    def occurrences(self, token: int) -> Iterator[dict]:
        offsets = self.matrix.locate(token)
        doc_indices = np.searchsorted(self.bounds, offsets, "right") - 1
        yield {
            "id": self.ids.take(doc_indices),
            "place": offsets - self.bounds[doc_indices],
        }

    def stretch(self, starts: dict[int, int], start: int, end: int) -> Iterator[dict]:
        shard_start = starts[self.number]
        end = min(end, shard_start + self.matrix.length)
        for batch_start in range(max(start, shard_start), end, _POSITION_BATCH_SIZE):
            positions = np.arange(
                batch_start, min(batch_start + _POSITION_BATCH_SIZE, end)
            )
            yield {
                "position": positions,
                "token": self.matrix.access(positions - shard_start),
            }


def _query_shards(
    batches: Iterator[pa.RecordBatch], question: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in map(_ShardReader, batch.to_struct_array()):
            for result in map(pa.record_batch, question(shard)):
                yield result.append_column(
                    "shard", pa.repeat(shard.number, result.num_rows)
                )


class TokenShards:
    """Query the output of :func:`write_token_shards`. A *position* is a zero-based token index across all shards."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.parquet(path)
        self._id_type = self._files.schema["ids"].dataType.elementType.simpleString()

    def _ask(
        self, question: Callable, result_schema: str, shards_df: DataFrame | None = None
    ) -> DataFrame:
        shards_df = self._files if shards_df is None else shards_df
        return shards_df.mapInArrow(
            partial(_query_shards, question=question), f"{result_schema}, shard long"
        )

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its ``shard_start`` and ``shard_end`` positions."""
        sizes_df = running_sums(
            self._files.select("shard", "n_tokens"), ["shard"], ["n_tokens"]
        )
        end = col("n_tokens_so_far")
        return sizes_df.select(
            "shard",
            (end - col("n_tokens")).alias("shard_start"),
            end.alias("shard_end"),
        )

    def documents(self) -> DataFrame:
        """Return each document's ``id``, ``shard``, in-shard ``offset``, ``n_tokens`` and ``tokens`` (little-endian uint32)."""
        return self._ask(
            _ShardReader.documents,
            f"id {self._id_type}, offset long, n_tokens long, tokens binary",
        )

    def with_starts(self, docs_df: DataFrame) -> DataFrame:
        """Add the ``start`` position to rows from :meth:`documents`. This is a join, so reduce their tokens first."""
        joined_df = lookup(docs_df, materialize(self.manifest()), "shard")
        return joined_df.select(
            *docs_df.columns, (col("shard_start") + col("offset")).alias("start")
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token``, using two rank queries per plane and shard."""
        shard_counts_df = self._ask(
            partial(_ShardReader.counts, tokens=sorted(set(tokens))),
            "token long, count long",
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the document ``id`` and in-document offset (``place``) of each occurrence, using select queries."""
        return self._ask(
            partial(_ShardReader.occurrences, token=token),
            f"id {self._id_type}, place long",
        ).drop("shard")

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""
        overlapping_df = self.manifest().filter(
            (col("shard_start") < end) & (col("shard_end") > start)
        )
        starts = dict(overlapping_df.select("shard", "shard_start").collect())
        shards_df = self._files.filter(col("shard").isin(list(starts)))
        query_fn = partial(_ShardReader.stretch, starts=starts, start=start, end=end)
        return self._ask(query_fn, "position long, token long", shards_df).drop("shard")
