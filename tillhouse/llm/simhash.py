"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints a few bits apart."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, min_by, struct
from xxhash import xxh64_intdigest

from tillhouse.llm.anchors import find_near_duplicate_edges
from tillhouse.llm.columns import document_key, null_to_empty
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash, where a bit is set if it is set in more than half of the shingle hashes.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _label_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's document key (``doc``), ``fingerprint`` and connected ``component`` label."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    texts_df = docs.select(
        document_key(id_col, text_col).alias("doc"),
        null_to_empty(text_col).cast("binary").alias("text"),
    )
    schema = texts_df.select("doc").schema.add("fingerprint", "long")
    fingerprints_df = materialize(
        texts_df.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )
    labels_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return lookup(fingerprints_df, labels_df, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (see :func:`compute_simhash`) and ``component_id``, its group's smallest id.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Texts are read once, in full, and never shuffled. Null and empty texts have fingerprint 0 and are linked like
    any other. Duplicate rows are preserved, and ``component_id`` is null only if every id in the group is null.
    Empty input returns no rows, and other columns are dropped.
    """
    labelled_df = _label_components(docs, shingle_words, max_distance, id_col, text_col)
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("doc.id").alias("component_id")
    )
    return lookup(labelled_df, component_ids_df, "component").select(
        col("doc.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    labelled_df = _label_components(docs, shingle_words, max_distance, id_col, text_col)
    canonical_df = labelled_df.groupBy("component").agg(
        min_by("doc", struct(isnull("doc.id"), "doc")).alias("doc")
    )
    # Cast to the stored key's exact type so the join reuses the partitioning and texts are shuffled only once.
    join_key = document_key(id_col, text_col).cast(canonical_df.schema["doc"].dataType)
    keyed_df = docs.select(join_key.alias("doc"), struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["doc"])
        .join(canonical_df, "doc", "semi")
        .select("row.*")
    )
