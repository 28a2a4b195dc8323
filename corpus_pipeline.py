"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last
preserve the ``documents`` schema. The first stage drops null and empty texts, and the second drops duplicate rows.
Texts are never truncated, other columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jobs import SHARDS, TRAINING_MIX
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules."""
    return drop_low_quality(docs, lang_col="lang")


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the training mix. A document may be dropped or appear twice with the same ID."""
    return mix_documents(docs, TRAINING_MIX)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a shard, adding ``size``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", keep_originals),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so executor loss
    recomputes at most part of one stage. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = None
    for name, stage in STAGES:
        previous_dir = checkpoint_dir
        checkpoint_dir = create_scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), checkpoint_dir)
        if previous_dir:
            previous_dir.remove()
    return docs
