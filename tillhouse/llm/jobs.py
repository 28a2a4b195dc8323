"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory and processes a table."""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    to_json,
)

from tillhouse.llm.chat import audit_formatting, content_part, format_conversations
from tillhouse.llm.columns import literal_table, null_to_empty
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.mixing import Mix, plan_mix
from tillhouse.llm.pii import replace_personal_data
from tillhouse.llm.quality import BASE_RULES, assess_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.token_shards import write_token_shards
from tillhouse.llm.urls import ALLOW, BLOCK, classify_urls
from tillhouse.llm.wrappers import extract_main_text
from tillhouse.sources.scratch import location_or_scratch
from tillhouse.sources.tables import read_table

SHARDS = 8
TRAINING_MIX = Mix(
    lambda sources: dict(zip(sources, cycle([3, 1, 2]))),
    budget=1.5,
    max_epochs=2,
    shards=SHARDS,
)
URL_RULES = [
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
]
TOKENIZER_FILE = "byte_bpe_50k.json"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tillhouse.surrogates.secret"
PUBLIC_TRIAL_KEY = "tillhouse trial key"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is too short or repetitive, or passes all prose rules."""
    assessed_df = assess_quality(
        read_table(spark, data_dir, "documents"), lang_col="lang"
    )
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    return assessed_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(
    spark: SparkSession, data_dir: str, mix: Mix = TRAINING_MIX
) -> DataFrame:
    """Return the number of words sampled from each document, along with the size and target of its source."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), mix)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the rule that matches its URL or one of its aliases."""
    rules_df = literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules_df)


def _with_text_parts(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        "role",
        array(content_part("text", text=col("text"))).alias("parts"),
    )


def formatted_chats(
    spark: SparkSession, data_dir: str, turns_per_row: int = 1024
) -> DataFrame:
    """Format conversations as training text with assistant spans. Long conversations are split across rows."""
    turns = _with_text_parts(read_table(spark, data_dir, "conversations"))
    return format_conversations(turns, turns_per_row=turns_per_row)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format text-only turns and return digests of each conversation as parsed back from the output."""
    return audit_formatting(format_conversations(_with_text_parts(turns)))


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to size-balanced shards and return each one's shard, slot and text checksum.

    ``grown_shard`` is always null because adding a shard recomputes every boundary when balancing by bytes.
    """
    checksum = crc32(null_to_empty("text").cast("binary"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    sharded_df = assign_shards(docs, shards).withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write tokenized documents to the new directory ``location`` and read back their offsets and checksums.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, data_dir, "documents")
    shards = write_token_shards(
        docs, location_or_scratch(spark, location), tokenizer_path, end_id=0
    )
    checksums_df = (
        shards.documents().withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    )
    return shards.with_starts(checksums_df).select(
        col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and return it with its length in characters."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text, replacement count and PII kinds.

    The key is read from the session config ``spark.tillhouse.surrogates.secret``. Set it before sharing any
    output, because the default key is public.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_TRIAL_KEY).encode()
    docs = replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    kinds = array_join(sort_array(array_distinct("replaced.kind")), ",")
    return docs.select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and match details as JSON."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        to_json("leaks").alias("leaks"),
    )
