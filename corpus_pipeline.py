"""Turn raw documents into packed training sequences: filter, deduplicate in two passes, mix and pack.

Each stage consumes the output of the previous one, and all but the last preserve the input columns. Every stage
returns an empty result for empty input. A stage's ``sf_dir`` is the directory containing the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from winnowry.llm.jobs import read_corpus_table
from winnowry.llm.mixing import MixConfig, mix_documents
from winnowry.llm.packing import pack_along_curve
from winnowry.llm.passages import drop_repeated_passages
from winnowry.llm.quality_rules import drop_low_quality
from winnowry.llm.simhash import SimHashConfig, drop_near_duplicates
from winnowry.llm.tokenizer import Tokenizer
from winnowry.workspace import new_scratch_path, short_lived_results


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely low-quality documents, including null and empty texts. Duplicate rows get the same decision."""
    return drop_low_quality(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and recompute ``n_chars``. Drop documents that lose all their words."""
    return drop_repeated_passages(docs, window=35).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its id. Source weights cycle through 5, 2, 1, with the null source last."""
    return mix_documents(docs, MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows into segments of 1,024-token sequences. ``repetition`` distinguishes copies of a document."""
    return pack_along_curve(docs, Tokenizer.load(), sequence_length=1024).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("mix_sources", mix_sources),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with short_lived_results(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
