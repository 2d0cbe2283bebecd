"""Jobs that run the operators on the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables in a directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from winnowry.llm.embedding_dedup import find_near_duplicate_vectors
from winnowry.llm.licenses import find_licenses
from winnowry.llm.mixing import MixConfig, plan_mix
from winnowry.llm.packing import pack_along_curve
from winnowry.llm.passages import remove_repeated_passages
from winnowry.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_classifier,
    predict_quality_grades,
)
from winnowry.llm.quality_rules import score_quality
from winnowry.llm.simhash import SimHashConfig, find_near_duplicate_groups
from winnowry.llm.token_counts import length_histogram
from winnowry.llm.tokenizer import Tokenizer
from winnowry.llm.vector_shards import GraphSearchConfig
from winnowry.llm.warc import build_page_index, read_warc, write_warc
from winnowry.llm.words import extract_words
from winnowry.workspace import new_scratch_path

__all__ = [
    "pack_documents",
    "archive_pages",
    "dedup_passages",
    "dedup_embeddings",
    "vote_on_quality",
    "mix_sources",
    "grade_documents",
    "dedup_fingerprints",
    "count_tokens",
    "scan_licenses",
]

TOXIC, JUNK, CLEAN_PROSE = range(3)


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def pack_documents(
    spark: SparkSession,
    source: str,
    sequence_length: int = 1024,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack similar documents into the same training sequences and return each segment with a checksum of its token ids."""
    segments = pack_along_curve(
        read_corpus_table(spark, source),
        Tokenizer.load(tokenizer_file),
        sequence_length,
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def archive_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write the pages as WARC files to the new directory `output`, read them back, and return the page index."""
    output_dir = output or new_scratch_path(spark)
    write_warc(read_corpus_table(spark, source, "pages"), output_dir, min_revisit_bytes)
    return build_page_index(read_warc(spark, output_dir)).drop("file", "offset")


def dedup_passages(spark: SparkSession, source: str, window: int = 35) -> DataFrame:
    """Remove repeated `window`-word passages and return each document's removed word count and a hash of what remains."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, source).select("doc_id", "text"), window
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(extract_words(), " "), 256).alias("kept_sha256"),
    )


def dedup_embeddings(
    spark: SparkSession, source: str, min_cosine: float = 0.95, min_recall: float = 0.99
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and mark the smallest id in each cluster as kept."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, source, "embeddings"),
        GraphSearchConfig(min_cosine, min_recall),
    )


def vote_on_quality(
    spark: SparkSession, source: str, min_probability: float = 0.5
) -> DataFrame:
    """Score documents by quality rule votes weighted by learned accuracy, and mark the likely good ones as kept."""
    scored = score_quality(
        read_corpus_table(spark, source), min_probability=min_probability
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = (
        "base_failed",
        "kept",
        "quality_probability",
        array_join("objections", ",").alias("objections"),
    )
    return scored.select("doc_id", *signal_cols, *result_cols)


def mix_sources(
    spark: SparkSession,
    source: str,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repetition count under a word budget, assigning `weights` to sources round-robin."""
    return plan_mix(
        read_corpus_table(spark, source), MixConfig(weights, budget, max_epochs, seed)
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Combine the ``toxic`` and ``quality`` labels into one ordinal grade: toxic < non-toxic junk < clean prose.

    Toxic text ranks lowest because a middle grade also has a lower threshold, which would limit the weights learned
    for abusive words. The grade is null if a label that it depends on is null.
    """
    non_toxic_grade = when(col("quality") == 0, JUNK).when(
        col("quality") == 1, CLEAN_PROSE
    )
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def grade_documents(
    spark: SparkSession,
    source: str,
    max_training_rows: int = 20_000,
    min_probability: float = 0.5,
) -> DataFrame:
    """Train a classifier on the labeled documents, grade every document, and mark likely clean prose as kept."""
    documents = read_corpus_table(spark, source)
    grades = labels_to_grades(read_corpus_table(spark, source, "labels"))
    model = fit_quality_classifier(documents, grades, TrainingConfig(max_training_rows))
    return predict_quality_grades(documents, model, CLEAN_PROSE, min_probability)


def dedup_fingerprints(
    spark: SparkSession, source: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of `max_distance`."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, source), SimHashConfig(shingle_words, max_distance)
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def count_tokens(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Build a histogram of document token counts, with each length's quantile and what a limit at that length retains."""
    return length_histogram(
        read_corpus_table(spark, source), Tokenizer.load(tokenizer_file)
    )


def scan_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses that it mentions or whose text or notice it contains."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return find_licenses(read_corpus_table(spark, source)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "matches.label")).alias("labels"),
        "score",
    )
