"""Queries that run each operator on a data directory and return a summary row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from dockwind.llm.columns import word_count
from dockwind.llm.decontamination import mark_contamination
from dockwind.llm.embedding_dedup import group_similar_embeddings
from dockwind.llm.jaccard_join import group_near_duplicates
from dockwind.llm.line_dedup import drop_repeated_lines
from dockwind.llm.mixing import plan_mix, cyclic_weights
from dockwind.llm.quality import QualityModel, fit_quality_model, score_quality
from dockwind.llm.sharding import assign_shards, stored_size
from dockwind.llm.token_shards import read_index, write_token_shards
from dockwind.llm.tokenizer import Tokenizer
from dockwind.llm.url_filter import Rule, classify_urls
from dockwind.workspace import new_folder, written

SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate matching the third of the documents held out from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the documents in `data_dir`, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    kept_sha256 = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    deduped_df = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards, clustered by language, source and length."""
    metadata_df = written(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            *SHARD_DIMENSIONS,
            stored_size(col("text")).alias("size"),
            crc32(coalesce("text", lit(""))).alias("text_crc32"),
        )
    )
    return assign_shards(
        metadata_df, SHARD_DIMENSIONS, shards=SHARDS, size=col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the matching rule and matched term counts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        size("strict_terms").alias("n_strict"),
        size("soft_terms").alias("n_soft"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    model = train_quality_model(spark, data_dir)
    return score_quality(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = written(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    return plan_mix(
        doc_sizes, cyclic_weights(*SOURCE_WEIGHTS), size=col("size")
    ).select(
        "doc_id",
        "size",
        "source_size",
        col("targets")[0].alias("target"),
        (col("copies")[0] * col("size")).alias("taken"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label at a cosine threshold of 0.98."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards and return the index of sequences by slot."""
    output_dir = new_folder(spark, "token-shards")
    write_token_shards(
        read_table(spark, data_dir, "documents"), output_dir, Tokenizer.from_file()
    )
    return read_index(spark, output_dir)
