"""From raw documents to a sharded training mix: filter, deduplicate, decontaminate, mix, shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which it
may read auxiliary tables. All stages except the last return input rows unmodified, including any
extra columns. Every stage handles empty input. This module is part of `dockwind.llm`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dockwind.llm import queries
from dockwind.llm.batches import with_small_batch_session
from dockwind.llm.decontamination import drop_contaminated
from dockwind.llm.jaccard_join import drop_near_duplicates
from dockwind.llm.mixing import mix_sources, cyclic_weights
from dockwind.llm.quality import drop_low_quality
from dockwind.llm.sharding import assign_shards, write_shards
from dockwind.session import build_session
from dockwind.workspace import written


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`.

    Rows are classified on text only. Null text is treated as an empty string.
    """
    docs = with_small_batch_session(docs)
    return drop_low_quality(
        docs, queries.train_quality_model(docs.sparkSession, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row for the first document in each group.

    Documents with no words and rows with a null id are never treated as duplicates.
    """
    return drop_near_duplicates(with_small_batch_session(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows are matched on text only. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source to match its target weight.

    Repeated rows keep their id. Null counts as a separate source. Sources with no words are
    excluded.
    """
    return mix_sources(docs, cyclic_weights(*queries.SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, including duplicates, overwriting existing values.

    Null metadata is treated as a distinct value. Null text counts only the per-row overhead.
    """
    return assign_shards(docs, queries.SHARD_DIMENSIONS, shards=queries.SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output)
