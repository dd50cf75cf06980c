"""Score text quality using pooled random-indexing vectors and a small calibrated network.

Word vectors are fitted on all documents. The network is trained on a bounded sample of labelled
documents, and only their pooled vectors are collected to the driver. Text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from dockwind.llm.batches import release_memory
from dockwind.llm.columns import pack_row, unpack_row
from dockwind.llm.network import Network, fit_network
from dockwind.llm.word_vectors import WordSpace, fit_word_vectors, pool_word_vectors

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A classifier and its broadcast word-vector table, whose size is fixed by `WordSpace`."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the full text alone, treating null as empty."""

        @arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    self.network.probabilities(
                        pool_word_vectors(texts, self.vectors.value)
                    )
                )
            release_memory()

        return predict_quality(text.cast("string"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    space: WordSpace = WordSpace(),
) -> QualityModel:
    """Train a binary classifier on `docs` (doc_id, text) and 0/1 `labels` (doc_id, quality).

    Training uses at most `max_examples` labelled documents, sampled by id hash. Null labels and
    labels with no matching document are ignored. Duplicate ids become one example with the minimum
    label. With only one class, every text is assigned that class; with no labels, scores are 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs, space))

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(texts, vectors.value)), pa.list_(pa.float64())
        )

    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(space.seed)), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", col("text").cast("string"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(len(examples), space.pooled_width)
    network = fit_network(
        features, examples["quality"].to_numpy().astype(np.int64), space.seed
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column between 0 and 1, overwriting any existing column of that name.

    Identical texts get the same score regardless of id, as do null, empty and blank texts.
    """
    return unpack_row(pack_row(docs, score=model.score(col("text"))), "score")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged."""
    return docs.filter(model.score(col("text")) >= threshold)
