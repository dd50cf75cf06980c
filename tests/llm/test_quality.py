import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dockwind.llm.network import fit_temperature, fit_network
from dockwind.llm.quality import drop_low_quality, fit_quality_model, score_quality
from dockwind.llm.queries import quality_scores, read_table
from dockwind.llm.word_vectors import fit_word_vectors, pool_word_vectors
from tests.builders import create_df
from tests.compare import collect_dicts, collect_sorted_tuples, collect_sorted_values
from tests.llm.corpora import documents, generate_unique_words

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = {
        row["doc_id"]: row for row in collect_dicts(quality_scores(spark, medium_dir))
    }
    labels = collect_sorted_tuples(
        read_table(spark, medium_dir, "labels"), "doc_id", "quality"
    )
    for label in (0, 1):
        held_out_rows = [
            scores[doc_id]
            for doc_id, quality in labels
            if quality == label and scores[doc_id]["held_out"]
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.9

    flipped_labels = [
        (doc_id, quality ^ scores[doc_id]["held_out"]) for doc_id, quality in labels
    ]
    create_df(spark, LABEL_SCHEMA, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    for row in collect_dicts(quality_scores(spark, str(tmp_path))):
        assert row["score"] == pytest.approx(scores[row["doc_id"]]["score"], abs=1e-9)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [
        f"{a} {word} {b}"
        for word, a, b in [("cat", "my", "sleeps"), ("dog", "my", "sleeps")]
    ]
    vectors = fit_word_vectors(documents(spark, enumerate([*texts, "the tax rises"])))
    cat, dog, tax = pool_word_vectors(pa.array(["cat", "dog", "tax"]), vectors)[:, :-2]
    assert cat @ dog > 0.35 > abs(cat @ tax)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(points[2000:]) >= 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_edge_case_rows_are_scored_on_full_text(spark):
    rng = random.Random(3)
    vocabulary = generate_unique_words("vocabulary", 300)

    def generate_text(high_quality: bool, num_words: int = 120) -> str:
        # Simulate low-quality text by inserting symbols between ordinary words.
        return (" " if high_quality else " $$$ ").join(
            rng.choices(vocabulary, k=num_words)
        )

    training_rows = [(k, generate_text(k % 2 == 0, 20 + 9 * k)) for k in range(80)]
    labels = [(k, 1 - k % 2) for k in range(80)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, " \t"),
        (None, training_rows[0][1]),
        training_rows[0],
    ]
    noisy_suffix_row = (
        103,
        f"{generate_text(True, 5000)} {generate_text(False, 200_000)}",
    )
    docs = documents(spark, [*training_rows, *edge_case_rows, noisy_suffix_row])
    docs = docs.withColumns(
        {name: lit("mine") for name in ("score", "quality", "features")}
    )
    model = fit_quality_model(
        docs, create_df(spark, LABEL_SCHEMA, labels), max_examples=60
    )

    scored_rows = collect_sorted_tuples(score_quality(docs, model), "doc_id", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == 86 and all(0 <= value <= 1 for value in scores.values())
    assert scores[100] == scores[101] == scores[102] and scores[None] == pytest.approx(
        scores[0]
    )
    filtered_df = drop_low_quality(docs.filter("doc_id NOT IN (100, 101, 102)"), model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_values(filtered_df, "doc_id") == [0, *range(0, 80, 2)]


@pytest.mark.parametrize(
    "rows, labels, scores",
    [
        ([], [], []),
        ([(1, "a")], [], [0.5]),
        ([(1, "a"), (2, "b")], [(1, 0)], [1 / 3, 1 / 3]),
    ],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, rows, labels, scores):
    docs = documents(spark, rows)
    model = fit_quality_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert collect_sorted_values(score_quality(docs, model), "score") == pytest.approx(
        scores
    )
