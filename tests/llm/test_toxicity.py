import random

import numpy as np
import pytest

from framelake.llm import queries, toxicity
from framelake.llm.recurrent import AttentiveGru
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    words,
)

# Synthetic word stem that represents a toxic term. It can take any suffix.
TOXIC_STEM = "grubz"


def make_toxic_text(seed, word_count=120, ending=None):
    rng = random.Random(seed)
    tokens = words(seed, word_count)
    tokens.insert(
        rng.randrange(word_count), TOXIC_STEM + (ending or rng.choice(SYLLABLES))
    )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(i) if i % 4 == 0 else generate_text(i) for i in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (400, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.fit(documents(spark, texts), labels_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(3, 2, rng)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    windows = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])
    weight_gradients, input_gradients = network.gradients(windows, labels)

    def compute_loss():
        logits = network.logits(windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    pairs = [
        (network.weights[name], weight_gradients[name]) for name in network.weights
    ]
    for values, gradient in [*pairs, (windows, input_gradients)]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_detects_unseen_toxic_variant_anywhere_in_long_text(spark, model):
    long_text = generate_text("long", 30_000)
    toxic_texts = [
        f"{TOXIC_STEM}ixx {long_text}",
        f"{long_text} {TOXIC_STEM}ixx",
        f"{TOXIC_STEM.upper()}KA!!",
    ]
    toxic_texts += [make_toxic_text(seed, ending="ywo") for seed in range(1000, 1020)]
    clean_texts = [long_text, *(generate_text(seed) for seed in range(2000, 2020))]
    scores = collect_by_id(
        toxicity.score(documents(spark, toxic_texts + clean_texts), model)
    )
    assert [i for i in sorted(scores) if scores[i].score >= 0.5] == list(
        range(len(toxic_texts))
    )


def test_texts_without_words_score_zero(spark, model):
    scores = collect_by_id(toxicity.score(documents(spark, EDGE_CASE_TEXTS), model))
    assert [scores[i].score for i in range(4)] == [0, 0, 0, 0]
    assert all(0 <= row.score < 0.5 for row in scores.values())


def test_single_class_labels_yield_no_model_and_zero_scores(spark):
    docs_df = documents(spark, ["a", "b"])
    assert (
        toxicity.fit(docs_df, spark.createDataFrame([(0, 1)], "doc_id long, toxic int"))
        is None
    )
    assert [row.score for row in toxicity.score(docs_df, None).collect()] == [0, 0]


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    toxic_scores, clean_scores = (
        rows.score[rows.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (rows.predicted == rows.toxic).mean() > 0.93
