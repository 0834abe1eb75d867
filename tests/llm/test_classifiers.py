"""Test the quality and toxicity classifiers on held-out texts. All spam and insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    table,
    values,
)
from ticketgrid.llm.kneser_ney import ClassBigramModels
from ticketgrid.llm.quality import QualityModel
from ticketgrid.llm.toxicity import ToxicityModel
from ticketgrid.llm.training import Calibration, sample_labelled_examples

LABELS_SCHEMA = "doc_id bigint, mark int"


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 150).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def generate_toxic_text(
    seed: int, endings: tuple[str, ...] = ("", "s", "ish", "ly")
) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 150).split()
    for _ in range(4):
        insult = rng.choice(["grobnik", "zwarf"]) + rng.choice(endings)
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def fit_model(spark, model_cls, positives: list[str], negatives: list[str]):
    labels = table(
        spark, enumerate([1] * len(positives) + [0] * len(negatives)), LABELS_SCHEMA
    )
    return model_cls.fit(documents(spark, positives + negatives), labels, "mark")


@pytest.fixture(scope="module")
def quality(spark) -> QualityModel:
    high_quality = [generate_text(seed, 150) for seed in range(100, 400)]
    return fit_model(
        spark,
        QualityModel,
        high_quality,
        [generate_low_quality_text(seed) for seed in range(100)],
    )


@pytest.fixture(scope="module")
def toxicity(spark) -> ToxicityModel:
    near_duplicates = [
        f"{generate_toxic_text(0)} harmless {number}" for number in range(40)
    ]
    toxic = [*[generate_toxic_text(seed) for seed in range(60)], *near_duplicates]
    return fit_model(
        spark,
        ToxicityModel,
        toxic,
        [generate_text(seed, 150) for seed in range(100, 400)],
    )


def test_quality_model_classifies_held_out_texts_of_any_length(spark, quality):
    high_quality = [
        *[generate_text(seed, 200) for seed in range(1000, 1030)],
        generate_long_text(),
    ]
    low_quality = [generate_low_quality_text(seed) for seed in range(1000, 1030)]
    scores = values(
        spark,
        [*high_quality, *low_quality, high_quality[0] + " ".join(low_quality)],
        quality.score("text"),
    )
    assert [score >= 0.5 for score in scores] == [True] * 31 + [False] * 31


def test_toxicity_model_detects_insults_and_unseen_variants(spark, toxicity):
    toxic = [generate_toxic_text(seed) for seed in range(1000, 1020)]
    toxic.append(generate_toxic_text(1, endings=("ed", "ing")))
    toxic.append(generate_text(1, 150) + " “GROBNIK” zwarfs! zwarf, zwarfly")
    non_toxic = [
        *[generate_text(seed, 10 * seed) for seed in range(1, 21)],
        generate_long_text(),
        "harmless " * 5,
    ]
    scores = values(spark, toxic + non_toxic, toxicity.score("text"))
    assert [score >= 0.5 for score in scores] == [True] * 22 + [False] * 22


def test_scores_are_deterministic_probabilities_for_edge_cases(
    spark, quality, toxicity
):
    for model in (quality, toxicity):
        scores = values(spark, EDGE_CASE_TEXTS, model.score("text"))
        assert all(0 <= score <= 1 for score in scores)
        assert scores[0] == scores[1] and scores[-1] == scores[-2]
        assert values(spark, [], model.score("text")) == []
    assert scores[:4] == [0, 0, 0, 0]


@pytest.mark.parametrize(
    ("model", "zeros", "score"),
    [
        (QualityModel, 0, 0.5),
        (QualityModel, 4, 0.1),
        (ToxicityModel, 0, 0.1),
        (ToxicityModel, 4, 0.02),
    ],
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, model, zeros, score):
    constant_model = fit_model(
        spark, model, [], [generate_text(seed, 20) for seed in range(zeros)]
    )
    assert values(
        spark, ["one", generate_low_quality_text(1)], constant_model.score("text")
    ) == pytest.approx([score] * 2)


def test_sampling_limits_examples_and_skips_invalid_labels(spark):
    docs = documents(spark, ["a", "b", "c", "d", None, "", *map(str, range(200))])
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (0, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (4, 1),
        (5, 1),
        (None, 1),
        (999, 1),
    ]
    examples = sample_labelled_examples(
        docs, table(spark, edge_case_labels, LABELS_SCHEMA), "mark", 100
    )
    assert_same_rows(examples, [("a", True), ("b", False)])
    valid_labels = table(
        spark, [(doc_id, 1) for doc_id in range(6, 206)], LABELS_SCHEMA
    )
    assert 30 <= sample_labelled_examples(docs, valid_labels, "mark", 50).count() <= 50


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_fit_respects_max_examples_with_duplicate_doc_ids(spark, monkeypatch, model):
    example_counts = []
    monkeypatch.setattr(
        Calibration, "fit", lambda df, *_, **__: example_counts.append(df.count())
    )
    rows = [(seed % 2, generate_text(seed, 30)) for seed in range(600)]
    docs = table(spark, rows, "doc_id bigint, text string")
    labels = [(0, 0), (1, 1)]
    model.fit(docs, table(spark, labels, LABELS_SCHEMA), "mark", max_examples=40)
    assert 0 < example_counts[0] <= 40


def test_calibration_recovers_logistic_coefficients(spark):
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 3 * margins))
    examples = table(
        spark, zip(margins.tolist(), labels.tolist()), "margin double, label boolean"
    )
    calibration = Calibration.fit(examples, [F.col("margin")], prior=0.5)
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (3, -1), abs=0.15
    )


@pytest.mark.parametrize("max_bigrams", [100, 2])
def test_kneser_ney_probabilities_sum_to_one_even_when_pruned(spark, max_bigrams):
    rows = [(0, 1, 9, 1), (0, 2, 1, 0), (1, 1, 4, 0), (1, 2, 0, 3)]
    counts = table(spark, rows, "previous bigint, symbol bigint, n0 bigint, n1 bigint")
    probabilities = ClassBigramModels.fit(counts, 4, max_bigrams).probabilities(
        *np.divmod(np.arange(16), 4)
    )
    assert probabilities.min() > 0
    assert probabilities.reshape(2, 4, 4).sum(axis=2) == pytest.approx(np.ones((2, 4)))
    if max_bigrams == 100:
        # Continuation counts: symbol 1 ends 2 of 3 distinct bigrams in class 0, and 2 of 4 overall.
        backoff = (2 - 0.75) / 3 + 0.75 * 2 / 3 * (2 + 1) / (4 + 4)
        assert probabilities[0, 1] == pytest.approx(
            (9 - 0.75) / 10 + 0.75 * 2 / 10 * backoff
        )
