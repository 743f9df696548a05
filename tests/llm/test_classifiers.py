"""Tests for the label model and the held-out accuracy of both classifiers. The abusive texts are synthetic."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callweave.llm import linear, quality_model, toxicity
from callweave.llm.label_model import fit_label_model
from tests.compare import collect_tuples
from tests.llm import corpus

LABEL_SCHEMA = "doc_id bigint, label int"
INVALID_LABELS = [(None, 1), (0, None), (1, 7), (10**9, 1)]


def _compute_accuracy(scored_df, y_true, threshold, held_out_ids):
    scores = dict(collect_tuples(scored_df, "doc_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values())
    return np.mean([(scores[n] >= threshold) == y_true[n] for n in held_out_ids])


def test_single_shard_training_matches_reference_ftrl_updates(spark):
    generator = corpus.TextGenerator(8)
    config = linear.TrainingConfig(epochs=1, l2=0.5)
    texts = [generator.prose(2) + "!!" * (n % 2) for n in range(40)]
    examples_df = corpus.documents(spark, texts).withColumn(
        "label", F.expr("double(doc_id % 2)")
    )
    model = linear.train(examples_df, quality_model.word_grams, config)

    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - config.l1, 0), z[i])
        return -thresholded_z / (
            (config.smoothing + math.sqrt(n[i])) / config.learning_rate + config.l2
        )

    for text, label in collect_tuples(
        examples_df.orderBy(F.xxhash64("doc_id", F.lit(0), F.lit(0))), "text", "label"
    ):
        ((indexes, values),) = quality_model.word_grams(pa.array([text]))
        vector = dict(zip(indexes.tolist(), values.tolist(), strict=True))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.items())))
            - label
        )
        for i, x in vector.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.learning_rate
            z[i], n[i] = (
                z[i] + error * x - sigma * compute_weight(i),
                n[i] + (error * x) ** 2,
            )
    learned_weights = dict(
        zip(model.indexes.tolist(), model.weights.tolist(), strict=True)
    )
    assert [learned_weights.get(i, 0) for i in z] == pytest.approx(
        [compute_weight(i) for i in z], abs=1e-3
    )


def test_epoch_averages_each_feature_over_shards_containing_it(spark):
    config = linear.TrainingConfig(l1=0.0)
    rows = [(n, float(n % 3 == 0), [0, 1 + n % 25], [1.0, 0.5]) for n in range(30)]
    examples_df = corpus.create_df(
        spark,
        rows,
        "doc_id bigint, label double, indexes array<int>, values array<float>",
    )
    empty_state = pa.schema(
        {"index": pa.int32(), "pull": pa.float32(), "squares": pa.float32()}
    ).empty_table()
    table = examples_df.withColumn(
        "turn", F.xxhash64("doc_id", F.lit(0), F.lit(0))
    ).toArrow()
    z_by_feature = defaultdict(list)
    for shard in range(3):
        for row in linear._train_shard(
            config, empty_state, table.filter(table["turn"].to_numpy() % 3 == shard)
        ).to_pylist():
            z_by_feature[row["index"]].append(row["pull"])
    state = {
        row["index"]: row["pull"]
        for row in linear._train_epoch(
            examples_df, 3, config, empty_state, 0
        ).to_pylist()
    }
    assert {1, 3} <= set(map(len, z_by_feature.values()))
    assert state == pytest.approx(
        {index: np.mean(z_values) for index, z_values in z_by_feature.items()}, rel=1e-5
    )


def test_quality_model_trains_across_shards_and_scores_edge_case_texts(spark):
    generator = corpus.TextGenerator(9)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 90,
    ]
    y_true = [generator.random() < 0.7 for _ in range(600)]
    texts = [
        (
            generator.prose()
            if is_good
            else generator.choice(corruptions)(generator.prose())
        )
        for is_good in y_true
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(
            spark, [*texts, *corpus.EDGE_CASE_TEXTS, generator.prose(5000)]
        ),
        "score",
    )
    labels_df = corpus.create_df(
        spark,
        [(n, int(y_true[n])) for n in range(400)] * 2 + INVALID_LABELS,
        LABEL_SCHEMA,
    )
    model = quality_model.train_quality_model(
        docs_df.union(docs_df),
        labels_df,
        linear.TrainingConfig(300, shard_examples=100),
    )
    scored_df = quality_model.score_quality(docs_df, model)
    assert _compute_accuracy(scored_df, y_true, 0.5, range(400, 600)) >= 0.98
    assert (
        scored_df.where("doc_id in (600, 601)").select("score").distinct().count() == 1
    )
    assert corpus.preserves_conflicting_columns(scored_df)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = np.array(
        [[0.01, 0.02, 0.05, 0.02, 0.03, 0.2], [0.8, 0.6, 0.7, 0.5, 0.75, 0.5]]
    )
    votes = (rng.random((len(y_true), 6)) < rates[y_true.astype(int)]).astype(int)[
        :, [0, 1, 2, 3, 4, 5, 5, 5]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[fired == 1].mean() for fired in votes.T], abs=0.04
    )
    assert model.correlations[0, 5, 6] > 0.99 > 0.05 > abs(model.correlations[0, 0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.05 < 0.8 < independent_posterior


def test_posteriors_match_brute_force_enumeration_of_fitted_tree():
    rng = np.random.default_rng(3)
    patterns = np.array(list(product((0, 1), repeat=4)))
    model = fit_label_model(patterns, rng.integers(1, 500, 16), np.full(16, np.nan))

    def compute_likelihood(label, votes):
        marginals = [
            model.joint[label, voter, 0, vote].sum() for voter, vote in enumerate(votes)
        ]
        edges = [
            (child, parent) for child, parent in enumerate(model.parents) if parent >= 0
        ]
        lifts = (
            model.joint[label, a, b, votes[a], votes[b]] / (marginals[a] * marginals[b])
            for a, b in edges
        )
        return math.prod([*marginals, *lifts])

    clean, toxic = (
        np.array([compute_likelihood(label, votes) for votes in patterns])
        for label in (0, 1)
    )
    assert [clean.sum(), toxic.sum()] == pytest.approx([1, 1])
    expected = model.prior * toxic / (model.prior * toxic + (1 - model.prior) * clean)
    assert model.posterior(patterns) == pytest.approx(expected)


def test_score_is_sigmoid_of_sparse_dot_product():
    texts = pa.array([*corpus.EDGE_CASE_TEXTS, corpus.TextGenerator(0).prose()])
    vectors = [
        list(zip(*vector, strict=True)) for vector in quality_model.word_grams(texts)
    ]
    weights = {
        index: index % 7 / 4 - 0.75 for vector in vectors for index, _ in vector[::2]
    }
    model = linear.LinearModel(
        quality_model.word_grams, np.array([*weights]), np.array([*weights.values()])
    )
    margins = [
        sum(weights.get(index, 0) * float(value) for index, value in vector)
        for vector in vectors
    ]
    assert model.score_texts(texts).to_pylist() == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def _generate_abusive_text(generator, abusive_words):
    clean_words = generator.prose().split()
    return " ".join(
        f"{generator.choice(abusive_words)}," if n % 25 == 3 else word
        for n, word in enumerate(clean_words)
    )


def test_toxicity_model_trains_on_weak_labels_only(spark):
    generator = corpus.TextGenerator(10)
    y_true = [n % 6 == 0 for n in range(500)]
    texts = [
        (
            _generate_abusive_text(generator, ["Idiot", "scum", "vile", "moron"])
            if is_toxic
            else generator.prose()
        )
        for is_toxic in y_true
    ]
    docs_df = corpus.documents(spark, texts)
    model = toxicity.train_toxicity_model(docs_df.where("doc_id < 300"))
    assert (
        _compute_accuracy(
            toxicity.score_toxicity(docs_df, model), y_true, 0.3, range(300, 500)
        )
        >= 0.98
    )


def test_toxicity_model_learns_unknown_slang_from_manual_labels(spark):
    generator = corpus.TextGenerator(11)
    slang = [
        stem + suffix
        for stem in ("zorq", "wyxel")
        for suffix in ("a", "en", "ish", "ó", "ung", "ito")
    ]
    y_true = [n % 7 == 0 for n in range(700)]
    texts = [
        _generate_abusive_text(generator, slang) if is_toxic else generator.prose()
        for is_toxic in y_true
    ]
    single_match_text = f"{generator.prose(900)} zorqa"
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, [*texts, single_match_text, *corpus.EDGE_CASE_TEXTS]),
        "score",
    )
    labels_df = corpus.create_df(
        spark, [(n, int(y_true[n])) for n in range(300)] + INVALID_LABELS, LABEL_SCHEMA
    )
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df.union(docs_df), labels_df)
    )
    assert _compute_accuracy(scored_df, y_true, 0.3, range(300, 700)) >= 0.98
    assert scored_df.where("doc_id >= 700 and score >= 0.3").isEmpty()
    assert corpus.preserves_conflicting_columns(scored_df)


def test_lexicon_mining_does_not_limit_term_count(spark):
    slang = [f"z{n:04x}" for n in range(6_000)]
    texts = [
        " ".join(slang[start : start + 3]) for start in range(0, len(slang), 3)
    ] * 3
    lexicons = toxicity.mine_lexicons(
        corpus.documents(spark, texts).withColumn("label", F.lit(1.0))
    )
    assert set(slang) <= {term for lexicon in lexicons for term in lexicon.terms}


def test_flags_dense_toxic_passage_at_any_offset_but_not_scattered_matches(spark):
    generator = corpus.TextGenerator(13)
    # The slang is made up for the test.
    slang = [
        stem + suffix
        for stem in ("zorq", "wyxel")
        for suffix in ("a", "en", "ish", "ó", "ung", "ito")
    ]
    texts = [
        _generate_abusive_text(generator, slang) if n % 7 == 0 else generator.prose()
        for n in range(300)
    ]
    labels_df = corpus.create_df(
        spark, [(n, int(n % 7 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    model = toxicity.train_toxicity_model(corpus.documents(spark, texts), labels_df)

    clean_words = generator.line(20_000).split()
    passage = _generate_abusive_text(generator, slang)
    dense_texts = [
        " ".join([*clean_words[:offset], passage, *clean_words[offset:]])
        for offset in (0, 9_950, 20_000)
    ]
    scattered_text = " ".join(
        "zorqa" if n % 2_000 == 0 or n in (345, 19_999) else word
        for n, word in enumerate(clean_words)
    )
    scores = model.classifier.score_texts(
        pa.array([*dense_texts, scattered_text, scattered_text, " ".join(clean_words)])
    )
    assert [score >= 0.3 for score in scores.to_pylist()] == [True] * 3 + [False] * 3


def test_score_defaults_to_half_without_training_examples(spark):
    empty_df = corpus.documents(spark, [])
    labels_df = corpus.create_df(spark, [], LABEL_SCHEMA)
    null_text_df = corpus.documents(spark, [None])
    for train, score in (
        (quality_model.train_quality_model, quality_model.score_quality),
        (toxicity.train_toxicity_model, toxicity.score_toxicity),
    ):
        model = train(empty_df, labels_df)
        assert score(empty_df, model).isEmpty()
        assert collect_tuples(score(null_text_df, model), "score") == [(0.5,)]
