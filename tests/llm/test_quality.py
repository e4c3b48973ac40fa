"""Test the factorisation machine and the quality classifier. All texts, including spam, are synthetic."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from codeloom.llm import factorisation, plans
from codeloom.llm.factorisation import FactorisationMachine, SparseRows
from codeloom.llm.quality import (
    QualityModel,
    TrainingConfig,
    score_quality,
    train_quality,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support.tables import read_rows, collect_tuples

LABEL_SCHEMA = "doc_id long, label int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(3, 20)) / 2)
    rows = SparseRows(np.array([0, 1, 8, 20]), rng.permutation(20), rng.normal(size=20))
    for start, end, probability in zip(
        rows.bounds, rows.bounds[1:], model.probabilities(rows)
    ):
        entries = list(zip(rows.indices[start:end], rows.values[start:end]))
        margin = model.bias + sum(model.weights[i] * x for i, x in entries)
        for (i, x), (j, y) in combinations(entries, 2):
            margin += model.factors[:, i] @ model.factors[:, j] * x * y
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_feature_interactions_learn_xor(spark):
    rows = [
        (n, ["alpha", "gamma"][n % 2], None, ["forum", None][n // 2 % 2])
        for n in range(80)
    ]
    labels = [(n, (n + n // 2) % 2) for n in range(80)]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    scores = collect_by_id(
        score_quality(
            docs, train_quality(docs, table(spark, LABEL_SCHEMA, labels), ["source"])
        )
    )
    assert all(abs(scores[n]["score"] - label) < 0.1 for n, label in labels)


def test_edge_case_rows_training_limits_and_determinism(spark, monkeypatch):
    sample_sizes = []

    def spy_fit(rows, labels, *args, fit=factorisation.fit):
        sample_sizes.append((len(labels), len(rows.values)))
        return fit(rows, labels, *args)

    monkeypatch.setattr(factorisation, "fit", spy_fit)
    texts = [
        make_text(n, 20 + n) if n % 3 else "BUY!! NOW!! " * (10 + n) for n in range(120)
    ] + [None, ""]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "label", "metadata", "draw"
    )
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (999, 0)]
    labels = table(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 3 > 0)) for n in range(122)] + edge_case_labels,
    )
    model = train_quality(docs, labels, training=TrainingConfig(max_examples=60))
    retrained_model = train_quality(
        docs.union(docs).repartition(5),
        labels,
        training=TrainingConfig(max_examples=60),
    )
    train_quality(docs, labels, training=TrainingConfig(max_values=1000, steps=1))
    assert sample_sizes[0][0] == 60 and 800 < sample_sizes[2][1] <= 1000
    assert np.array_equal(model.machine.factors, retrained_model.machine.factors)

    unseen_texts = [
        make_text("new", 50),
        make_text("new", 50),
        "WIN!! BIG!! " * 40,
        None,
        "",
        VERY_LONG_TEXT,
    ]
    scored = collect_by_id(
        score_quality(
            with_conflicting_columns(documents(spark, unseen_texts), "score"), model
        )
    )
    good, duplicate, spam, null, empty, long = (scored[n]["score"] for n in range(6))
    assert (
        good == duplicate > 0.9
        and spam < 0.1
        and 0 <= null == empty <= 1
        and 0 <= long <= 1
    )


def test_last_saved_model_gives_same_scores_after_loading(spark, tmp_path):
    docs = documents(
        spark,
        [make_text(n, 30) if n % 2 else "BUY!! NOW!! " * (5 + n) for n in range(20)],
    )
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(20)])
    for metadata in [], ["source"]:
        model = train_quality(
            docs, labels, metadata, TrainingConfig(buckets=256, steps=20)
        )
        model.save(spark, str(tmp_path))
    unseen_docs = documents(spark, [make_text("new", 50), "WIN!! " * 9, None])
    loaded_model = QualityModel.load(spark, str(tmp_path))
    assert collect_by_id(score_quality(unseen_docs, loaded_model)) == collect_by_id(
        score_quality(unseen_docs, model)
    )


def test_empty_input_and_single_class_labels(spark):
    docs = documents(spark, ["a", "b"])
    model = train_quality(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert collect_tuples(score_quality(docs, model), "score") == [(0.5,)] * 2
    assert collect_tuples(score_quality(documents(spark, []), model)) == []
    model = train_quality(docs, table(spark, LABEL_SCHEMA, [(0, 1), (1, 1)]))
    assert (
        collect_tuples(score_quality(docs, model), "score")
        == [(pytest.approx(0.75),)] * 2
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    result = collect_by_id(plans.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in result.items()
    )
    held_out = [
        row
        for row in read_rows(sample_dir, "labels")
        if result[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predictions = [
            result[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
