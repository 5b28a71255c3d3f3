"""Tests for the toxicity model's gradients, windowing and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from coplay.llm.queries import toxicity_scores
from coplay.llm.recurrent import init_weights, forward_pass
from coplay.llm.toxicity import (
    drop_toxic,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_toxicity,
)
from coplay.llm.toxicity_model import ToxicityConfig, ToxicityModel
from tests.compare import assert_same_rows
from tests.llm.tables import (
    make_edge_case_docs,
    generate_text,
    read_table_rows,
    table,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
FAST_DESIGN = ToxicityConfig(steps=60)

# Made-up words that stand in for insults.
INSULTS = ["grubwit", "grubwits", "grubwitted", "zolk"]


def labelled_texts():
    insults = [INSULTS[n // 3 % 4] * (n % 3 == 0) for n in range(300)]
    texts = [
        f"{generate_text(n % 70, n)} {word} {generate_text(40, -n - 0.5)}"
        for n, word in enumerate(insults)
    ]
    return texts, [int(bool(word)) for word in insults]


@pytest.fixture(scope="module")
def model():
    texts, labels = labelled_texts()
    return ToxicityModel.fit(pa.array(texts), np.array(labels), FAST_DESIGN)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {n: rng.normal(size=w.shape) for n, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 5]
    d_logits = rng.normal(size=4)
    logits, backward = forward_pass(weights, inputs, mask)
    gradients, d_inputs = backward(d_logits)
    for values, gradient in [
        *((weights[n], gradients[n]) for n in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                d_logits @ (forward_pass(weights, inputs, mask)[0] - logits) / 1e-7
            )
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_detects_single_toxic_word_anywhere_in_long_text(model):
    words = generate_text(5003, "clean").split()
    texts = [
        " ".join([*words[:pos], "Zolk!", *words[pos:]])
        for pos in (0, 47, 48, 2500, 5003)
    ]
    assert (
        model.score(pa.array(texts)).min()
        > 0.7
        > model.score(pa.array([" ".join(words)]))[0]
    )


def test_character_features_detect_unseen_word_form(model):
    assert (
        model.score(
            pa.array([f"{generate_text(20, 1)} «GRUBWITTERY» {generate_text(20, 2)}"])
        )[0]
        > 0.7
    )


def test_saved_model_reproduces_scores_and_rejects_overwrite(spark, model, output):
    texts = pa.array([*labelled_texts()[0], "grubwittery", ""])
    untrained = ToxicityModel.fit(texts[:0], np.zeros(0, int), FAST_DESIGN)
    for name, original in {"trained": model, "untrained": untrained}.items():
        save_toxicity_model(spark, original, f"{output}/{name}")
        assert (
            load_toxicity_model(spark, f"{output}/{name}").score(texts)
            == original.score(texts)
        ).all()
    with pytest.raises(FileExistsError):
        save_toxicity_model(spark, untrained, f"{output}/trained")


def test_scores_edge_case_rows_and_keeps_non_toxic_documents(spark, model):
    docs = with_colliding_columns(
        table(spark, [*make_edge_case_docs(), (7, "you zolk")])
    )
    scores = dict(score_toxicity(docs, model).select("text", "score").collect())
    assert scores[None] == scores[""] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), make_edge_case_docs())


def test_training_sample_is_bounded_and_order_independent(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "fit", lambda x, y, _: (x.to_pylist(), y.tolist())
    )
    texts, labels = labelled_texts()
    labels_df = table(
        spark,
        [*enumerate(labels), (0, 0), (None, 1), (1000, None), (1001, 2)],
        LABELS_SCHEMA,
    )
    rows = [*enumerate(texts), *make_edge_case_docs()]
    sample = train_toxicity(
        with_colliding_columns(table(spark, rows)),
        with_colliding_columns(labels_df),
        20,
    )
    assert sample == train_toxicity(table(spark, rows[::-1]), labels_df, 20)
    assert sorted(sample[1]) == [0] * 20 + [1] * 20
    assert sample[1] == [labels[texts.index(text)] for text in sample[0]]
    capped_texts, _ = train_toxicity(
        table(spark, rows), labels_df, bytes_per_class=2000
    )
    assert 2000 < len("".join(capped_texts).encode()) <= 4000


def test_untrained_model_drops_no_documents(spark):
    untrained = train_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert drop_toxic(table(spark, make_edge_case_docs()), untrained).count() == len(
        make_edge_case_docs()
    )
    assert score_toxicity(table(spark, []), untrained).collect() == []


def test_single_class_training_yields_neutral_scores():
    texts = pa.array(labelled_texts()[0])
    assert set(
        ToxicityModel.fit(texts, np.ones(len(texts), int), FAST_DESIGN).score(texts)
    ) == {0.5}


def test_toxicity_query_is_accurate_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = toxicity_scores(spark, folder).collect()
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    assert len(rows) == len(read_table_rows(folder, "documents", "doc_id"))
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.9 and false_positive_rate < 0.02
