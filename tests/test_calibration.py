"""Probabilities of the kernel classifier agree with how often it is right."""

from __future__ import annotations

import numpy as np

from cinetaste.operators import classify as C


def test_sigmoid_recovers_the_probabilities_behind_its_rows():
    rng = np.random.default_rng(1)
    margin = rng.normal(size=20_000)
    slope, shift = C.fit_sigmoid(margin, rng.random(20_000) < C.sigmoid(2.0 * margin - 1.0))
    assert abs(slope - 2.0) < 0.1 and abs(shift + 1.0) < 0.1


def test_sigmoid_stays_finite_and_never_falls():
    margin = np.array([-2.0, -1.0, 1.0, 2.0])
    slope, shift = C.fit_sigmoid(margin, margin > 0)
    assert 0 < slope < 100 and abs(shift) < 1e-6
    assert C.fit_sigmoid(margin, margin < 0) == (0.0, 0.0)
    assert np.isfinite(C.fit_sigmoid(margin, np.zeros(4, bool))).all()


def test_predicted_probabilities_match_observed_shares(spark):
    # Made-up classes that overlap, so that a good classifier is often unsure.
    rng = np.random.default_rng(2)
    label = rng.integers(0, 3, 3000)
    centre = np.array([[0.0, 0.0], [1.5, 0.0], [0.0, 1.5]])
    x = centre[label] + rng.normal(size=(3000, 2))
    rows = [(i, a.tolist(), float(y)) for i, (a, y) in enumerate(zip(x, label))]
    table = spark.createDataFrame(rows, "keyword_id long, embedding array<double>, label double")
    model = C.fit_svm(table.where("keyword_id < 1500"), ["Happy", "Sad", "Angry"], n_features=64)
    found = model.predict(table.where("keyword_id >= 1500")).select("label", "pred_index", "probability", "probs").toPandas()
    right = (found["label"] == found["pred_index"]).to_numpy()
    assert right.mean() > 0.6
    assert np.allclose(np.stack(found["probs"].to_numpy()).sum(axis=1), 1)
    order = np.argsort(found["probability"].to_numpy())
    for part in np.array_split(order, 4):
        assert abs(found["probability"].to_numpy()[part].mean() - right[part].mean()) < 0.1
