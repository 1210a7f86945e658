"""TF-IDF, tokens and classification metrics on small hand-checked inputs."""

from __future__ import annotations

import math

import pytest

from bugscope.operators import metrics as M


def test_metrics_fixture(spark):
    pairs = M.pair_counts(spark.createDataFrame(
        [("Fixed", "Fixed"), ("Fixed", "Fixed"), ("Open", "Reopened"), ("Reopened", "Reopened")],
        "actual string, predicted string"))
    acc = M.accuracy(pairs).first()
    assert (acc["rows"], acc["correct"], acc["accuracy"]) == (4, 3, 0.75)
    rep = {r["label"]: r for r in M.classification_report(pairs).collect()}
    assert rep["Fixed"]["f1"] == 1.0 and rep["Open"]["f1"] == 0.0 and rep["Reopened"]["f1"] == 0.667
    assert rep["macro avg"]["f1"] == 0.556 and rep["weighted avg"]["f1"] == 0.667
    assert rep["accuracy"]["f1"] == 0.75 and rep["accuracy"]["support"] == 4
    cm = M.confusion_matrix(pairs).collect()
    assert len(cm) == 9 and sum(1 for r in cm if r["rows"] == 0) == 6
