"""Classifier figures of eight predictions, worked out by hand."""

import pytest

from echofleet.operators import metrics


@pytest.fixture(scope="module")
def matrix(spark):
    """3 true and 1 false positives, 2 missed and 2 true negatives; the other model never calls for a follow-up."""
    pairs = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 2
    rows = [("a", t, p) for t, p in pairs] + [("b", t, 0) for t, _ in pairs]
    return metrics.confusion_matrix(spark.createDataFrame(rows, "model string, target int, prediction int"))


def test_confusion_matrix(matrix):
    assert sorted(map(tuple, matrix.collect())) == [
        ("a", 0, 0, 2), ("a", 0, 1, 1), ("a", 1, 0, 2), ("a", 1, 1, 3), ("b", 0, 0, 3), ("b", 0, 1, 0), ("b", 1, 0, 5), ("b", 1, 1, 0)]


def test_classification_report(matrix):
    got = {(r["model"], r["label"]): tuple(r)[2:] for r in metrics.classification_report(matrix).collect()}
    assert got["a", "1"] == pytest.approx((3 / 4, 3 / 5, 2 / 3, 5))
    assert got["a", "0"] == pytest.approx((1 / 2, 2 / 3, 4 / 7, 3))
    assert got["a", "accuracy"] == pytest.approx((5 / 8, 5 / 8, 5 / 8, 8))
    assert got["a", "macro avg"] == pytest.approx((5 / 8, 19 / 30, 13 / 21, 8))
    assert got["a", "weighted avg"] == pytest.approx((21 / 32, 5 / 8, 53 / 84, 8))
    assert got["b", "1"] == (0, 0, 0, 5)
