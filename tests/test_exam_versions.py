"""The exam stream under different batches, orders and restarts."""

import datetime as dt
from decimal import Decimal

import pytest
from echofleet.sources.warehouse import Warehouse
from echofleet.streaming import exam_versions

AT = dt.datetime(2025, 1, 5, 9)


def _line(exam, day, line, quality=0.5, outcome="normal", patient=1, site="001"):
    return (exam, patient, "DEV-1", "cardiac", AT, quality, outcome, f"inbound/site_{site}/exams_202501{day:02d}.csv", line)


FILES = [
    [_line(1, 1, 2), _line(2, 1, 3), _line(3, 1, 4, quality=7.0), _line(5, 1, 5)],
    [_line(1, 2, 2, quality=0.9, outcome=None), _line(2, 2, 3, patient=None), _line(4, 2, 4, 0.1), _line(4, 2, 5, 0.2)],
    [_line(5, 1, 2, 0.3, site="000"), _line(1, 2, 9, 0.7, site="000")],
]
EXPECTED = {1: ("0.90", None), 2: ("0.50", "normal"), 4: ("0.20", "normal"), 5: ("0.50", "normal")}


def test_nothing_landed(spark, scratch):
    assert exam_versions.current_exams(Warehouse(spark, f"{scratch}/wh")).count() == 0
