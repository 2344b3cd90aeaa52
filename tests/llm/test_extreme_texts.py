"""Texts that repeat themselves very often, and texts without anything to repeat."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from echofleet.llm import decontamination
from echofleet.llm.repeated_passages import repeated_passages


def test_repetitive_texts_stay_within_memory(spark):
    item, text = "again and " * 255, "again and " * 25_000
    shared = "answer the following question with one of the four letters given below"
    items = [item] + [f"{shared} {k}" for k in range(2_000)]
    windows = decontamination._windows(items)
    assert {size: len(words) for size, (words, _) in windows.items()} == {10: 2 + 3 + 2_000}
    index = decontamination._index(spark.createDataFrame([(text,)], "text string"), windows)
    block = SimpleNamespace(value=(index, [str(k) for k in range(len(items))]))
    batch = pa.RecordBatch.from_pydict({"text": [text, f"so {shared} 7 " * 500, "again and again", None]})
    tracemalloc.start()
    (_, n_words, spans, found), = decontamination._scan(iter([batch]), block, "text")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    assert n_words.tolist() == [50_000, 7_000, 3, 0]
    assert spans[0] == [{"start": 0, "end": 50_000}]
    assert spans[1][0] == {"start": 1, "end": 14} and len(spans[1]) == 500
    assert found == [["0"], sorted(str(k) for k in range(1, 2_001)), [], []]


def test_no_texts_have_no_passages(spark):
    for rows in ([], [(1, None), (2, ""), (None, "few words")]):
        assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
