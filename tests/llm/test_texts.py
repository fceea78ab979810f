"""Slices of bounded size."""

import pyarrow as pa

from strikemart.llm import texts


def test_parts_are_bounded_in_rows_and_bytes(monkeypatch):
    monkeypatch.setattr(texts, "BYTES_AT_ONCE", 10)
    monkeypatch.setattr(texts, "ROWS_AT_ONCE", 3)
    rows = ["a" * 4, "b" * 6, "c", "d" * 50, None, "", "", "", "e"]
    found = [part.column(0).to_pylist() for part in texts.parts(pa.RecordBatch.from_arrays([pa.array(rows)], ["text"]), 0)]
    assert found == [["a" * 4, "b" * 6], ["c"], ["d" * 50], [None, "", ""], ["", "e"]]
    assert list(texts.parts(pa.RecordBatch.from_arrays([pa.array([], pa.string())], ["text"]), 0)) == []
