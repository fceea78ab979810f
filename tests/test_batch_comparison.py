"""Batch profiles and drift against figures computed from the rows themselves."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from conftest import folder
from rows import raw_rows
from strikemart import model
from strikemart.operators import drift, sketches
from strikemart.plans import analyses
from strikemart.sources import tables

COLUMNS = [name for name, _ in model.RAW_REPORT_COLUMNS if name != "record_id"]


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _distance(new: list, old: list) -> float | None:
    """The distance of two lists of values, straight from its definition."""
    if not new or not old:
        return None
    a, b = Counter(new), Counter(old)
    values = set(a) | set(b)
    if isinstance(new[0], str):
        return round(sum(abs(a[v] / len(new) - b[v] / len(old)) for v in values) / 2, 6)
    up_to_a = up_to_b = found = 0
    for v in sorted(values):
        up_to_a, up_to_b = up_to_a + a[v], up_to_b + b[v]
        found = max(found, abs(up_to_a / len(new) - up_to_b / len(old)))
    return round(found, 6)


def _expected_drift(rows: list, columns: list[str]) -> dict:
    batches = sorted({r["batch_id"] for r in rows})
    found = {}
    for b in batches[1:]:
        for c in columns:
            new, old = [r[c] for r in rows if r["batch_id"] == b], [r[c] for r in rows if r["batch_id"] < b]
            kept = [[v for v in side if not _missing(v)] for side in (new, old)]
            found[b, c] = (1 - len(kept[0]) / len(new), 1 - len(kept[1]) / len(old), _distance(*kept))
    return found


def _assert_drift(df, expected):
    got = {(r.batch_id, r.column_name): (r.null_share, r.earlier_null_share, r.distance) for r in df.collect()}
    assert got.keys() == expected.keys()
    for key, figures in expected.items():
        assert got[key] == pytest.approx(figures, abs=1.5e-6), key


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drift_equals_its_definition_on_stored_tables(spark, name):
    rows = tables.raw_reports(spark, folder(name)).collect()
    _assert_drift(analyses.batch_drift(spark, folder(name)), _expected_drift(rows, COLUMNS))


def test_drift_over_many_batches_with_missing_values(spark):
    # Made up for the test: nine batches whose values move, some of them without any.
    rows = [
        {"record_id": i, "batch_id": f"b{b}", "height": None if b == 3 else float("nan") if i % 5 == 0 else float((i * 7 + b * b) % 13) - 6.5,
         "engines": (i + b) % 4, "state": None if b < 2 else "TX" if i % (b + 1) else "tx"}
        for b in range(9) for i in range(11 + b)
    ]
    raw, columns = raw_rows(spark, rows), ["height", "engines", "state"]
    _assert_drift(drift.batch_drift(drift.value_counts_by_batch(raw, columns)), _expected_drift(raw.collect(), columns))
    one = drift.value_counts_by_batch(raw.where("batch_id = 'b4'"), columns)
    assert drift.batch_drift(one).count() == 0
    assert drift.batch_drift(drift.value_counts_by_batch(raw.limit(0), columns)).count() == 0


def _assert_profiles(profiles: list, rows: list):
    groups = sorted({r["batch_id"] for r in rows}) + [sketches.ALL_BATCHES]
    assert len(profiles) == len({(p.batch_id, p.column_name) for p in profiles}) == len(groups) * len(model.RAW_SCHEMA)
    for p in profiles:
        values = [r[p.column_name] for r in rows if p.batch_id in (sketches.ALL_BATCHES, r["batch_id"])]
        present = [v for v in values if v is not None]
        assert (p.row_count, p.null_count) == (len(values), len(values) - len(present))
        distinct = len({"nan" if _missing(v) else v for v in present})
        assert p.approx_distinct == distinct if distinct < 100 else abs(p.approx_distinct - distinct) <= 0.05 * distinct
        numbers = [v for v in present if isinstance(v, (int, float)) and not _missing(v)]
        for q, v in ((0.5, p.median), (0.95, p.p95)):
            if not numbers:
                assert v is None
            else:
                assert sum(n < v for n in numbers) / len(numbers) <= q + 0.01
                assert sum(n <= v for n in numbers) / len(numbers) >= q - 0.01


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_profiles_stay_within_their_bounds(spark, name):
    _assert_profiles(analyses.batch_profiles(spark, folder(name)).collect(), tables.raw_reports(spark, folder(name)).collect())


def test_a_new_batch_is_profiled_without_reading_older_ones(spark, tmp_path):
    path = f"{tmp_path}/profiles"
    first = raw_rows(spark, [{"record_id": i, "height": float(i), "state": ""} for i in range(30)], "20240101000000")
    second = raw_rows(spark, [{"record_id": 7, "height": -0.0}, {"record_id": 8, "height": 0.0}], "20240102000000")
    stored = sketches.store_new_profiles(first, path)
    assert sketches.read_profiles(stored).where("column_name = 'state'").first().approx_distinct == 1
    # The first batch comes with other rows now, which must not be read.
    changed = first.limit(3).unionByName(second)
    for _ in range(2):
        stored = sketches.store_new_profiles(changed, path)
        profiles = sketches.read_profiles(stored.unionByName(sketches.merge_profiles(stored))).collect()
        _assert_profiles(profiles, first.unionByName(second).collect())
