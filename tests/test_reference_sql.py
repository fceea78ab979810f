"""Every job with reference SQL returns the same rows as that SQL run in DuckDB.

Jobs that must fail on bad input (a batch failing a data rule, an impossible
incident date in the batch being loaded) are checked to raise instead.
"""

from __future__ import annotations

import pytest

from conftest import duck, folder, normalized_rows
from strikemart.plans import jobs
from strikemart.plans.reference_sql import IMPOSSIBLE, QUALITY_GATE, SQL, STAGED

JOB_FOR = {name: getattr(jobs, name) for name in SQL if hasattr(jobs, name)}
JOB_FOR["surrogate_key"] = jobs.surrogate_key_job

FOLDERS = ["sf0.001", "odd"]

# Jobs over the newest batch that fail when one of its rows forms an impossible date.
FAIL_ON_IMPOSSIBLE_DATE = {
    "fact_build", "date_key_lookup", "partitioned_fact_write", "build_mart_from_latest_batch",
    "dim_date_append_new",
}
# Jobs that gate the newest batch with the forty rules first.
FAIL_ON_RULES = {"build_mart_from_latest_batch"}


def latest_batch_state(con) -> tuple[bool, bool]:
    """(passes all rules, holds an impossible date) for the newest batch."""
    latest = "(SELECT max(batch_id) FROM strike_reports)"
    passes = con.sql(f"SELECT bool_and(passed) FROM ({QUALITY_GATE}) WHERE batch_id = {latest}").fetchall()[0][0]
    impossible = con.sql(
        f"SELECT count(*) FROM ({STAGED}) WHERE batch_id = {latest} AND {IMPOSSIBLE}"
    ).fetchall()[0][0]
    return bool(passes), impossible > 0


@pytest.mark.parametrize("data", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, data):
    path = folder(data)
    con = duck(path)
    passes, impossible = latest_batch_state(con)
    if (name in FAIL_ON_RULES and not passes) or (name in FAIL_ON_IMPOSSIBLE_DATE and impossible):
        with pytest.raises(Exception):
            JOB_FOR[name](spark, path).collect()
        return
    expected_rel = con.sql(SQL[name])
    expected = normalized_rows(expected_rel.fetchall())
    result = JOB_FOR[name](spark, path)
    assert result.columns == expected_rel.columns
    actual = normalized_rows(result.collect())
    assert len(actual) == len(expected)
    assert actual == expected
