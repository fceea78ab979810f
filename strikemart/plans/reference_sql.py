"""Reference SQL (DuckDB dialect) stating what each named job returns.

Each constant is an independent, plain-SQL statement of a job's result over
the stored tables registered as views under their table names
(strike_reports, batch_log, landed_files, landed_lines, report_requests).
The tests run them in DuckDB and compare with the Spark jobs. They share
fragments built from the same model lists as the jobs: staging, the key
function, the passing batches and the accumulated fact.
"""

from __future__ import annotations

from strikemart import model
from strikemart.functions.text import NO_SPELLINGS, UNICODE_WHITESPACE, YES_SPELLINGS


def _quote(v) -> str:
    return "'" + str(v).replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_quote(v) if isinstance(v, str) else str(v) for v in values)


_WS = _quote(UNICODE_WHITESPACE)


def _trim(c: str) -> str:
    return f"trim({c}, {_WS})"


def _fill_unknown(c: str) -> str:
    return f"coalesce(nullif({_trim(c)}, ''), 'UNKNOWN')"


_CLEAN_SQL = {
    "fill_unknown": _fill_unknown,
    "code_to_text": lambda c: f"coalesce(nullif(regexp_replace({_trim(c)}, '^([0-9]+)\\.0$', '\\1'), ''), 'UNKNOWN')",
    "blank_to_null": lambda c: f"nullif({_trim(c)}, '')",
    "integer_code": lambda c: (
        f"CASE WHEN regexp_full_match({_trim(c)}, '[0-9]+(\\.0)?') "
        f"THEN regexp_replace({_trim(c)}, '^0*([0-9]+?)(\\.0)?$', '\\1') END"
    ),
    "recode_keep_null": lambda c: (
        f"CASE WHEN {_trim(c)} = 'CHANGE CODE' THEN 'C' WHEN {_trim(c)} <> '' THEN {_trim(c)} END"
    ),
    "recode_with_default": lambda c: (
        f"CASE WHEN {_trim(c)} = 'ENGINE SHUT DOWN' THEN 'ENGINE SHUTDOWN' "
        f"WHEN {c} IS NULL OR {_trim(c)} = '' THEN 'UNKNOWN' ELSE {_trim(c)} END"
    ),
    "yes_no_unknown": lambda c: (
        f"CASE WHEN upper({_trim(c)}) IN ({_in_list(YES_SPELLINGS)}) THEN 'Y' "
        f"WHEN upper({_trim(c)}) IN ({_in_list(NO_SPELLINGS)}) THEN 'N' ELSE 'UNKNOWN' END"
    ),
}

_RAW_NAME = {v: k for k, v in model.STAGING_RENAMES.items()}


def _staged_expr(name: str) -> str:
    raw = _RAW_NAME.get(name, name)
    rule = model.STAGING_RULES.get(name)
    return f"{_CLEAN_SQL[rule](raw) if rule else raw} AS {name}"


def cleaned_columns(names: list[str]) -> str:
    """SELECT of the listed staging columns over every raw row."""
    return "SELECT " + ", ".join(_staged_expr(n) for n in names) + " FROM strike_reports"


STAGED = cleaned_columns(model.STAGED_COLUMNS)


def _key(cols: list[str]) -> str:
    parts = ", ".join(f"coalesce(strlen(CAST({c} AS VARCHAR))::VARCHAR || ':' || CAST({c} AS VARCHAR), '~')" for c in cols)
    return f"('0x' || substr(md5(concat_ws(',', {parts})), 1, 15))::BIGINT"


_Y, _M, _D = model.DATE_PARTS
SAFE_DATE = (
    f"CASE WHEN {_Y} BETWEEN 1 AND 9999 AND {_M} BETWEEN 1 AND 12 AND {_D} >= 1 "
    f"AND {_D} <= day(last_day(make_date({_Y}::BIGINT, {_M}::BIGINT, 1))) "
    f"THEN make_date({_Y}::BIGINT, {_M}::BIGINT, {_D}::BIGINT) END"
)
COMPLETE = f"({_Y} IS NOT NULL AND {_M} IS NOT NULL AND {_D} IS NOT NULL)"
IMPOSSIBLE = f"({COMPLETE} AND ({SAFE_DATE}) IS NULL)"


def _rule_terms() -> list[tuple[str, str, str]]:
    terms = [("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in model.NOT_NULL_COLUMNS]
    terms.append(("unique", "record_id", "NULL"))
    terms += [
        ("accepted_values", c, f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(v)}))")
        for c, v in model.ACCEPTED_VALUES.items()
    ]
    terms += [
        ("accepted_values", c, f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (0, 1))")
        for c in model.FLAG_COLUMNS
    ]
    return terms


_RULE_SELECT = ",\n  ".join(
    f"{expr if r != 'unique' else 'NULL'}::BIGINT AS \"{r}__{c}\"" for r, c, expr in _rule_terms()
)

RULE_ROWS = f"""
WITH staged AS ({STAGED}),
per_batch AS (
  SELECT batch_id,
  {_RULE_SELECT},
  count(*) FILTER (WHERE {IMPOSSIBLE})::BIGINT AS impossible_date_rows
  FROM staged GROUP BY batch_id
),
dup AS (
  SELECT batch_id, sum(n)::BIGINT AS n FROM (
    SELECT batch_id, record_id, count(*) AS n FROM staged WHERE record_id IS NOT NULL
    GROUP BY batch_id, record_id HAVING count(*) > 1) GROUP BY batch_id
),
rules AS (
  {" UNION ALL ".join(
      f"SELECT p.batch_id, '{r}' AS rule, '{c}' AS column_name, "
      + ("coalesce(d.n, 0)" if r == "unique" else f'p."{r}__{c}"')
      + " AS failing_rows FROM per_batch p LEFT JOIN dup d ON p.batch_id IS NOT DISTINCT FROM d.batch_id"
      for r, c, _ in _rule_terms()
  )}
)
"""

QUALITY_GATE = RULE_ROWS + """
SELECT batch_id, rule, column_name, failing_rows::BIGINT AS failing_rows, failing_rows = 0 AS passed FROM rules
"""

PASSING = f"""
passing AS (
  SELECT r.batch_id FROM rules r
  GROUP BY r.batch_id
  HAVING bool_and(r.failing_rows = 0)
     AND (SELECT impossible_date_rows FROM per_batch p WHERE p.batch_id = r.batch_id) = 0
),
ok AS (SELECT * FROM staged WHERE batch_id IN (SELECT batch_id FROM passing))
"""


def _dimension_sql(spec: model.DimensionSpec, source: str = "ok") -> str:
    attrs = list(spec.attributes)
    cols = ", ".join(attrs)
    return f"SELECT {_key(attrs)} AS id, {cols} FROM (SELECT DISTINCT {cols} FROM {source} WHERE {attrs[0]} IS NOT NULL)"


def _date_dim_sql(source: str, sunday: int = 1) -> str:
    dow = f"(dayofweek(full_date) + {sunday})::BIGINT"
    return f"""
SELECT {_key(['full_date'])} AS id, full_date, year(full_date)::BIGINT AS year, month(full_date)::BIGINT AS month,
  day(full_date)::BIGINT AS day, {dow} AS day_of_week, monthname(full_date) AS month_name,
  quarter(full_date)::BIGINT AS quarter, {dow} IN ({sunday}, {sunday + 6}) AS is_weekend
FROM (SELECT DISTINCT {SAFE_DATE} AS full_date FROM {source} WHERE {COMPLETE})
WHERE full_date IS NOT NULL"""


def _fact_select(source: str) -> str:
    keys = [f"{_key(['incident_date'])} AS date_id"]
    keys += [f"{_key(list(s.attributes))} AS {s.key_column}" for s in model.DIMENSIONS]
    rest = model.FACT_MEASURE_COLUMNS + model.FLAG_COLUMNS + ["batch_id"]
    return (
        f"SELECT incident_date, {', '.join(keys)}, {', '.join(rest)} "
        f"FROM (SELECT *, {SAFE_DATE} AS incident_date FROM {source} WHERE {COMPLETE})"
    )


HISTORY = RULE_ROWS + "," + PASSING + f""",
fact_rows AS ({_fact_select('ok')}),
fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY batch_id) AS rn FROM fact_rows) WHERE rn = 1
),
{", ".join(f"{s.name} AS ({_dimension_sql(s)})" for s in model.DIMENSIONS)},
dim_date AS ({_date_dim_sql('ok')})
"""

_LATEST = "(SELECT max(batch_id) FROM strike_reports)"
BATCH_STAGED = f"WITH staged AS ({STAGED}), b AS (SELECT * FROM staged WHERE batch_id = {_LATEST})\n"


def _filtered(start=None, end=None, airport=None) -> str:
    conds = ["TRUE"]
    if start is not None:
        conds.append(f"f.incident_date >= DATE {_quote(start)}")
    if end is not None:
        conds.append(f"f.incident_date <= DATE {_quote(end)}")
    if airport is not None:
        conds.append(f"a.airport_name = {_quote(airport)}")
    return (
        "SELECT f.* FROM fact f LEFT JOIN dim_airport a ON f.airport_id = a.id WHERE " + " AND ".join(conds)
    )


SQL: dict[str, str] = {}

for _rule in ["fill_unknown", "code_to_text", "blank_to_null", "recode_keep_null", "recode_with_default",
              "yes_no_unknown"]:
    SQL[_rule] = cleaned_columns([c for c, r in model.STAGING_RULES.items() if r == _rule])
SQL["integer_code"] = cleaned_columns(["engine2_position", "engine4_position"])
SQL["exclude_unknown"] = (
    f"SELECT record_id, batch_id, airport_name FROM ({STAGED}) "
    "WHERE airport_name IS NOT NULL AND airport_name <> 'UNKNOWN'"
)
SQL["surrogate_key"] = (
    f"SELECT record_id, batch_id, {_key(list(model.DIMENSION_BY_NAME['dim_airport'].attributes))} AS airport_key "
    f"FROM ({STAGED})"
)
for _spec in model.DIMENSIONS:
    SQL[_spec.name] = HISTORY + f"SELECT * FROM {_spec.name}"
SQL["dim_date"] = HISTORY + "SELECT * FROM dim_date"
SQL["unknown_member"] = HISTORY + f"""
SELECT * FROM dim_airport UNION ALL
SELECT {_key(["'UNKNOWN'"] * 4)}, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN'
WHERE NOT EXISTS (SELECT 1 FROM dim_airport WHERE airport_id = 'UNKNOWN' AND airport_name = 'UNKNOWN'
  AND state = 'UNKNOWN' AND faa_region = 'UNKNOWN')"""
SQL["fact_build"] = BATCH_STAGED + _fact_select("b")
SQL["date_key_lookup"] = BATCH_STAGED + (
    f"SELECT record_id, incident_date, {_key(['incident_date'])} AS date_id "
    f"FROM (SELECT record_id, {SAFE_DATE} AS incident_date FROM b WHERE {COMPLETE})"
)
SQL["composite_key_lookup"] = BATCH_STAGED + (
    "SELECT record_id, "
    + ", ".join(
        f"{_key(list(model.DIMENSION_BY_NAME[n].attributes))} AS {model.DIMENSION_BY_NAME[n].key_column}"
        for n in ("dim_airport", "dim_operator", "dim_species")
    )
    + " FROM b"
)
SQL["null_safe_key_lookup"] = BATCH_STAGED + (
    f"SELECT record_id, {_key(list(model.DIMENSION_BY_NAME['dim_aircraft'].attributes))} AS aircraft_id FROM b"
)
SQL["partitioned_fact_write"] = SQL["fact_build"]
SQL["build_mart_from_latest_batch"] = SQL["fact_build"]
SQL["table_materialize"] = BATCH_STAGED + _dimension_sql(model.DIMENSION_BY_NAME["dim_airport"], "b")
SQL["full_history_mart"] = HISTORY + "SELECT * FROM fact"
SQL["fact_dropped_dates"] = f"""
SELECT batch_id, count(*)::BIGINT AS staged_rows,
  count(*) FILTER (WHERE NOT {COMPLETE})::BIGINT AS missing_part_rows,
  count(*) FILTER (WHERE {IMPOSSIBLE})::BIGINT AS impossible_date_rows
FROM ({STAGED}) GROUP BY batch_id"""
SQL["check_not_null"] = RULE_ROWS + "SELECT batch_id, column_name, failing_rows::BIGINT AS failing_rows FROM rules WHERE rule = 'not_null'"
SQL["check_binary_flags"] = RULE_ROWS + (
    "SELECT batch_id, column_name, failing_rows::BIGINT AS failing_rows FROM rules WHERE rule = 'accepted_values' "
    f"AND column_name IN ({_in_list(model.FLAG_COLUMNS)})"
)
SQL["check_unique"] = f"""
SELECT batch_id, record_id, count(*)::BIGINT AS row_count FROM ({STAGED})
WHERE record_id IS NOT NULL GROUP BY batch_id, record_id HAVING count(*) > 1"""
SQL["check_accepted_values"] = f"WITH staged AS ({STAGED})\n" + " UNION ALL ".join(
    f"SELECT batch_id, '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS row_count FROM staged "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(v)}) GROUP BY batch_id, {c}"
    for c, v in model.ACCEPTED_VALUES.items()
)
SQL["quality_gate"] = QUALITY_GATE
SQL["batch_row_count"] = "SELECT batch_id, count(*)::BIGINT AS row_count FROM strike_reports GROUP BY batch_id"
SQL["batch_register"] = (
    "SELECT DISTINCT batch_id, source_file_name, ingestion_timestamp, 'PENDING' AS process_status FROM strike_reports"
)
_CURRENT = """
SELECT batch_id, source_file_name, ingestion_timestamp, process_status, event_time AS status_time FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY event_time DESC, event_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM batch_log)) WHERE rn = 1"""
SQL["batch_current_status"] = _CURRENT
SQL["pending_batches"] = f"""
SELECT batch_id, ingestion_timestamp, process_status,
  row_number() OVER (ORDER BY ingestion_timestamp, batch_id)::BIGINT AS load_order
FROM ({_CURRENT}) WHERE process_status IN ('PROCESSED', 'FAILED_ANALYTIC')"""
SQL["anti_join_new_rows"] = f"""
SELECT record_id, batch_id FROM ({STAGED}) s
WHERE batch_id = {_LATEST} AND record_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM strike_reports r WHERE r.batch_id < s.batch_id AND r.record_id = s.record_id)"""

# Incremental jobs look at the passing batches before the newest one.
_BEFORE = RULE_ROWS + "," + PASSING.replace(
    "ok AS (SELECT * FROM staged WHERE batch_id IN (SELECT batch_id FROM passing))",
    f"ok AS (SELECT * FROM staged WHERE batch_id IN (SELECT batch_id FROM passing) AND batch_id < {_LATEST}),\n"
    f"b AS (SELECT * FROM staged WHERE batch_id = {_LATEST})",
)
_AIRPORT = list(model.DIMENSION_BY_NAME["dim_airport"].attributes)
_AIRCRAFT = list(model.DIMENSION_BY_NAME["dim_aircraft"].attributes)
SQL["dim_append_new"] = _BEFORE + f"""
SELECT DISTINCT {', '.join(_AIRPORT)} FROM b WHERE airport_id IS NOT NULL
EXCEPT SELECT DISTINCT {', '.join(_AIRPORT)} FROM ok"""
SQL["dim_append_by_subkey"] = _BEFORE + f"""
SELECT DISTINCT {', '.join(_AIRCRAFT)} FROM b n WHERE aircraft IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ok o WHERE o.aircraft IS NOT NULL AND {' AND '.join(f'o.{c} IS NOT DISTINCT FROM n.{c}' for c in _AIRCRAFT[:4])})"""
SQL["dim_date_append_new"] = _BEFORE + f"""
SELECT * EXCLUDE (id) FROM ({_date_dim_sql('b', sunday=0)})
WHERE full_date NOT IN (SELECT {SAFE_DATE} FROM ok WHERE {COMPLETE})"""
SQL["fact_append_new"] = _BEFORE + f"""
SELECT * FROM ({_fact_select('b')})
WHERE {_LATEST} IN (SELECT batch_id FROM passing)
  AND record_id NOT IN (SELECT record_id FROM ok WHERE {COMPLETE})"""

SQL["kpis"] = HISTORY + f"""
SELECT count(*)::BIGINT AS total_incidents, coalesce(sum(aircraft_damage), 0)::BIGINT AS total_aircraft_damage,
  coalesce(sum(injuries), 0)::BIGINT AS total_injuries FROM ({_filtered()})"""
SQL["yearly_trend"] = HISTORY + f"""
SELECT year(incident_date)::BIGINT AS year, count(*)::BIGINT AS total_incidents FROM ({_filtered()})
GROUP BY 1 ORDER BY 1"""
_PHASES = f"""
SELECT p.flight_phase, count(*)::BIGINT AS total_incidents FROM ({_filtered()}) f
JOIN dim_flight_phase p ON f.flight_phase_id = p.id GROUP BY 1"""
SQL["phase_distribution"] = HISTORY + _PHASES + " ORDER BY 2 DESC, 1"
SQL["phase_share"] = HISTORY + f"""
SELECT flight_phase, total_incidents, total_incidents / sum(total_incidents) OVER () AS share
FROM ({_PHASES}) ORDER BY 2 DESC, 1"""
SQL["top_airports"] = HISTORY + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, a.airport_name, a.state)::BIGINT AS rank,
    a.airport_name, a.state, count(*)::BIGINT AS total_incidents
  FROM fact f JOIN dim_airport a ON f.airport_id = a.id GROUP BY a.airport_name, a.state)
WHERE rank <= 10 ORDER BY rank"""
SQL["top_species"] = HISTORY + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, s.species_name)::BIGINT AS rank,
    s.species_name, count(*)::BIGINT AS total_incidents
  FROM ({_filtered()}) f JOIN dim_species s ON f.species_id = s.id GROUP BY s.species_name)
WHERE rank <= 10 ORDER BY rank"""
SQL["recent_incidents"] = HISTORY + f"""
SELECT row_number() OVER (ORDER BY f.incident_date DESC, f.record_id)::BIGINT AS rank,
  f.incident_date AS full_date, a.airport_name, a.state, o.operator_name, c.aircraft, s.species_name,
  p.flight_phase, f.injuries, f.aircraft_damage
FROM (SELECT * FROM ({_filtered()}) ORDER BY incident_date DESC, record_id LIMIT 1000) f
LEFT JOIN dim_airport a ON f.airport_id = a.id LEFT JOIN dim_operator o ON f.operator_id = o.id
LEFT JOIN dim_aircraft c ON f.aircraft_id = c.id LEFT JOIN dim_species s ON f.species_id = s.id
LEFT JOIN dim_flight_phase p ON f.flight_phase_id = p.id ORDER BY rank"""
SQL["airport_options"] = HISTORY + """
SELECT DISTINCT airport_name FROM dim_airport WHERE airport_name IS NOT NULL AND airport_name <> 'UNKNOWN'
ORDER BY airport_name"""

_CODED = """, coded AS (
  SELECT f.record_id, f.incident_date, a.airport_id AS code, a.airport_name, a.state, a.faa_region, s.species_id AS species
  FROM fact f JOIN dim_airport a ON a.id = f.airport_id JOIN dim_species s ON s.id = f.species_id)
"""
SQL["airport_as_of_incident"] = HISTORY + _CODED + "SELECT record_id, code AS airport_id, " + ", ".join(
    f"""CASE WHEN code = 'UNKNOWN' THEN {c} ELSE coalesce((
      SELECT max_by(g.{c}, (g.incident_date, g.record_id)) FROM coded g
      WHERE g.code = f.code AND g.incident_date <= f.incident_date AND g.{c} <> 'UNKNOWN'), 'UNKNOWN') END AS {c}"""
    for c in ("airport_name", "state", "faa_region")
) + " FROM coded f"
SQL["repeat_strikes"] = HISTORY + _CODED + """
SELECT a.record_id, count(b.record_id)::BIGINT AS earlier_strikes,
  (count(b.record_id) FILTER (WHERE b.species = a.species AND a.species <> 'UNKNOWN'))::BIGINT AS earlier_same_species,
  max_by(b.record_id, (b.incident_date, b.record_id)) AS last_record_id,
  min(a.incident_date - b.incident_date)::BIGINT AS days_since_last
FROM coded a LEFT JOIN coded b ON b.code = a.code AND a.code <> 'UNKNOWN' AND b.incident_date BETWEEN a.incident_date - 7 AND a.incident_date
  AND (b.incident_date < a.incident_date OR b.record_id < a.record_id)
GROUP BY a.record_id"""

_COMPARED = [c for c in model.FACT_COLUMNS if c not in ("record_id", "batch_id")]
SQL["refresh_changes"] = HISTORY + f""",
new AS (SELECT * FROM fact_rows WHERE batch_id = (SELECT max(batch_id) FROM passing)),
old AS (SELECT * FROM fact_rows WHERE batch_id = (SELECT max(batch_id) FROM passing WHERE batch_id < (SELECT max(batch_id) FROM passing))),
compared AS (
  SELECT coalesce(new.record_id, old.record_id) AS record_id,
    CASE WHEN old.batch_id IS NULL THEN 'added' WHEN new.batch_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    concat_ws(', ', {", ".join(f"CASE WHEN new.{c} IS DISTINCT FROM old.{c} THEN '{c}' END" for c in _COMPARED)}) AS names
  FROM new FULL JOIN old ON new.record_id = old.record_id)
SELECT record_id, change, CASE WHEN change = 'changed' THEN names END AS changed_columns FROM compared WHERE names <> ''"""
SQL["live_monthly_counts"] = f"""
SELECT date_trunc('month', {SAFE_DATE})::DATE AS month, airport_id, count(DISTINCT record_id)::BIGINT AS total_incidents
FROM ({STAGED}) WHERE record_id IS NOT NULL AND {COMPLETE} AND {SAFE_DATE} IS NOT NULL GROUP BY ALL"""

_RAW_COLS = [n for n, _ in model.RAW_REPORT_COLUMNS] + [n for n, _ in model.LINEAGE_COLUMNS]
SQL["table_summary"] = " UNION ALL ".join(
    f"SELECT {i + 1}::BIGINT AS position, '{c}' AS column_name, "
    f"'{t.simpleString()}' AS data_type, count({c})::BIGINT AS non_null_count, count(*)::BIGINT AS row_count "
    f"FROM strike_reports"
    for i, (c, t) in enumerate(model.RAW_REPORT_COLUMNS + model.LINEAGE_COLUMNS)
)
SQL["null_profile"] = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t.simpleString() == "double" else "")
    + f")::BIGINT AS null_count, (100.0 * count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t.simpleString() == "double" else "")
    + ") / count(*))::DOUBLE AS null_pct FROM strike_reports"
    for c, t in model.RAW_REPORT_COLUMNS + model.LINEAGE_COLUMNS
)
SQL["value_counts"] = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS row_count FROM strike_reports "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in model.VALUE_COUNT_COLUMNS
)
SQL["latest_file_scan"] = """
SELECT path, file_name, modified_at FROM landed_files
WHERE NOT is_directory AND path = '/landing/strikes/' || file_name AND file_name LIKE '%.csv'
ORDER BY modified_at DESC, path DESC LIMIT 1"""

# Brute force for the request queue: every request against every fact of the accumulated mart.
SQL["report_request_answers"] = HISTORY + """,
req AS (
  SELECT request_id, report, start_date, end_date, airport_name,
    coalesce(row_limit, CASE WHEN report = 'detail' THEN 1000 ELSE 10 END) AS k FROM report_requests
),
ff AS (
  SELECT f.*, a.airport_name, a.state, s.species_name, p.flight_phase FROM fact f
  LEFT JOIN dim_airport a ON f.airport_id = a.id LEFT JOIN dim_species s ON f.species_id = s.id
  LEFT JOIN dim_flight_phase p ON f.flight_phase_id = p.id
),
m AS (
  SELECT r.request_id, r.report, r.k, ff.* EXCLUDE (airport_name) FROM req r JOIN ff
    ON (r.start_date IS NULL OR ff.incident_date >= r.start_date)
   AND (r.end_date IS NULL OR ff.incident_date <= r.end_date)
   AND (r.airport_name IS NULL OR ff.airport_name = r.airport_name)
),
kp AS (
  SELECT r.request_id, count(m.record_id) AS n, coalesce(sum(m.aircraft_damage), 0) AS dmg,
    coalesce(sum(m.injuries), 0) AS inj
  FROM req r LEFT JOIN m ON r.request_id = m.request_id WHERE r.report = 'kpis' GROUP BY r.request_id
),
sp AS (
  SELECT request_id, species_name, count(*) AS n,
    row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, species_name) AS rk, any_value(k) AS k
  FROM m WHERE report = 'top_species' AND species_name IS NOT NULL GROUP BY request_id, species_name
),
ap AS (
  SELECT airport_name, state, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, airport_name, state) AS rk
  FROM ff WHERE airport_name IS NOT NULL GROUP BY airport_name, state
),
dt AS (
  SELECT request_id, record_id,
    row_number() OVER (PARTITION BY request_id ORDER BY incident_date DESC, record_id) AS rk, k
  FROM m WHERE report = 'detail'
)
SELECT request_id, 'total_incidents' AS item, NULL::BIGINT AS item_rank, n::BIGINT AS total FROM kp
UNION ALL SELECT request_id, 'total_aircraft_damage', NULL, dmg::BIGINT FROM kp
UNION ALL SELECT request_id, 'total_injuries', NULL, inj::BIGINT FROM kp
UNION ALL SELECT request_id, CAST(year(incident_date) AS VARCHAR), NULL, count(*)::BIGINT FROM m
  WHERE report = 'yearly_trend' GROUP BY request_id, year(incident_date)
UNION ALL SELECT request_id, flight_phase, NULL, count(*)::BIGINT FROM m
  WHERE report = 'phase_distribution' AND flight_phase IS NOT NULL GROUP BY request_id, flight_phase
UNION ALL SELECT request_id, species_name, rk::BIGINT, n::BIGINT FROM sp WHERE rk <= k
UNION ALL SELECT r.request_id, ap.airport_name || ' / ' || ap.state, ap.rk::BIGINT, ap.n::BIGINT
  FROM req r JOIN ap ON ap.rk <= r.k WHERE r.report = 'top_airports'
UNION ALL SELECT request_id, CAST(record_id AS VARCHAR), rk::BIGINT, NULL::BIGINT FROM dt WHERE rk <= k
"""
