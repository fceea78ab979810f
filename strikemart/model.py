"""The incident data model, kept as plain data.

Everything the operators need to know about wildlife strike reports lives
here: the raw column layout, the staging names, the cleaning rule of each
column, the dimension attribute lists, the fact layout and the data rules.
The operators themselves are generic and take these lists as arguments, so
they work on other tables with the same shape too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw report columns in landing-file order: (stored name, Spark type).
# The stored name is the landing-file header lower-cased with spaces as
# underscores ("Record ID" -> record_id).
RAW_REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("record_id", T.LongType()),
    ("incident_year", T.LongType()),
    ("incident_month", T.LongType()),
    ("incident_day", T.LongType()),
    ("operator_id", T.StringType()),
    ("operator", T.StringType()),
    ("aircraft", T.StringType()),
    ("aircraft_type", T.StringType()),
    ("aircraft_make", T.StringType()),
    ("aircraft_model", T.StringType()),
    ("aircraft_mass", T.LongType()),
    ("engine_make", T.StringType()),
    ("engine_model", T.StringType()),
    ("engines", T.LongType()),
    ("engine_type", T.StringType()),
    ("engine1_position", T.StringType()),
    ("engine2_position", T.StringType()),
    ("engine3_position", T.StringType()),
    ("engine4_position", T.StringType()),
    ("airport_id", T.StringType()),
    ("airport", T.StringType()),
    ("state", T.StringType()),
    ("faa_region", T.StringType()),
    ("warning_issued", T.StringType()),
    ("flight_phase", T.StringType()),
    ("visibility", T.StringType()),
    ("precipitation", T.StringType()),
    ("height", T.DoubleType()),
    ("speed", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("species_id", T.StringType()),
    ("species_name", T.StringType()),
    ("species_quantity", T.StringType()),
    ("flight_impact", T.StringType()),
    ("fatalities", T.LongType()),
    ("injuries", T.LongType()),
    ("aircraft_damage", T.LongType()),
    ("radome_strike", T.LongType()),
    ("radome_damage", T.LongType()),
    ("windshield_strike", T.LongType()),
    ("windshield_damage", T.LongType()),
    ("nose_strike", T.LongType()),
    ("nose_damage", T.LongType()),
    ("engine1_strike", T.LongType()),
    ("engine1_damage", T.LongType()),
    ("engine2_strike", T.LongType()),
    ("engine2_damage", T.LongType()),
    ("engine3_strike", T.LongType()),
    ("engine3_damage", T.LongType()),
    ("engine4_strike", T.LongType()),
    ("engine4_damage", T.LongType()),
    ("engine_ingested", T.LongType()),
    ("propeller_strike", T.LongType()),
    ("propeller_damage", T.LongType()),
    ("wing_or_rotor_strike", T.LongType()),
    ("wing_or_rotor_damage", T.LongType()),
    ("fuselage_strike", T.LongType()),
    ("fuselage_damage", T.LongType()),
    ("landing_gear_strike", T.LongType()),
    ("landing_gear_damage", T.LongType()),
    ("tail_strike", T.LongType()),
    ("tail_damage", T.LongType()),
    ("lights_strike", T.LongType()),
    ("lights_damage", T.LongType()),
    ("other_strike", T.LongType()),
    ("other_damage", T.LongType()),
]

# Lineage columns stamped on every raw row by the load.
LINEAGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("batch_id", T.StringType()),
    ("source_file_name", T.StringType()),
    ("ingestion_timestamp", T.TimestampType()),
]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_REPORT_COLUMNS + LINEAGE_COLUMNS]
)
REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_REPORT_COLUMNS])

# The only two raw columns whose staging name differs.
STAGING_RENAMES = {"operator": "operator_name", "airport": "airport_name"}

# Thirty 0/1 columns: the damage flag and the 29 part flags.
FLAG_COLUMNS = [n for n, _ in RAW_REPORT_COLUMNS[36:]]
PART_FLAG_COLUMNS = FLAG_COLUMNS[1:]
# The 14 parts with both a strike and a damage flag.
AIRCRAFT_PARTS = [c.removesuffix("_damage") for c in PART_FLAG_COLUMNS if c.endswith("_damage")]

# Descriptive text columns (staging names) that are trimmed and default to UNKNOWN.
FILL_UNKNOWN_COLUMNS = [
    "operator_id", "operator_name", "aircraft", "aircraft_type", "aircraft_make",
    "aircraft_model", "engine_model", "engine_type", "airport_id", "airport_name",
    "state", "faa_region", "flight_phase", "visibility", "precipitation",
    "species_id", "species_name", "species_quantity",
]

# Cleaning rule per staging column; columns not listed pass through unchanged.
STAGING_RULES: dict[str, str] = {
    **{c: "fill_unknown" for c in FILL_UNKNOWN_COLUMNS},
    "engine_make": "code_to_text",
    "engine1_position": "blank_to_null",
    "engine2_position": "integer_code",
    "engine3_position": "recode_keep_null",
    "engine4_position": "integer_code",
    "warning_issued": "yes_no_unknown",
    "flight_impact": "recode_with_default",
}

STAGED_COLUMNS = [STAGING_RENAMES.get(n, n) for n, _ in RAW_REPORT_COLUMNS] + ["batch_id"]

DATE_PARTS = ("incident_year", "incident_month", "incident_day")


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: its table name, the fact column holding its key and its attributes.

    Members are the distinct attribute tuples of rows whose first attribute is
    not null; the key is a hash of all attributes in this order.
    """

    name: str
    key_column: str
    attributes: tuple[str, ...]


# The ten attribute dimensions; the date dimension has its own builder.
DIMENSIONS: list[DimensionSpec] = [
    DimensionSpec("dim_airport", "airport_id", ("airport_id", "airport_name", "state", "faa_region")),
    DimensionSpec("dim_operator", "operator_id", ("operator_id", "operator_name")),
    DimensionSpec(
        "dim_aircraft",
        "aircraft_id",
        (
            "aircraft", "aircraft_type", "aircraft_make", "aircraft_model", "aircraft_mass",
            "engine_make", "engine_model", "engines", "engine_type",
        ),
    ),
    DimensionSpec("dim_species", "species_id", ("species_id", "species_name")),
    DimensionSpec("dim_visibility", "visibility_id", ("visibility",)),
    DimensionSpec("dim_precipitation", "precipitation_id", ("precipitation",)),
    DimensionSpec("dim_flight_phase", "flight_phase_id", ("flight_phase",)),
    DimensionSpec("dim_warning", "warning_id", ("warning_issued",)),
    DimensionSpec("dim_flight_impact", "flight_impact_id", ("flight_impact",)),
    DimensionSpec("dim_species_quantity", "species_quantity_id", ("species_quantity",)),
]
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}
DATE_DIMENSION = DimensionSpec("dim_date", "date_id", ("full_date",))
ALL_DIMENSION_NAMES = ["dim_date"] + [d.name for d in DIMENSIONS]

# Fact layout: incident date, eleven keys, then measures and flags copied from staging.
FACT_KEY_COLUMNS = ["date_id"] + [d.key_column for d in DIMENSIONS]
FACT_MEASURE_COLUMNS = ["record_id", "height", "speed", "distance", "fatalities", "injuries"]
FACT_COLUMNS = ["incident_date"] + FACT_KEY_COLUMNS + FACT_MEASURE_COLUMNS + FLAG_COLUMNS + ["batch_id"]

# Accepted values of the six coded category columns (exact match).
ACCEPTED_VALUES: dict[str, list[str]] = {
    "warning_issued": ["Y", "N", "UNKNOWN"],
    "flight_phase": [
        "APPROACH", "ARRIVAL", "CLIMB", "DEPARTURE", "DESCENT", "EN ROUTE", "LANDING",
        "LANDING ROLL", "LOCAL", "PARKED", "TAKEOFF RUN", "TAXI", "UNKNOWN",
    ],
    "visibility": ["DAWN", "DAY", "DUSK", "NIGHT", "UNKNOWN"],
    "precipitation": [
        "NONE", "FOG", "RAIN", "SNOW", "FOG, RAIN", "FOG, SNOW", "RAIN, SNOW",
        "FOG, RAIN, SNOW", "UNKNOWN",
    ],
    "species_quantity": ["1", "2-10", "11-100", "Over 100", "UNKNOWN"],
    "flight_impact": [
        "ABORTED TAKEOFF", "ENGINE SHUTDOWN", "NONE", "OTHER", "PRECAUTIONARY LANDING", "UNKNOWN",
    ],
}

NOT_NULL_COLUMNS = ["record_id", "incident_year", "batch_id"]
UNIQUE_COLUMNS = ["record_id"]
BINARY_VALUES = [0, 1]

# Batch status values written to the batch log.
PENDING = "PENDING"
PROCESSED = "PROCESSED"
ANALYTIC_RUNNING = "ANALYTIC_RUNNING"
ANALYTIC = "ANALYTIC"
FAILED_ANALYTIC = "FAILED_ANALYTIC"
LOADABLE_STATUSES = [PROCESSED, FAILED_ANALYTIC]

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("source_file_name", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
        T.StructField("process_status", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

# Columns the exploration inspects with value counts.
VALUE_COUNT_COLUMNS = [
    "engine_type", "engine3_position", "aircraft_type", "warning_issued", "precipitation",
    "flight_impact", "visibility", "species_quantity",
]

# Report kinds a dashboard request may ask for.
REPORT_KINDS = ["kpis", "yearly_trend", "top_airports", "top_species", "phase_distribution", "detail"]
