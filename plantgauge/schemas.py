"""Schema definitions for the input tables and the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from plantgauge.standards import FAILURE_CODES

STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SENSOR_TYPES = {
    "air_temp_k": DOUBLE,
    "process_temp_k": DOUBLE,
    "rotational_speed_rpm": LONG,
    "torque_nm": DOUBLE,
    "tool_wear_min": LONG,
}
MACHINE_SHIFT_TYPES = {"machine_id": STRING, "shift_date": DATE, "shift": STRING}
RECORD_TYPES = {
    **MACHINE_SHIFT_TYPES,
    "planned_time_min": DOUBLE,
    "run_time_min": DOUBLE,
    "downtime_min": DOUBLE,
    "units_produced": LONG,
    "defects": LONG,
    "failure_type": STRING,
    **SENSOR_TYPES,
}
_RATIO_TYPES = {
    "availability": DOUBLE,
    "performance": DOUBLE,
    "quality": DOUBLE,
    "oee": DOUBLE,
}
_FLAG_TYPES = {code.lower(): INT for code in FAILURE_CODES}
INCIDENT_TYPES = {
    "incident_id": STRING,
    **MACHINE_SHIFT_TYPES,
    "incident_type": STRING,
    "duration_min": LONG,
    "severity": STRING,
    "reported_by": STRING,
    "notes": STRING,
}
# Additive totals for a group of records, from which every measure is derived.
TOTALS_TYPES = {
    "planned_time_min": DOUBLE,
    "run_time_min": DOUBLE,
    "downtime_min": DOUBLE,
    "units_produced": LONG,
    "defects": LONG,
    "record_count": LONG,
    "failure_count": LONG,
}

SENSOR_COLUMNS = tuple(SENSOR_TYPES)
MACHINE_SHIFT_KEY = tuple(MACHINE_SHIFT_TYPES)
RECORD_FIELDS = tuple(RECORD_TYPES)
OEE_RATIOS = tuple(_RATIO_TYPES)
INCIDENT_FIELDS = tuple(INCIDENT_TYPES)

RECORD = build_schema(**RECORD_TYPES)
CLEANED_PRODUCTION = build_schema(**RECORD_TYPES, **_RATIO_TYPES)
KEYED_CLEANED_PRODUCTION = build_schema(
    production_id=LONG, **RECORD_TYPES, **_RATIO_TYPES
)
INCIDENT_LOG = build_schema(**INCIDENT_TYPES)

INPUT_TABLES = {
    "production_records": build_schema(
        production_id=LONG, **RECORD_TYPES, received_at=TIMESTAMP_NTZ
    ),
    "production_corrections": build_schema(
        correction_id=LONG,
        production_id=LONG,
        change_kind=STRING,
        issued_at=TIMESTAMP_NTZ,
        **RECORD_TYPES,
    ),
    "production_csv_lines": build_schema(
        line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING
    ),
    "sensor_readings": build_schema(
        udi=LONG,
        product_id=STRING,
        product_type=STRING,
        **SENSOR_TYPES,
        machine_failure=INT,
        **_FLAG_TYPES,
    ),
    "incidents": build_schema(**INCIDENT_TYPES, submitted_at=TIMESTAMP_NTZ),
    "planned_stops": build_schema(
        stop_id=LONG, **MACHINE_SHIFT_TYPES, stop_reason=STRING, duration_min=LONG
    ),
    "machines": build_schema(
        machine_id=STRING, machine_type=STRING, line=STRING, plant_section=STRING
    ),
    "ideal_rates": build_schema(machine_type=STRING, units_per_min=DOUBLE),
}

# Record columns that are renamed in the fact table.
FACT_RENAMES = {"rotational_speed_rpm": "rotational_speed"}

FACT_PRODUCTION = build_schema(
    production_id=LONG,
    **{
        FACT_RENAMES.get(name, name): data_type
        for name, data_type in RECORD_TYPES.items()
    },
)
DIM_MACHINE = INPUT_TABLES["machines"]
DIM_DATE = build_schema(
    date_key=DATE,
    day_of_week=STRING,
    day_of_month=INT,
    month=INT,
    month_name=STRING,
    quarter=STRING,
    year=INT,
    week_number=INT,
    is_weekend=INT,
)

# Maps raw sensor export headers to column names. Headers that differ from their
# column name only by case, such as UDI or TWF, need no entry.
RAW_SENSOR_HEADERS = {
    "Product ID": "product_id",
    "Type": "product_type",
    "Air temperature [K]": "air_temp_k",
    "Process temperature [K]": "process_temp_k",
    "Rotational speed [rpm]": "rotational_speed_rpm",
    "Torque [Nm]": "torque_nm",
    "Tool wear [min]": "tool_wear_min",
    "Machine failure": "machine_failure",
}
