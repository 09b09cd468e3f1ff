"""Schemas for the source tables and datasets. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


VALUE_LOG_SCHEMA = _build_schema(
    id=LongType(),
    variable_id=LongType(),
    learner_id=LongType(),
    experiment_id=LongType(),
    version_id=LongType(),
    policy_id=LongType(),
    value=DoubleType(),
    text=StringType(),
    timestamp=TimestampNTZType(),
)
CATALOG_SCHEMA = _build_schema(id=LongType(), name=StringType())
VALUE_CHANGES_SCHEMA = StructType(
    [*_build_schema(change_id=LongType(), op=StringType()), *VALUE_LOG_SCHEMA]
)
DATASET_LINES_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)

LOG_COLUMNS = VALUE_LOG_SCHEMA.names

# Base columns of a wide dataset. Each context adds one column per entry in CONTEXT_PREFIXES.
DATASET_SCHEMA = _build_schema(
    assignment_id=LongType(),
    learner_id=LongType(),
    policy=StringType(),
    arm=StringType(),
    arm_time=TimestampNTZType(),
    reward_value_id=LongType(),
    reward_name=StringType(),
    reward=DoubleType(),
    reward_time=TimestampNTZType(),
)
CONTEXT = _build_schema(
    value_id=LongType(),
    value=DoubleType(),
    time=TimestampNTZType(),
    imputed=BooleanType(),
)
CONTEXT_PREFIXES = {
    "value_id": "context_value_id_",
    "value": "context_value_",
    "time": "context_time_",
    "imputed": "context_imputed_",
}

# Maps each catalog table to its foreign key column in the log.
CATALOG_KEYS = {
    "variables": "variable_id",
    "experiments": "experiment_id",
    "policies": "policy_id",
}

SCHEMAS = {
    "value_log": VALUE_LOG_SCHEMA,
    "variables": CATALOG_SCHEMA,
    "experiments": CATALOG_SCHEMA,
    "policies": CATALOG_SCHEMA,
    "value_changes": VALUE_CHANGES_SCHEMA,
    "experiment_list": _build_schema(line_no=LongType(), line=StringType()),
    "dataset_lines": DATASET_LINES_SCHEMA,
    "redownload_lines": DATASET_LINES_SCHEMA,
}
