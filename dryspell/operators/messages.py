"""Validate JSON payloads on publish and parse them on consume.

Publish validation only checks that all keys are present with the right types. The consumer allows missing
measures, but enforces every warehouse constraint. Invalid payloads never raise an error.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    rtrim,
    to_json,
    when,
)

from dryspell.functions import instants, numbers, text
from dryspell.operators.costly import computed_once
from dryspell.operators.features import FEATURES, has_all_features
from dryspell.schemas import (
    HUMIDITY_COLUMNS,
    MAX_STATE_LENGTH,
    MEASURE_COLUMNS,
    READING_COLUMNS,
    READING_FIELDS,
    REQUIRED_COLUMNS,
    STATION_COLUMNS,
    Field,
)

# The only nullable field in the publish schema. Some producers encode null as the string "null".
OPTIONAL_FIELD = "radiation_kj_m2"

# Numbers are published at full precision; the consumer rounds them.
PUBLISHED_FIELDS = tuple(
    field._replace(type="double") if field.type.startswith("decimal") else field
    for field in READING_FIELDS
)
FEATURE_FIELDS = (
    Field("station_code", "string", "station_code"),
    *(Field(name, "double", name) for name in FEATURES),
)
ACCEPTED_COLUMNS = (*STATION_COLUMNS, "observed_at", *MEASURE_COLUMNS)
VALIDATION_COLUMNS = (
    "is_valid",
    "malformed",
    "missing_fields",
    "null_fields",
    "mistyped_fields",
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# JSON allows duplicate keys, including in nested values. Spark has no reader option for them, only this config.
_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Tags content that the parser injects into or around a payload. Random, so producers cannot forge it.
_SENTINEL = secrets.token_hex(8)

# Captures the text up to the next member value that is a very long number or has an exponent, then that number.
_LONG_NUMBER_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+(?:[-.\d]{38}|[-.\d]++[eE])))*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)

# Numbers with up to this many digits round-trip through a double without loss.
_DOUBLE_DIGITS = 15


def _with_json_values(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add `malformed` and a `_json_<name>` variant column with each field's top-level value (null if absent)."""
    messages.sparkSession.conf.set(_DUPLICATE_KEYS_CONF, "true")
    # A variant would store long numbers as doubles, so quote them as sentinel-prefixed strings to preserve precision.
    quoted = regexp_replace("payload", _LONG_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    payload = when(col("payload").rlike(r"\d(?:[eE]|\d{18})"), quoted).otherwise(
        col("payload")
    )
    # `from_json` ignores text after the first value, so wrap the payload in an array between two sentinels. They
    # are the first and third elements only if the payload is exactly one value and does not break out of the array.
    sentinel_json = f'{{"_mark":"{_SENTINEL}"}}'
    wrapped = concat(
        lit(f'{{"items":[{sentinel_json},'), payload, lit(f",{sentinel_json}]}}")
    )
    fields_ddl = ", ".join(f"`{field.message_key}` variant" for field in fields)
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, _mark string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    sentinel_checks = (
        f"get(_parsed.items, {position})._mark = '{_SENTINEL}'" for position in (0, 2)
    )
    is_single_value = " AND ".join(["_parsed.corrupt IS NULL", *sentinel_checks])
    value_exprs = [
        f"_object.`{field.message_key}` AS _json_{field.name}" for field in fields
    ]
    return (
        messages.withColumn("_parsed", parsed)
        .transform(
            computed_once,
            {"_object": expr(f"IF({is_single_value}, _parsed.items[1], NULL)")},
        )
        .selectExpr(*messages.columns, "_object IS NULL AS malformed", *value_exprs)
    )


def _cast_field(field: Field) -> Column:
    raw_column = f"_given_{field.name}"
    if field.type == "string":
        is_string = f"schema_of_variant(_json_{field.name}) = 'STRING' AND NOT startswith({raw_column}, '{_SENTINEL}')"
        return expr(f"IF({is_string}, {raw_column}, NULL)")
    if field.type == "int":
        return expr(numbers.whole_number_sql(raw_column))
    return expr(
        numbers.double_sql(raw_column)
        if field.type == "double"
        else numbers.decimal_sql(raw_column, field.type)
    )


def _raw_value_sql(field: Field) -> str:
    value_sql = f"CAST(_json_{field.name} AS STRING)"
    if field.type != "string":
        value_sql = f"replace({value_sql}, '{_SENTINEL}', '')"
    return f"nullif({value_sql}, 'null')" if field.name == OPTIONAL_FIELD else value_sql


def _with_fields(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add each field as a raw string (`_given_<name>`) and as a typed column (`<name>`, null if the cast fails)."""
    return (
        _with_json_values(messages, fields)
        .selectExpr(
            "*",
            *(f"{_raw_value_sql(field)} AS _given_{field.name}" for field in fields),
        )
        .transform(computed_once, {field.name: _cast_field(field) for field in fields})
    )


def _is_mistyped_sql(name: str) -> str:
    return f"({name} IS NULL AND _given_{name} IS NOT NULL)"


def parse_readings(messages: DataFrame, require_measures: bool = False) -> DataFrame:
    """Parse each `payload` into typed reading columns and add the first rejection `reason` (null if valid).

    With `require_measures`, readings must also satisfy the publish schema.
    """
    publish_columns = [
        f"_json_{name}" if name == OPTIONAL_FIELD else name for name in READING_COLUMNS
    ]
    required_columns = publish_columns if require_measures else REQUIRED_COLUMNS
    rejection_rules = {
        "malformed": ["malformed"],
        "type": [
            *map(_is_mistyped_sql, READING_COLUMNS),
            f"length(state) > {MAX_STATE_LENGTH}",
        ],
        "missing": [f"{name} IS NULL" for name in required_columns],
        "date": ["_founded IS NULL", "_obs_date IS NULL"],
        "hour": ["_obs_hour IS NULL"],
        "humidity": [f"{name} NOT BETWEEN 0 AND 100" for name in HUMIDITY_COLUMNS],
    }
    when_clauses = " ".join(
        f"WHEN {' OR '.join(checks)} THEN '{reason}'"
        for reason, checks in rejection_rules.items()
    )
    time_columns = {
        "_founded": instants.parse_date("founded"),
        "_obs_date": instants.parse_date("obs_date"),
        "_obs_hour": instants.parse_hour("obs_hour", instants.MESSAGE_HOUR_PATTERN),
    }
    return (
        _with_fields(messages, READING_FIELDS)
        .withColumns(time_columns)
        .withColumn("reason", expr(f"CASE {when_clauses} END"))
        .withColumns(
            {
                "founded": col("_founded"),
                "observed_at": instants.make_utc_timestamp("_obs_date", "_obs_hour"),
            }
        )
        .select(*messages.columns, "reason", *ACCEPTED_COLUMNS)
    )


def accepted_readings(parsed: DataFrame, id_column: str = "msg_offset") -> DataFrame:
    return parsed.where("reason IS NULL").select(id_column, *ACCEPTED_COLUMNS)


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NOT NULL").select(
        "msg_offset", "arrived_at", "reason", "payload"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each `payload` against the publish schema. Add the results, `station_code` and, if valid, `message`."""
    missing_checks = {
        name: f"NOT malformed AND _json_{name} IS NULL" for name in READING_COLUMNS
    }
    null_checks = {
        name: f"is_variant_null(_json_{name})"
        for name in READING_COLUMNS
        if name != OPTIONAL_FIELD
    }
    return (
        _with_fields(requests, PUBLISHED_FIELDS)
        .withColumns(
            {
                "missing_fields": text.concat_matching_names(missing_checks),
                "null_fields": text.concat_matching_names(null_checks),
                "mistyped_fields": text.concat_matching_names(
                    {name: _is_mistyped_sql(name) for name in READING_COLUMNS}
                ),
            }
        )
        .selectExpr(
            "*",
            "NOT malformed AND concat(missing_fields, null_fields, mistyped_fields) = '' AS is_valid",
        )
        .select(
            *requests.columns,
            *VALIDATION_COLUMNS,
            "station_code",
            when(col("is_valid"), _serialize_message()).alias("message"),
        )
    )


def to_json_object(columns_by_key: Mapping[str, str]) -> Column:
    """Serialize a `{key: column}` mapping as a JSON object, including null fields."""
    members = ", ".join(
        f"{column} AS `{key}`" for key, column in columns_by_key.items()
    )
    return to_json(expr(f"struct({members})"), {"ignoreNullFields": "false"})


def _serialize_message() -> Column:
    """Serialize the 27 fields as a JSON object, preserving digits beyond double precision."""
    strings_json = to_json_object(
        {
            field.message_key: field.name
            for field in PUBLISHED_FIELDS
            if field.type == "string"
        }
    )
    numeric_members = []
    for name, sql_type, key in PUBLISHED_FIELDS:
        value_sql = f"string({name})"
        if sql_type == "double":
            raw_column = f"_given_{name}"
            value_sql = f"IF(length({raw_column}) > {_DOUBLE_DIGITS}, {numbers.json_number_sql(raw_column)}, {value_sql})"
        if sql_type != "string":
            numeric_members += [
                lit(f',"{key}":'),
                expr(f"coalesce({value_sql}, 'null')"),
            ]
    return concat(rtrim(strings_json, lit("}")), *numeric_members, lit("}"))


def with_published_fields(df: DataFrame, message_column: str) -> DataFrame:
    """Add the 27 fields parsed from a message serialized by `validate_requests`."""
    schema = ", ".join(
        f"`{field.message_key}` {field.type}" for field in PUBLISHED_FIELDS
    )
    field_exprs = [
        f"_fields.`{field.message_key}` AS {field.name}" for field in PUBLISHED_FIELDS
    ]
    return df.withColumn("_fields", from_json(message_column, schema)).selectExpr(
        *df.columns, *field_exprs
    )


def parse_features(messages: DataFrame) -> DataFrame:
    """Parse `station_code` and the features from each `payload`; `scored` is true if all 40 features are numeric."""
    vectors = _with_fields(messages, FEATURE_FIELDS).select(
        *messages.columns, "station_code", *FEATURES
    )
    return vectors.withColumn("scored", has_all_features())
