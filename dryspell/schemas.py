"""Reading field definitions and table schemas. Column names are consistent across all layers."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    name: str
    type: str
    message_key: str


# The 27 fields of a reading, in station file order, with their JSON message keys.
STATION_FIELDS = (
    Field("region", "string", "REGIAO"),
    Field("state", "string", "UF"),
    Field("station_name", "string", "ESTACAO"),
    Field("station_code", "string", "CODIGO (WMO)"),
    Field("latitude", "decimal(9,6)", "LATITUDE"),
    Field("longitude", "decimal(9,6)", "LONGITUDE"),
    Field("altitude", "decimal(9,2)", "ALTITUDE"),
    Field("founded", "string", "DATA DE FUNDACAO"),
)
TIME_FIELDS = (
    Field("obs_date", "string", "Data"),
    Field("obs_hour", "string", "Hora_UTC"),
)
MEASURE_FIELDS = (
    Field("rain_mm", "decimal(5,2)", "PRECIPITACAO_TOTAL_HORARIO_mm"),
    Field("pressure_mb", "decimal(6,2)", "PRESSAO_ATMOSFERICA_NIVEL_ESTACAO_mB"),
    Field("pressure_max_mb", "decimal(6,2)", "PRESSAO_ATMOSFERICA_MAX_hora_ant_mB"),
    Field("pressure_min_mb", "decimal(6,2)", "PRESSAO_ATMOSFERICA_MIN_hora_ant_mB"),
    Field("radiation_kj_m2", "decimal(7,2)", "RADIACAO_GLOBAL_Kj_m2"),
    Field("temp_air", "decimal(5,2)", "TEMPERATURA_DO_AR_BULBO_SECO_C"),
    Field("dew_point", "decimal(5,2)", "TEMPERATURA_DO_PONTO_DE_ORVALHO_C"),
    Field("temp_max", "decimal(5,2)", "TEMPERATURA_MAXIMA_hora_ant_C"),
    Field("temp_min", "decimal(5,2)", "TEMPERATURA_MINIMA_hora_ant_C"),
    Field("dew_point_max", "decimal(5,2)", "TEMPERATURA_ORVALHO_MAX_hora_ant_C"),
    Field("dew_point_min", "decimal(5,2)", "TEMPERATURA_ORVALHO_MIN_hora_ant_C"),
    Field("humidity_max", "int", "UMIDADE_REL_MAX_hora_ant_percent"),
    Field("humidity_min", "int", "UMIDADE_REL_MIN_hora_ant_percent"),
    Field("humidity", "int", "UMIDADE_RELATIVA_DO_AR_horaria_percent"),
    Field("wind_direction_deg", "int", "VENTO_DIRECAO_horaria_graus"),
    Field("wind_gust_ms", "decimal(5,2)", "VENTO_RAJADA_MAXIMA_m_s"),
    Field("wind_speed_ms", "decimal(5,2)", "VENTO_VELOCIDADE_HORARIA_m_s"),
)
READING_FIELDS = STATION_FIELDS + TIME_FIELDS + MEASURE_FIELDS

STATION_COLUMNS = tuple(field.name for field in STATION_FIELDS)
MEASURE_COLUMNS = tuple(field.name for field in MEASURE_FIELDS)
READING_COLUMNS = tuple(field.name for field in READING_FIELDS)
REQUIRED_COLUMNS = (*STATION_COLUMNS, "obs_date", "obs_hour")
HUMIDITY_COLUMNS = ("humidity_max", "humidity_min", "humidity")
FACT_MEASURES = ("rain_mm", "temp_max", "temp_min", "humidity")
MAX_STATE_LENGTH = 2

READING_KEY = ("station_id", "observed_at")
TIME_KEY = ("obs_date", "obs_hour")
FORECAST_KEY = ("region", "state", "station_name")
COORDINATE_COLUMNS = ("latitude", "longitude", "altitude")
FILE_LINEAGE_COLUMNS = ("modified_at", "file_path", "line_no")

# Sort order for deduplicating a bucket's rows by station and timestamp. The last row is kept.
FILE_PRECEDENCE = ("file_path", "line_no")

# Forecast horizons, as a number of readings ahead.
HORIZONS = (1, 6, 12)
FORECAST_RISKS = tuple(f"risk_{horizon}h" for horizon in HORIZONS)
TARGET_RISKS = tuple(f"risk_t{horizon}h" for horizon in HORIZONS)

_COLUMN_TYPES = {
    **{field.name: field.type for field in STATION_FIELDS + MEASURE_FIELDS},
    **dict.fromkeys(("station_id", "time_id", "msg_offset", "reply_id"), "bigint"),
    **dict.fromkeys(("observed_at", "modified_at", "arrived_at"), "timestamp"),
    **dict.fromkeys(("founded", "obs_date", "obs_month"), "date"),
    **dict.fromkeys(
        ("obs_hour", "file_path", "payload", "risk", *FORECAST_RISKS), "string"
    ),
    "line_no": "int",
    "nesterov": "decimal(10,4)",
    "index_state": "double",
}


def build_ddl(*columns: str) -> str:
    """Build a DDL schema string. Pass shared columns by name and all others as "name type"."""
    return ", ".join(
        column if " " in column else f"{column} {_COLUMN_TYPES[column]}"
        for column in columns
    )


def _raw_column_defs(fields: Iterable[Field]) -> list[str]:
    return [f"{field.name} {field.type}" for field in fields]


# Input schemas.
STATION_FILES = build_ddl("file_path", "modified_at", "file_bytes binary")
BRONZE_DELIVERY = build_ddl("load_seq bigint", *_raw_column_defs(READING_FIELDS))
READING_LOG = build_ddl("reading_id bigint", *READING_KEY, *MEASURE_COLUMNS)
REQUESTS = build_ddl("request_id bigint", "received_at timestamp", "payload")
MESSAGES = build_ddl("msg_offset", "arrived_at", "payload")
FORECASTS = build_ddl(*FORECAST_KEY, *COORDINATE_COLUMNS, "nesterov", *FORECAST_RISKS)
FORECAST_REPLIES = build_ddl("reply_id", "observed_at", FORECASTS)
MODEL_ARRAYS = (
    "scaler_mean",
    "scaler_scale",
    "hidden_weights",
    "hidden_bias",
    "head_weights",
    "head_bias",
)
MODEL_VERSIONS = build_ddl(
    "model_version bigint",
    "registered_at timestamp",
    *(f"{name} array<double>" for name in MODEL_ARRAYS),
)

# Warehouse schemas. Silver records the source file and line of each reading loaded from a file. `index_state` is
# the unrounded index, from which incremental loads resume.
BRONZE_READINGS = build_ddl(*FILE_LINEAGE_COLUMNS, *_raw_column_defs(READING_FIELDS))
LOAD_REPORT = build_ddl(
    "file_path",
    "status string",
    "size_bytes bigint",
    "data_lines bigint",
    "skipped_lines bigint",
    "loaded_rows bigint",
)
STATIONS = build_ddl("station_id", *STATION_COLUMNS)
TIMES = build_ddl("time_id", *TIME_KEY)
SILVER_READINGS = build_ddl(
    *READING_KEY, "time_id", *MEASURE_COLUMNS, *FILE_LINEAGE_COLUMNS, "obs_month"
)
DIM_STATION = build_ddl(
    "station_id", "state", "station_name", "station_code", *COORDINATE_COLUMNS
)
FACTS = build_ddl(
    *READING_KEY,
    "time_id",
    *FACT_MEASURES,
    "nesterov",
    "risk",
    "index_state",
    "obs_month",
)
FACT_SPANS = build_ddl("station_id", "first_at timestamp", "last_at timestamp")
