"""Parsing of station files.

A station file is semicolon-delimited Latin-1 text with decimal commas. The first eight lines (the preamble)
hold station metadata in their second cell, the ninth line is a header, and every later line is a reading.
Cells map to fields by position. Loading is all-or-nothing for each file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr

from dryspell.functions import instants, numbers, text
from dryspell.operators.costly import computed_once
from dryspell.schemas import (
    FILE_LINEAGE_COLUMNS,
    MAX_STATE_LENGTH,
    MEASURE_FIELDS,
    READING_COLUMNS,
    STATION_COLUMNS,
    STATION_FIELDS,
    TIME_FIELDS,
    Field,
)
from dryspell.session import get_shuffle_partitions

LINE_FIELDS = TIME_FIELDS + MEASURE_FIELDS
HEADER_LINES = len(STATION_FIELDS) + 1

BLOCK_LINES = 512

_FILE_COLUMNS = ("file_path", "modified_at", "size_bytes", "is_csv")
_PLAIN_LINE_PATTERN = r'^[^;"]*+;[^;"]*+;[,-.0-9;]*+\z'


def _clean_cell_sql(cell: str) -> str:
    return text.strip_sql(f"replace({cell}, ',', '.')")


def _castable_cells_sql(line: str) -> str:
    """Build SQL that splits a line into cells with decimal points. Each measure is empty, safe to cast, or `?`.

    Nearly all lines contain only plain numbers after the date and hour, so a fast path skips per-cell cleaning.
    """
    measure_sql = (
        f"coalesce({numbers.sanitize_number_sql(_clean_cell_sql('value'))}, '?')"
    )
    cell_sql = f"IF(place < {len(TIME_FIELDS)} OR value = '', replace(value, ',', '.'), {measure_sql})"
    slow_path_sql = (
        f"transform({text.split_cells_sql(line)}, (value, place) -> {cell_sql})"
    )
    return f"IF({line} RLIKE r'{_PLAIN_LINE_PATTERN}', split(replace({line}, ',', '.'), ';'), {slow_path_sql})"


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split data lines into blocks, each with its file's preamble. A file with no data lines yields one null block."""
    content_sql = (
        "replace(decode(IF(is_csv, file_bytes, X''), 'ISO-8859-1'), '\\r\\n', '\\n')"
    )
    start_line = HEADER_LINES + 1
    block_sql = f"struct(n AS first_line, slice(lines, n, least({BLOCK_LINES}, line_count - n + 1)) AS block)"
    blocks_sql = f"IF(line_count < {start_line}, NULL, transform(sequence({start_line}, line_count, {BLOCK_LINES}), n -> {block_sql}))"
    return (
        files.selectExpr("*", r"file_path RLIKE r'(?i)\.csv\z' AS is_csv")
        .selectExpr(*_FILE_COLUMNS, f"split({content_sql}, '\\n') AS lines")
        .selectExpr(
            "*", "size(lines) - IF(element_at(lines, -1) = '', 1, 0) AS line_count"
        )
        .selectExpr(
            *_FILE_COLUMNS,
            f"IF(line_count < {HEADER_LINES}, NULL, slice(lines, 1, {len(STATION_FIELDS)})) AS preamble",
            f"{blocks_sql} AS blocks",
        )
        .selectExpr(*_FILE_COLUMNS, "preamble", "inline_outer(blocks)")
    )


def _rebalance_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition the blocks evenly across tasks. The shuffle is cheap compared with parsing.

    This parallelizes one huge file across the cluster, and keeps many small inputs from producing small output files.
    """
    spark = blocks.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(blocks.rdd.getNumPartitions(), get_shuffle_partitions(spark)),
    )
    return blocks.repartition(num_partitions, "file_path", "first_line")


def _with_station_fields(blocks: DataFrame) -> DataFrame:
    """Parse the station fields from the preamble, and flag valid preambles in `has_preamble`."""

    def parse_field(field: Field, cell: str) -> Column:
        is_string = field.type == "string"
        return expr(
            text.strip_sql(cell)
            if is_string
            else numbers.decimal_sql(_clean_cell_sql(cell), field.type)
        )

    station_columns = {
        field.name: parse_field(field, f"preamble[{index}]")
        for index, field in enumerate(STATION_FIELDS)
    }
    is_valid = " AND ".join(
        [
            *(f"{name} IS NOT NULL" for name in STATION_COLUMNS),
            f"length(state) <= {MAX_STATE_LENGTH}",
        ]
    )
    return (
        blocks.withColumn(
            "preamble",
            expr(
                f"transform(preamble, line -> get({text.split_cells_sql('line')}, 1))"
            ),
        )
        .transform(computed_once, station_columns)
        .withColumn("has_preamble", expr(is_valid))
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed row. A file with no data lines yields one row with a null `line_no`.

    `files` has `file_path`, `modified_at`, `size_bytes` and `file_bytes`. `is_reading` flags lines with enough
    cells, and `has_bad_cell` flags readings where a measure is neither empty nor a number that fits its type.
    """
    cell_exprs = {
        field: f"nullif(get(cells, {position}), '')"
        for position, field in enumerate(LINE_FIELDS)
    }
    time_exprs = [
        f"{text.strip_sql(cell_exprs[field])} AS {field.name}" for field in TIME_FIELDS
    ]
    measure_exprs = [
        f"try_cast({cell_exprs[field]} AS {field.type}) AS {field.name}"
        for field in MEASURE_FIELDS
    ]
    # Compare two counts rather than each measure with its cell, to keep the generated code small enough to compile.
    non_empty_count = f"size(array_remove(slice(cells, {len(TIME_FIELDS) + 1}, {len(MEASURE_FIELDS)}), ''))"
    parsed_flags = ", ".join(f"{field.name} IS NOT NULL" for field in MEASURE_FIELDS)
    has_parse_error = (
        f"{non_empty_count} > size(array_remove(array({parsed_flags}), false))"
    )
    return (
        _with_station_fields(_rebalance_blocks(_split_into_blocks(files)))
        .selectExpr(
            *_FILE_COLUMNS,
            *STATION_COLUMNS,
            "has_preamble",
            "first_line",
            "posexplode_outer(block) AS (position, line)",
        )
        .transform(computed_once, {"cells": expr(_castable_cells_sql("line"))})
        .selectExpr(
            "*",
            "first_line + position AS line_no",
            f"cells IS NOT NULL AND size(cells) >= {len(LINE_FIELDS)} AS is_reading",
            *time_exprs,
            *measure_exprs,
        )
        .transform(
            computed_once, {"has_bad_cell": expr(f"is_reading AND ({has_parse_error})")}
        )
        .drop("first_line", "position", "cells")
    )


def load_report(lines: DataFrame) -> DataFrame:
    """Return each file's line counts and status: `ignored`, `bad_preamble`, `bad_cell`, `empty` or `loaded`."""
    status_sql = """CASE WHEN NOT is_csv THEN 'ignored' WHEN NOT has_preamble THEN 'bad_preamble'
                     WHEN has_bad_cell THEN 'bad_cell' WHEN readings = 0 THEN 'empty' ELSE 'loaded' END"""
    return (
        lines.groupBy("file_path", "size_bytes", "is_csv", "has_preamble")
        .agg(
            count("line_no").alias("data_lines"),
            count_if("is_reading").alias("readings"),
            bool_or("has_bad_cell").alias("has_bad_cell"),
        )
        .withColumn("status", expr(status_sql))
        .selectExpr(
            "file_path",
            "status",
            "size_bytes",
            "data_lines",
            "data_lines - readings AS skipped_lines",
            "IF(status = 'loaded', readings, 0) AS loaded_rows",
        )
    )


def select_loaded_readings(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Return the bronze rows: all readings from files that `report` does not reject."""
    rejected_files = report.where("status = 'bad_cell'").select("file_path")
    readings = lines.where("has_preamble AND is_reading").select(
        *FILE_LINEAGE_COLUMNS, *READING_COLUMNS
    )
    return readings.join(rejected_files, "file_path", "left_anti")


def find_rejected_cells(lines: DataFrame) -> DataFrame:
    """Return the raw text of each cell that fails its file's load, classified as `blank`, `malformed` or `overflow`."""
    cell_structs = ", ".join(
        f"struct('{field.name}' AS field_name, cells[{position}] AS cell_text, "
        f"{field.name} IS NULL AS is_unparsed, {field.type == 'int'} AS is_int)"
        for position, field in enumerate(LINE_FIELDS)
        if field in MEASURE_FIELDS
    )
    is_number = f"IF(is_int, {numbers.is_literal_sql('cleaned', numbers.INTEGER_PATTERN)}, {numbers.is_literal_sql('cleaned')})"
    problem_sql = f"CASE WHEN cleaned = '' THEN 'blank' WHEN {is_number} THEN 'overflow' ELSE 'malformed' END"
    return (
        lines.where("has_preamble AND has_bad_cell")
        .withColumn("cells", expr(text.split_cells_sql("line")))
        .selectExpr("file_path", "line_no", f"inline(array({cell_structs}))")
        .where("is_unparsed AND cell_text != ''")
        .withColumn("cleaned", expr(_clean_cell_sql("cell_text")))
        .selectExpr(
            "file_path",
            "line_no",
            "field_name",
            "cell_text",
            f"{problem_sql} AS problem",
        )
    )


def get_file_periods(lines: DataFrame) -> DataFrame:
    """Return the station and the first and last reading timestamps for each file with a valid preamble."""
    return (
        lines.where("has_preamble")
        .withColumns(
            {
                "obs_date": instants.parse_date("IF(is_reading, obs_date, NULL)"),
                "obs_hour": instants.parse_hour(
                    "obs_hour", instants.BATCH_HOUR_PATTERN
                ),
            }
        )
        .withColumn("observed_at", instants.make_utc_timestamp("obs_date", "obs_hour"))
        .groupBy("file_path", *STATION_COLUMNS)
        .agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
        .withColumn("founded", instants.parse_date("founded"))
    )
