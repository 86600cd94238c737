"""Test station file parsing against Python's CSV reader. All files are synthetic, and many are corrupted on purpose."""

import csv
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from dryspell.operators import station_files
from dryspell.plans.bronze import load_bronze
from dryspell.plans.refresh import refresh_warehouse
from dryspell.schemas import MEASURE_FIELDS, STATION_FILES
from dryspell.sources import bucket
from dryspell.sources.dataset import Dataset
from dryspell.sources.warehouse import Warehouse
from tests import by_hand, made_up
from tests.support import assert_same_rows, stated_in_sql

STATION = made_up.make_station()
LINE = made_up.format_file_line(made_up.make_raw_reading(STATION, made_up.START))


def create_archived_objects_df(spark, contents: dict[str, bytes]):
    rows = [
        {"file_path": path, "modified_at": made_up.START, "file_bytes": data}
        for path, data in contents.items()
    ]
    return bucket.archived_objects(made_up.create_df(spark, rows, STATION_FILES))


def parse_cell(cell: str, sql_type: str) -> tuple:
    """Parse a numeric CSV cell and return (value, rejection reason)."""
    text = cell.replace(",", ".").strip()
    if not text:
        return None, "blank" if cell else None
    if not re.fullmatch(
        "[+-]?[0-9]+" if sql_type == "int" else by_hand.NUMBER_PATTERN, text
    ):
        return None, "malformed"
    value = by_hand.cast_number(Decimal(text), sql_type)
    return (None, "overflow") if value is by_hand.INVALID else (value, None)


def test_parsing_corrupted_lines_matches_csv_reader(spark):
    rng, lines = random.Random(4), []
    for _ in range(3000):
        line = LINE
        for position in rng.sample(range(len(LINE)), rng.randint(1, 3)):
            noise = rng.choice([*';",.-+e90 \t\xa0\x01²d', '""', ';"', ""])
            line = line[:position] + noise + line[position + rng.randrange(2) :]
        lines.append(line)
    parsed_df = station_files.parse_lines(
        create_archived_objects_df(
            spark, {"a.csv": made_up.make_station_file(STATION, lines)}
        )
    )

    expected_readings, expected_rejects = [], []
    for line_no, line in enumerate(lines, 10):
        cells = next(csv.reader([line], delimiter=";"))
        if len(cells) >= 19:
            day, hour = (
                cell.replace(",", ".").strip() if cell else None for cell in cells[:2]
            )
            expected_readings.append(
                {"line_no": line_no, "obs_date": day, "obs_hour": hour}
            )
            for field, cell in zip(MEASURE_FIELDS, cells[2:]):
                expected_readings[-1][field.name], problem = parse_cell(
                    cell, field.type
                )
                if problem:
                    expected_rejects.append(
                        {
                            "line_no": line_no,
                            "field_name": field.name,
                            "cell_text": cell,
                            "problem": problem,
                        }
                    )
    assert {reject["problem"] for reject in expected_rejects} == {
        "blank",
        "malformed",
        "overflow",
    }
    assert_same_rows(
        parsed_df.where("is_reading").select(*expected_readings[0]), expected_readings
    )
    assert_same_rows(
        station_files.find_rejected_cells(parsed_df).drop("file_path"), expected_rejects
    )


def test_large_file_is_parsed_in_parallel_and_loaded_atomically(spark):
    lines = [LINE] * (6 * station_files.BLOCK_LINES + 1)
    contents = {
        "sound.csv": made_up.make_station_file(STATION, lines),
        "spoilt.csv": made_up.make_station_file(
            STATION, [*lines, LINE.replace(";30;", ";hot;")]
        ),
    }
    parsed_df = station_files.parse_lines(create_archived_objects_df(spark, contents))
    assert (
        parsed_df.where("file_path = 'sound.csv'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 2
    )
    loaded_df = station_files.select_loaded_readings(
        parsed_df, station_files.load_report(parsed_df)
    )
    expected = [
        {"file_path": "sound.csv", "line_no": 10 + i} for i in range(len(lines))
    ]
    assert_same_rows(loaded_df.select("file_path", "line_no"), expected)


def test_unpack_archive_preserves_file_names_and_empty_objects(
    spark, folders, tmp_path
):
    bucket_dir = tmp_path / "the bucket"
    bucket.unpack_archive(
        Dataset(spark, folders["made_up"]).table("station_files"), str(bucket_dir)
    )
    assert list(tmp_path.iterdir()) == [bucket_dir]
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    load_bronze(warehouse, bucket.read_bucket(spark, str(bucket_dir)))
    assert_same_rows(
        warehouse.load_report.read(),
        stated_in_sql("file_load_report", folders["made_up"]),
    )


@pytest.mark.parametrize("folders_per_task", [1, 256])
def test_refresh_loads_or_reports_every_object_regardless_of_name(
    spark, tmp_path, monkeypatch, folders_per_task
):
    monkeypatch.setattr(bucket, "FOLDERS_PER_TASK", folders_per_task)
    valid_files = ["a.csv", "_2023/b.csv", "x/_c.csv", ".d.csv", "x/.y/_z/e%2F.CSV"]
    lines = (
        made_up.format_file_line(
            made_up.make_raw_reading(STATION, made_up.START + hour * made_up.HOUR)
        )
        for hour in range(5)
    )
    contents = {
        name: made_up.make_station_file(STATION, [line])
        for name, line in zip(valid_files, lines)
    }
    for name, content in (
        contents | {"nothing.csv": b"", "x/_notes.txt": b"notes"}
    ).items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(content)

    warehouse = refresh_warehouse(spark, f"{tmp_path}/files", f"{tmp_path}/warehouse")
    report = dict(warehouse.load_report.read().select("file_path", "status").collect())
    assert report == dict.fromkeys(valid_files, "loaded") | {
        "nothing.csv": "bad_preamble",
        "x/_notes.txt": "ignored",
    }
    assert warehouse.facts.read().count() == len(valid_files)
