"""Edge case tests for the Nesterov index formula, risk classification, and date and hour parsing."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from dryspell.functions import instants, nesterov, risk
from tests.made_up import create_df


def evaluate(spark, column, schema: str, *rows: tuple) -> list:
    names = [field.split()[0] for field in schema.split(", ")]
    return (
        create_df(spark, [dict(zip(names, row)) for row in rows], schema)
        .select(column)
        .toArrow()[0]
        .to_pylist()
    )


STEP_INPUTS = (
    "temp_max decimal(5,2), humidity int, rain_mm decimal(5,2), previous double"
)
STEP_CASES = {
    (30, 60, 2, 1000): 1509.2996,
    (30, 60, 2.01, 1000): 1009.2996,
    (30, 60, 5, 1000): 1009.2996,
    (30, 60, 5.01, 1000): 759.2996,
    (30, 60, 8, 1000): 759.2996,
    (30, 60, 8.01, 1000): 609.2996,
    (30, 60, 10, 1000): 609.2996,
    (30, 60, 10.01, 1000): 0,
    (35, 20, 0, 9000): 10000,
    (-5, 50, 0, 100): 89.4670,
    (-5, 50, 0, 5): 0,
    (30, 100, 0, 250): 250,
    (20.9, 92, 0, 0): 41.3395,
    (-237.29, 50, 0, 7): 7,
    (-237.3, 50, 0, 7): None,
    (None, 60, 11, 1000): None,
    (30, None, 0, 1000): None,
    (30, 60, None, 1000): None,
    (30, 60, 11, None): None,
}


def test_step_at_rain_band_boundaries(spark):
    assert evaluate(
        spark, nesterov.step("previous"), STEP_INPUTS, *STEP_CASES
    ) == pytest.approx([*STEP_CASES.values()], abs=5e-5)


def test_sql_function_matches_step_expression(spark):
    nesterov.register_sql_function(spark, "fire_step")
    step_expr = expr("fire_step(temp_max, humidity, rain_mm, previous)")
    assert evaluate(spark, step_expr, STEP_INPUTS, *STEP_CASES) == pytest.approx(
        [*STEP_CASES.values()], abs=5e-5
    )


def test_archived_rules_use_different_weights_and_no_clamping(spark):
    cases = {
        (30, 60, 5, 1000): 1259.2996,
        (30, 60, 8, 1000): 1009.2996,
        (30, 60, 10, 1000): 509.2996,
        (30, 60, 11, 1000): 0,
        (30, 60, 0, 10000): 10509.2996,
        (-5, 50, 0, 0): -10.5330,
    }
    archived_step = nesterov.step("previous", nesterov.ARCHIVED_RULES)
    assert evaluate(spark, archived_step, STEP_INPUTS, *cases) == pytest.approx(
        [*cases.values()], abs=5e-5
    )


def test_index_rounds_half_away_from_zero(spark):
    values = evaluate(
        spark,
        nesterov.round_index("x"),
        "x double",
        (19.53125,),
        (-19.53125,),
        (-0.00004,),
        (None,),
    )
    assert list(map(str, values)) == ["19.5313", "-19.5313", "0.0", "None"]


def test_risk_class_upper_bounds_are_inclusive(spark):
    classes = {
        None: "Nenhum",
        -1: "Nenhum",
        300: "Nenhum",
        300.00001: "Fraco",
        500: "Fraco",
        1000: "Médio",
    }
    classes |= {1000.00001: "Grande", 4000: "Grande", 4000.00001: "Perigosíssimo"}
    assert evaluate(spark, risk.classify("x"), "x double", *zip(classes)) == [
        *classes.values()
    ]


def test_label_encoding_is_alphabetical_and_case_sensitive(spark):
    codes = {
        "Fraco": 0,
        "Grande": 1,
        "Médio": 2,
        "Nenhum": 3,
        "Perigosíssimo": 4,
        "grande": None,
        None: None,
    }
    assert evaluate(spark, risk.code("x"), "x string", *zip(codes)) == [*codes.values()]


def test_parses_only_supported_date_formats(spark):
    dates = dict.fromkeys(
        ["07/05/00", "7/5/2000", "2000/05/07", "2000/5/7"], date(2000, 5, 7)
    )
    dates |= {
        "1/1/68": date(2068, 1, 1),
        "1/1/69": date(1969, 1, 1),
        "1/1/7000": date(7000, 1, 1),
    }
    dates |= dict.fromkeys(
        [
            "31/02/24",
            "2025-01-01",
            "1/13/24",
            "0/1/24",
            " 1/1/24",
            "1/1/24\n",
            "1/1/0000",
            "",
            None,
        ]
    )
    assert evaluate(spark, instants.parse_date("x"), "x string", *zip(dates)) == [
        *dates.values()
    ]


def test_only_batch_hour_pattern_accepts_colons(spark):
    common_cases = {"0000 UTC": 0, " 2359 ": 235900} | dict.fromkeys(
        ["2400", "900 UTC", "120000", "12:0000", "1200 utc"]
    )
    batch_cases = {"12:00": 120000, "23:59:59 UTC": 235959, "12:00:60": None}
    rows = list(zip(common_cases | batch_cases))
    batch_hours = evaluate(
        spark, instants.parse_hour("x", instants.BATCH_HOUR_PATTERN), "x string", *rows
    )
    message_hours = evaluate(
        spark,
        instants.parse_hour("x", instants.MESSAGE_HOUR_PATTERN),
        "x string",
        *rows
    )
    assert batch_hours == [*common_cases.values(), *batch_cases.values()]
    assert message_hours == [*common_cases.values(), None, None, None]
