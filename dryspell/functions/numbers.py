"""Strict numeric parsing. Plain Spark casts also accept surrounding whitespace, NaN, Infinity and non-ASCII digits."""

DECIMAL_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
INTEGER_PATTERN = r"^[+-]?+\d++\z"


def is_literal_sql(col: str, pattern: str = DECIMAL_PATTERN) -> str:
    return f"{col} RLIKE r'{pattern}'"


def sanitize_number_sql(col: str) -> str:
    """Keep valid decimal literals and replace anything else with null. Near-zero values such as 1e-999999999
    become 0.0, because rounding them digit by digit would stall the task.
    """
    is_near_zero = f"(contains({col}, 'e') OR contains({col}, 'E')) AND abs(CAST({col} AS DOUBLE)) < 1e-20"
    return f"IF({is_literal_sql(col)}, IF({is_near_zero}, '0.0', {col}), NULL)"


def decimal_sql(col: str, sql_type: str) -> str:
    """Cast `col` to `sql_type`, rounding the exact literal half away from zero; null if malformed or out of range."""
    return f"try_cast({sanitize_number_sql(col)} AS {sql_type})"


def double_sql(col: str) -> str:
    """Parse `col` as a finite double; null if malformed or out of range."""
    finite_value = (
        f"nullif(nullif(CAST({col} AS DOUBLE), double('inf')), double('-inf'))"
    )
    return f"IF({is_literal_sql(col)}, {finite_value}, NULL)"


def whole_number_sql(col: str) -> str:
    """Parse `col` as an int if it is an integer-valued decimal literal, such as 92 or 92.0; otherwise null."""
    double_value = f"CAST({col} AS DOUBLE)"
    int_value = f"try_cast({double_value} AS INT)"
    # A tiny fractional part is lost at double precision, so compare the significant digits as well.
    digits = f"btrim(regexp_replace({col}, '[eE].*|[-+.]', ''), '0')"
    is_integer = (
        f"{double_value} = {int_value} AND {digits} = btrim(string({int_value}), '-0')"
    )
    return (
        f"CASE WHEN {is_literal_sql(col, INTEGER_PATTERN)} THEN try_cast({col} AS INT) "
        f"WHEN {is_literal_sql(col)} THEN IF({is_integer}, {int_value}, NULL) END"
    )


def json_number_sql(col: str) -> str:
    """Normalize a decimal literal to JSON number syntax: no leading plus, leading zeros or bare decimal point."""
    padded = rf"regexp_replace({col}, r'^\+?(-?)', '$10')"
    return rf"regexp_replace({padded}, r'^(-?)0+(?=\d)|\.(?!\d)', '$1')"
