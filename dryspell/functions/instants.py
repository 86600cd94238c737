"""Date, time and UTC timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted date formats: yyyy/m/d, d/m/yyyy and d/m/yy. Two-digit years of 69 or later map to 19xx.
YEAR_FIRST_PATTERN = r"^(?!0000)\d{4}/\d\d?/\d\d?\z"
DAY_FIRST_PATTERN = r"^\d\d?/\d\d?/(\d\d|(?!0000)\d{4})\z"
CENTURY_PIVOT = "69"

# Messages format the hour as HHMM. Batch input may also use HH:MM or HH:MM:SS.
MESSAGE_HOUR_PATTERN = r"^([01]\d|2[0-3])[0-5]\d\z"
BATCH_HOUR_PATTERN = r"^([01]\d|2[0-3])([0-5]\d|(:[0-5]\d){1,2})\z"

MICROS_PER_HOUR = 3_600_000_000


def parse_date(col: str) -> Column:
    """Parse a date in one of the accepted formats, returning null if it is invalid."""
    day = f"substring_index({col}, '/', 1)"
    year = f"substring_index({col}, '/', -1)"
    month = f"substring_index(substring_index({col}, '/', 2), '/', -1)"
    full_year = f"lpad({year}, 4, IF({year} >= '{CENTURY_PIVOT}', '19', '20'))"
    return expr(
        f"""try_cast(CASE WHEN {col} RLIKE r'{YEAR_FIRST_PATTERN}' THEN replace({col}, '/', '-')
                          WHEN {col} RLIKE r'{DAY_FIRST_PATTERN}' THEN concat({full_year}, '-', {month}, '-', {day})
                     END AS DATE)"""
    )


def parse_hour(col: str, pattern: str) -> Column:
    """Parse a time, with or without " UTC", into an HHMMSS integer. Return null if it doesn't match `pattern`."""
    cleaned = f"trim(replace({col}, ' UTC', ''))"
    return expr(
        f"IF({cleaned} RLIKE r'{pattern}', CAST(rpad(replace({cleaned}, ':', ''), 6, '0') AS INT), NULL)"
    )


def make_utc_timestamp(date: str, hhmmss: str) -> Column:
    """Build a timestamp from a UTC date and an HHMMSS integer."""
    seconds = (
        f"{hhmmss} DIV 10000 * 3600 + {hhmmss} DIV 100 % 100 * 60 + {hhmmss} % 100"
    )
    return expr(f"timestamp_seconds(unix_date({date}) * 86400L + {seconds})")


def _utc_date_sql(timestamp_col: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"


def utc_date(timestamp_col: str = "observed_at") -> Column:
    return expr(_utc_date_sql(timestamp_col))


def utc_month(timestamp_col: str = "observed_at") -> Column:
    """Return the first day of the UTC month."""
    return expr(f"trunc({_utc_date_sql(timestamp_col)}, 'month')")


def truncate_to_hour(timestamp_col: str = "observed_at") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(
        f"timestamp_seconds(unix_seconds({timestamp_col}) - pmod(unix_seconds({timestamp_col}), 3600))"
    )


def hour_of_day(timestamp_col: str = "observed_at") -> Column:
    return expr(f"CAST(pmod(unix_seconds({timestamp_col}), 86400) DIV 3600 AS INT)")


def format_utc_time(timestamp_col: str = "observed_at") -> Column:
    """Format the UTC time as HH:MM:SS, dropping fractional seconds."""
    second_of_day = f"pmod(unix_seconds({timestamp_col}), 86400)"
    parts = (
        f"{second_of_day} DIV 3600",
        f"{second_of_day} DIV 60 % 60",
        f"{second_of_day} % 60",
    )
    padded = ", ".join(f"lpad(CAST({part} AS STRING), 2, '0')" for part in parts)
    return expr(f"concat_ws(':', {padded})")
