"""Date parameter parsing and column expressions for dates."""

import datetime
import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from morbiscope.errors import InputError

DateLike = datetime.date | str

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: DateLike, param_name: str) -> datetime.date:
    """Accept a date, or a real date written YYYY-MM-DD; `name` says which parameter is wrong otherwise."""
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return value
    input_error = InputError(
        f"{param_name} must be a date written YYYY-MM-DD, not {value!r}"
    )
    if not isinstance(value, str) or not re.fullmatch(ISO_DATE, value):
        raise input_error
    try:
        return datetime.date.fromisoformat(value)
    except ValueError as error:
        raise input_error from error


def parse_iso_date_or_null(text: Column) -> Column:
    """Parse `text` as a YYYY-MM-DD date in year 0001 or later, returning null for any other input."""
    return F.when(text.rlike(rf"\A(?!0000){ISO_DATE}\z"), text.try_cast("date"))


def age_in_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the age in whole years on `as_of_date`. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(date: Column | str) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    is_before_birthday = to_month_day(as_of_date) < to_month_day(birth_date)
    return F.year(as_of_date) - F.year(birth_date) - is_before_birthday.cast("int")


def decade(year: Column) -> Column:
    """Round `year` down to a multiple of ten."""
    return year - F.pmod(year, 10)


def outside_years(date: Column, years: Collection[int]) -> Column:
    """Return whether `date` is outside all `years`, using range predicates to allow data skipping on file statistics."""
    start_years = sorted(year for year in years if year - 1 not in years)
    end_years = sorted(year for year in years if year + 1 not in years)
    predicate = F.lit(True)
    for start, end in zip(start_years, end_years, strict=True):
        predicate &= (date < F.expr(f"make_date({start:d}, 1, 1)")) | (
            date > F.expr(f"make_date({end:d}, 12, 31)")
        )
    return predicate
