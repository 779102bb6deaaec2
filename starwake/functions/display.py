"""Expressions that format numbers and links for dashboards."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, format_number, least, lit, replace

from starwake.rules import REPO_URL_PREFIX


def repo_url(repo_name: Column | str) -> Column:
    """Return the repository URL, or null if the name is null."""
    return concat(lit(REPO_URL_PREFIX), repo_name)


def whole_percent(probability: Column) -> Column:
    """Convert a probability to an integer percentage, rounding down so that only 1.0 displays as 100."""
    return floor(probability * 100).cast("int")


def velocity_gauge(velocity: Column) -> Column:
    """Return the velocity gauge's fill percentage, capped at 100 for ten times the baseline rate."""
    return least(velocity * 10, lit(100.0))


def format_one_decimal(value: Column) -> Column:
    """Format to one decimal place without commas. Unlike ``format_string``, this rounds the double's exact value."""
    return replace(format_number(value, 1), lit(","))


def format_thousands(count: Column) -> Column:
    """Format a count with commas as thousands separators."""
    return format_number(count, 0)
