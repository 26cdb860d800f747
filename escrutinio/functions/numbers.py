"""Column expressions for the sums, shares and time periods used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from escrutinio.functions.columns import ColumnOrName

_MICROS_PER_MINUTE = 60_000_000


def total(counts: ColumnOrName) -> Column:
    """Sum counts across rows, treating nulls as 0."""
    return F.coalesce(F.sum(counts), F.lit(0))


def array_sum(counts: ColumnOrName) -> Column:
    """Sum an array of counts, treating null elements as 0."""
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda acc, count: acc + F.zeroifnull(count)
    )


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def period_start(timestamp: ColumnOrName, minutes: int, ahead: int = 0) -> Column:
    """Return the start of the UTC period containing `timestamp`, shifted forward by `ahead` periods.

    Unlike `date_trunc`, this does not depend on the session's time zone.
    """
    micros = F.unix_micros(timestamp)
    period_micros = minutes * _MICROS_PER_MINUTE
    return F.timestamp_micros(
        micros - F.pmod(micros, period_micros) + ahead * period_micros
    )
