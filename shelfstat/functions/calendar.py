"""Calendar expressions over week dates and arrival instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one date layout the delivery files use.
ISO_DATE = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_text(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL for any other form or impossible dates."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, ISO_DATE))


def date_year(c: Column | str) -> Column:
    """Calendar year of a date."""
    return F.year(_col(c))


def date_month(c: Column | str) -> Column:
    """Calendar month of a date, 1 to 12."""
    return F.month(_col(c))


def date_day(c: Column | str) -> Column:
    """Day of month of a date."""
    return F.dayofmonth(_col(c))


def days_since_epoch(c: Column | str) -> Column:
    """Whole days from 1970-01-01, for day arithmetic in window ranges."""
    return F.unix_date(_col(c))


def received_on_or_after_day(received_at: Column | str, date: Column | str, days: int) -> Column:
    """True when an instant is at or after 00:00 UTC on ``date + days``.

    Compared in epoch seconds, so the result does not depend on the session
    time zone. Flooring the instant to whole seconds keeps the comparison
    exact because the bound is itself a whole second.
    """
    bound = (F.unix_date(_col(date)) + F.lit(days)).cast("long") * F.lit(86400)
    return F.unix_seconds(_col(received_at)) >= bound
