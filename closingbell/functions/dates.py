"""Calendar-day parsing for feed text and month buckets for table layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_day(text: Column) -> Column:
    """Read 'YYYY-MM-DD' as a date; null for any other text or an impossible
    day such as 2025-02-30."""
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def trade_day(text: Column) -> Column:
    """Calendar day of a feed timestamp such as '2024-05-24T00:00:00+0900'.

    The first ten characters are the day in the sender's own offset; reading
    the whole text as a timestamp would shift it into the session time zone.
    """
    return iso_day(F.substring(text, 1, 10))


def month_of(day: Column) -> Column:
    """'YYYY-MM' bucket of a date, used to lay out and rewrite keyed tables."""
    return F.date_format(day, "yyyy-MM")
