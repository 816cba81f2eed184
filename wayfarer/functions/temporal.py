"""Calendar features of request times (timestamps without a time zone)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday(ts: Column) -> Column:
    """0 for Monday ... 6 for Sunday."""
    return F.weekday(ts)


def day_of_month(ts: Column) -> Column:
    """Day of the month 1..31; different months collide on purpose."""
    return F.dayofmonth(ts)


def hour(ts: Column) -> Column:
    return F.hour(ts)


def hour_bucket(ts: Column) -> Column:
    """The timestamp with minutes and seconds set to zero, still zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def daypart(ts: Column) -> Column:
    """``"w_h"``: w is the weekday with Sunday folded into 0 (Monday); h keeps
    the hour for 8..17, and is 1 for 18..20, 0 for 21..5 and 2 for 6..7."""
    w = F.weekday(ts)
    w = F.when(w == 6, F.lit(0)).otherwise(w)
    h = F.hour(ts)
    code = (F.when((h >= 8) & (h <= 17), h)
            .when((h >= 18) & (h <= 20), F.lit(1))
            .when((h >= 6) & (h <= 7), F.lit(2))
            .otherwise(F.lit(0)))
    return F.concat_ws("_", w.cast("string"), code.cast("string"))


def month_day(ts: Column) -> Column:
    """``MM-dd`` text, used to match day-keyed side data regardless of year."""
    return F.date_format(ts, "MM-dd")
