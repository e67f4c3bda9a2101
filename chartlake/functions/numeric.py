"""Channel ratios, log features, buckets and parsing of counts and durations.

All are null-safe column expressions.  Divisions never raise under ANSI mode
and never give infinity: a zero or null divisor gives null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_item(total: Column | str, items: Column | str) -> Column:
    """total / max(items, 1); a null on either side gives null."""
    t, n = _col(total).cast("double"), _col(items).cast("double")
    return F.when(n.isNotNull(), t / F.greatest(n, F.lit(1.0)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is zero or null."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def log1p_nonneg(c: Column | str) -> Column:
    """ln(1 + x) for x >= 0; null for null, NaN or negative input."""
    x = _col(c).cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x) & (x >= 0), F.log1p(x))


def channel_authority(views: Column | str, subscribers: Column | str) -> Column:
    """ln(1 + channel views) * ln(1 + subscribers)."""
    return log1p_nonneg(views) * log1p_nonneg(subscribers)


def legacy_channel(videos: Column | str, subscribers: Column | str) -> Column:
    """1 for channels with more than 5000 videos and 500,000 subscribers."""
    cond = (_col(videos) > 5000) & (_col(subscribers) > 500_000)
    return F.coalesce(cond, F.lit(False)).cast("int")


def volume_bucket_training(videos: Column | str) -> Column:
    """Right-closed edges: ..200 -> 0, ..1000 -> 1, ..5000 -> 2, above -> 3; null -> 0."""
    n = _col(videos)
    return (F.when(n.isNull(), 0).when(n <= 200, 0).when(n <= 1000, 1)
            .when(n <= 5000, 2).otherwise(3))


def volume_bucket_serving(videos: Column | str) -> Column:
    """Serving edges: < 200 -> 0, < 1000 -> 1, < 5000 -> 2, else 3; null -> 0."""
    n = _col(videos)
    return (F.when(n.isNull(), 0).when(n < 200, 0).when(n < 1000, 1)
            .when(n < 5000, 2).otherwise(3))


def clip_upper(c: Column | str, bound: Column | str) -> Column:
    """min(x, bound), keeping null as null (``least`` alone skips nulls)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(x, _col(bound)))


def nan_to_null(c: Column | str) -> Column:
    """Map NaN and infinities to null so comparisons follow SQL null rules."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


#: ISO-8601 duration of the form P[nD][T[nH][nM][nS]].
ISO_DURATION = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$"


def iso_duration_seconds(text: Column | str) -> Column:
    """Seconds of an ISO-8601 duration text; null when absent, malformed or more
    than a bigint holds.

    'P' alone and 'PT' without a component are malformed.
    """
    t = _col(text)

    def part(i: int, seconds: int) -> Column:
        digits = F.regexp_extract(t, ISO_DURATION, i)
        return F.try_multiply(F.when(digits == "", 0).otherwise(digits.try_cast("bigint")), F.lit(seconds).cast("bigint"))

    well_formed = t.rlike(ISO_DURATION) & (t != "P") & ~t.endswith("T")
    return F.when(well_formed, reduce(F.try_add, [part(1, 86400), part(2, 3600), part(3, 60), part(4, 1)]))


#: A whole number written as text, optionally signed.
WHOLE_NUMBER = r"^[+-]?\d+$"


def count_or_zero(text: Column | str) -> Column:
    """A count sent as text: its whole-number value, 0 when absent, empty or
    not a number."""
    t = F.trim(_col(text))
    return F.coalesce(F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def is_whole_number(text: Column | str) -> Column:
    """True when the text is a whole number."""
    return F.coalesce(F.trim(_col(text)).rlike(WHOLE_NUMBER), F.lit(False))
