"""Time rendering as the producer, stream job and dashboard write it (UTC session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_fraction(ts: Column) -> Column:
    return F.unix_micros(ts) % 1_000_000 != 0


def render_created_at(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS', fraction dropped."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def render_iso(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff', without the fraction when it is zero."""
    t = _col(ts)
    return F.when(_has_fraction(t), F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")) \
        .otherwise(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"))


def time_of_day(ts: Column | str) -> Column:
    """'HH:MM:SS', plus '.ffffff' only when the fraction is not zero."""
    t = _col(ts)
    return F.when(_has_fraction(t), F.date_format(t, "HH:mm:ss.SSSSSS")) \
        .otherwise(F.date_format(t, "HH:mm:ss"))


def render_recv_time(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff', the receive stamp of the stream job."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def clock_of_day(ts: Column | str) -> Column:
    """'HH:MM:SS' of a wall-clock stamp."""
    return F.date_format(_col(ts), "HH:mm:ss")


ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
SPACE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_iso(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS[.fraction]' as UTC; null when it does not parse."""
    s = _col(text)
    return F.when(s.rlike(ISO_PATTERN), s.try_cast("timestamp"))


def parse_created_at(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' as UTC; null when absent or unparseable."""
    s = _col(text)
    return F.when(s.rlike(SPACE_PATTERN), s.try_cast("timestamp"))
