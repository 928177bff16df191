"""Literals for points in time that do not depend on the clock zone of the submitting machine."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_aware(at: _dt.datetime) -> _dt.datetime:
    """``at`` with a zone; a datetime without one is in UTC."""
    return at if at.tzinfo else at.replace(tzinfo=_dt.timezone.utc)


def instant(at: _dt.datetime) -> Column:
    """A timestamp literal; a datetime without a zone is in UTC."""
    return F.lit(utc_aware(at)).cast("timestamp")


def mark_literal(mark) -> Column:
    """A cursor mark as a literal: dates and times keep their wall-clock value, without a zone."""
    if isinstance(mark, _dt.datetime):
        wall = mark.astimezone(_dt.timezone.utc).replace(tzinfo=None) if mark.tzinfo else mark
        return F.lit(wall.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(mark)
