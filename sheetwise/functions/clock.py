"""Moments and stays of visits and shifts, in seconds since 1970-01-01 on the sheet's own clock."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DAY = 86_400
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def moment(day: Column, time: Column) -> Column:
    """A date and an ``HH:mm:ss`` text together; null if the text is no clock time from 00:00:00 to 23:59:59."""
    hours, minutes, seconds = [F.substring(time, start, 2).try_cast("int") for start in (1, 4, 7)]
    return F.when(time.rlike(CLOCK_TIME), F.unix_date(day).cast("long") * DAY + hours * 3600 + minutes * 60 + seconds)


def end_moment(day: Column, start: Column, end: Column) -> Column:
    """When something that began at ``start`` ended: on the same day, or on the next if ``end`` is an earlier clock time."""
    begun, ended = moment(day, start), moment(day, end)
    return F.when(ended < begun, ended + DAY).when(begun.isNotNull(), ended)


def day_of(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(at / DAY).cast("int"))
