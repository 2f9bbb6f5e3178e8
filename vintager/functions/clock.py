"""Instants and wall clocks, independent of the session time zone.

Stored pull and run times are instants (TIMESTAMP). Reports show them as wall
clocks (TIMESTAMP_NTZ) in UTC and in a named zone. A plain cast between the two
types would use the session zone, so these helpers go through epoch
microseconds, which give the same answer in any session. The zone shift is
`from_utc_timestamp` on an instant, several times cheaper per row than
converting a wall clock with `convert_timezone`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintager.functions.columns import col_of

DEFAULT_ZONE = "America/Los_Angeles"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(instant) -> Column:
    """UTC wall clock (TIMESTAMP_NTZ) of an instant (TIMESTAMP)."""
    micros = F.unix_micros(col_of(instant))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def wall_clock_micros(clock) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall clock (TIMESTAMP_NTZ), by field arithmetic.

    Day number, hour, minute and second of a wall clock involve no zone, so
    this is exact in any session and costs a few integer operations per row.
    """
    c = col_of(clock)
    day_micros = F.unix_date(F.to_date(c)).cast("bigint") * 86_400_000_000
    time_micros = (
        F.hour(c).cast("bigint") * 3_600_000_000
        + F.minute(c).cast("bigint") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    )
    return day_micros + time_micros


def zone_wall_clock(instant, zone: str = DEFAULT_ZONE) -> Column:
    """Wall clock in `zone` (TIMESTAMP_NTZ) of an instant; daylight saving applies.

    `from_utc_timestamp` shifts the instant by the zone's offset at that
    instant; its epoch microseconds are then read as a wall clock. Neither
    step uses the session zone.
    """
    shifted = F.from_utc_timestamp(col_of(instant), zone)
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), F.expr(_EPOCH_NTZ))


def utc_to_zone(utc_clock, zone: str = DEFAULT_ZONE) -> Column:
    """Wall clock in `zone` of the instant whose UTC wall clock is given; daylight saving applies."""
    return zone_wall_clock(F.timestamp_micros(wall_clock_micros(utc_clock)), zone)


def utc_date(instant) -> Column:
    """Calendar date in UTC of an instant."""
    return F.to_date(utc_wall_clock(instant))


def parse_utc_text(text) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm` UTC wall-clock text as TIMESTAMP_NTZ; NULL when malformed."""
    return col_of(text).try_cast("timestamp_ntz")


def micros_between(start, end) -> Column:
    """Microseconds from one instant to another."""
    return F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
