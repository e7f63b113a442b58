"""Logged time texts -> timestamps.

Four shapes occur in stored events:
* syslog ``Mon d HH:MM:SS`` (no year; read in UTC with a given year, rolled
  back one year when that lands after ``as_of``),
* ISO ``yyyy-mm-ddTHH:MM:SS[.fraction][+hh:mm|-hh:mm]`` (no offset = UTC),
* web ``dd/Mon/yyyy:HH:MM:SS +hhmm``,
* firewall ``yyyy-mm-dd HH:MM:SS UTC``.
Runs of white space are collapsed first; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwarden.functions.timeparams import ts_lit

SYSLOG_TIME_RE = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2})?$"
WEB_TIME_RE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
FIREWALL_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"


def _iso(text: Column) -> Column:
    has_zone = text.rlike(r"[+-][0-9]{2}:[0-9]{2}$")
    # Keep at most 6 fraction digits (microseconds).
    trimmed = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")
    zoned = F.when(has_zone, trimmed).otherwise(F.concat(trimmed, F.lit("+00:00")))
    return F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX"))


def parse_log_time(text: Column, year: int, as_of) -> Column:
    t = F.regexp_replace(F.trim(text), r"\s+", " ")
    fmt_syslog = F.lit("yyyy MMM d HH:mm:ss XXX")

    def syslog_in(y: int) -> Column:
        return F.try_to_timestamp(F.concat(F.lit(f"{y} "), t, F.lit(" +00:00")), fmt_syslog)

    this_year = syslog_in(year)
    syslog = F.when(this_year > ts_lit(as_of), syslog_in(year - 1)).otherwise(this_year)
    return (F.when(t.rlike(SYSLOG_TIME_RE), syslog)
            .when(t.rlike(ISO_TIME_RE), _iso(t))
            .when(t.rlike(WEB_TIME_RE), F.try_to_timestamp(t, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
            .when(t.rlike(FIREWALL_TIME_RE),
                  F.try_to_timestamp(F.regexp_replace(t, " UTC$", " +00:00"),
                                     F.lit("yyyy-MM-dd HH:mm:ss XXX"))))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds (floor) from ``earlier`` to ``later``."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")
