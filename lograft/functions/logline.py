"""Column expressions for combined-format access-log lines.

A line is valid when it reads

    host identity user [dd/MMM/yyyy:HH:mm:ss +hhmm] "request" status size "referrer" "agent"...

with host, identity and user free of spaces, a digit status, a size of digits
or ``-``, quoted fields that may hold backslash-escaped quotes, and anything
after the agent.  Parsing is one regular-expression pass per line: the pattern
rewrites a matching line into its fields joined by a separator character,
which ``split`` then cuts apart.  Lines that already contain the separator
(corrupt records) take a slower per-field path, so every line is parsed
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations of the log time, in calendar order.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'

# Capture groups: host, identity, user, time, request, status, size,
# referrer, agent, trailing text.
LOG_PATTERN = (
    r"(?s)^(\S+) (\S+) (\S+) "
    r"\[(\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    + _QUOTED
    + r" (\d+) (\d+|-) "
    + _QUOTED
    + " "
    + _QUOTED
    + r"(.*)$"
)

LOG_FIELDS = (
    "host",
    "identity",
    "user",
    "time_raw",
    "request",
    "status",
    "size",
    "referrer",
    "agent",
    "rest",
)

# Separator used by the one-pass parse; a non-character that log text does not use.
_SEP = "\uffff"
_PACKED = _SEP + _SEP.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))

# Pattern of the log time as Spark's datetime parser reads it.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_parts(line: Column) -> Column:
    """Array of the ten captured fields (after a leading empty marker), or an
    array of another length / NULL when the line is not a valid log line."""
    fast = F.split(F.regexp_replace(line, F.lit(LOG_PATTERN), F.lit(_PACKED)), _SEP)
    slow = F.when(
        line.rlike(LOG_PATTERN),
        F.array(F.lit(""), *[F.regexp_extract(line, LOG_PATTERN, i) for i in range(1, 11)]),
    )
    return F.when(F.instr(line, _SEP) == 0, fast).otherwise(slow)


def parts_valid(parts: Column) -> Column:
    return F.coalesce(F.size(parts) == len(LOG_FIELDS) + 1, F.lit(False))


def part(parts: Column, name: str) -> Column:
    return F.get(parts, LOG_FIELDS.index(name) + 1)


def request_fields(request: Column) -> tuple[Column, Column, Column]:
    """verb, url, protocol of a request split on single spaces.

    With at least three fields they are the first three; otherwise verb and
    protocol are NULL and url is ''."""
    pieces = F.split(request, " ")
    full = F.size(pieces) >= 3
    return (
        F.when(full, F.get(pieces, 0)),
        F.when(full, F.get(pieces, 1)).otherwise(F.when(request.isNotNull(), F.lit(""))),
        F.when(full, F.get(pieces, 2)),
    )


def instant(time_raw: Column) -> Column:
    """The log time as an instant, its offset applied (NULL when unreadable)."""
    return F.try_to_timestamp(time_raw, F.lit(TIME_FORMAT))


def local_date(time_raw: Column) -> Column:
    """The calendar date as written in the line, in the line's own offset."""
    return F.try_to_date(F.substring(time_raw, 1, 11), "dd/MMM/yyyy")


def local_time(time_raw: Column) -> Column:
    """HH:mm:ss as written."""
    return F.substring(time_raw, 13, 8)


def iso_datetime(time_raw: Column) -> Column:
    """ISO text yyyy-MM-ddTHH:mm:ss+hh:mm in the line's own offset."""
    return F.concat(
        local_date(time_raw).cast("string"),
        F.lit("T"),
        local_time(time_raw),
        F.substring(time_raw, 22, 3),
        F.lit(":"),
        F.substring(time_raw, 25, 2),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    """yyyy-MM of the instant in UTC, independent of the session time zone."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)


def wikipage(url: Column) -> Column:
    """Wiki page named by a URL: the text after the first 'index.php?title='
    if present, else after the first '/wiki/', up to a space or '&';
    NULL when neither marker occurs.  Not URL-decoded."""

    def after(marker: str) -> Column:
        rest = F.substr(url, F.instr(url, marker) + len(marker))
        return F.substring_index(F.substring_index(rest, "&", 1), " ", 1)

    return F.when(F.instr(url, "index.php?title=") > 0, after("index.php?title=")).when(
        F.instr(url, "/wiki/") > 0, after("/wiki/")
    )


def is_bot(agent: Column) -> Column:
    """True when the lower-cased agent contains 'bot'."""
    return F.lower(agent).contains("bot")


# Operating systems recognised in user agents, in order of precedence.
OS_NAMES = ("windows", "mac", "linux")


def agent_os(agent: Column) -> Column:
    """First of windows, mac, linux found in the lower-cased agent, else ''."""
    low = F.lower(agent)
    expr = F.lit("")
    for name in reversed(OS_NAMES):
        expr = F.when(low.contains(name), F.lit(name)).otherwise(expr)
    return expr
