"""Access-log field functions: combined-format split, request times, IPv4 numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A combined-format line, matched as a whole, parts separated by single spaces:
# host identity user [time] "request" status bytes "referer" "agent".
# A quoted part ends at its first closing quote; the status is three digits.
COMBINED_LINE = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) (\[[^\]]*\]) "([^"]*)" ([0-9]{3}) ([^ ]+) "([^"]*)" "([^"]*)"\z'
)
COMBINED_FIELDS = [
    "client_ip", "client_identity", "user_name", "log_time", "request",
    "status", "bytes_sent", "referer", "user_agent",
]

# The bracketed request time, with or without a colon between year and hour,
# and a numeric offset: [02/Feb/202409:00:00 +0000] or [02/Feb/2024:19:00:00 +1000].
LOG_TIME = r"^\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):?([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\]\z"
LOG_TIME_NORMAL = "$1/$2/$3:$4:$5:$6 $7"
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"

# Four decimal numbers joined by dots; each must also be at most 255.
DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def is_combined_line(line: Column) -> Column:
    return line.rlike(COMBINED_LINE)


def combined_fields(line: Column) -> list[Column]:
    """The nine parts of a good combined-format line, typed and named.

    Parts that end at a fixed place are cut out without matching the line again:
    the first three have no space, the time ends at its first bracket, and no
    quote is in the agent, which comes last. `substring_index` finds those places
    in the bytes of the line; splitting it would make text of every part each time.
    """
    parts = {name: F.regexp_extract(line, COMBINED_LINE, i + 1)
             for i, name in enumerate(COMBINED_FIELDS)}
    for i, name in enumerate(("client_ip", "client_identity", "user_name"), 1):
        parts[name] = F.substring_index(F.substring_index(line, " ", i), " ", -1)
    from_time = F.substr(line, F.length(F.substring_index(line, " ", 3)) + 2)
    parts["log_time"] = F.concat(F.substring_index(from_time, "]", 1), F.lit("]"))
    parts["user_agent"] = F.substring_index(F.substring_index(line, '"', -2), '"', 1)
    parts["status"] = parts["status"].cast("int")
    bytes_text = parts["bytes_sent"]
    parts["bytes_sent"] = F.when(bytes_text.rlike(r"^[0-9]+\z"), bytes_text.try_cast("bigint"))
    return [parts[name].alias(name) for name in COMBINED_FIELDS]


def log_time_to_utc(log_time: Column) -> Column:
    """UTC instant of a bracketed log time; NULL for any other form or impossible time."""
    normal = F.regexp_replace(log_time, LOG_TIME, LOG_TIME_NORMAL)
    return F.when(log_time.rlike(LOG_TIME),
                  F.try_to_timestamp(normal, F.lit(LOG_TIME_PATTERN)))


def ipv4_number(host: Column) -> Column:
    """The 32-bit number of a dotted-quad IPv4 address; NULL for anything else."""
    parts = [F.substring_index(F.substring_index(host, ".", i), ".", -1).try_cast("int") for i in range(1, 5)]
    valid = host.rlike(DOTTED_QUAD)
    for p in parts:
        valid = valid & p.isNotNull() & (p <= 255)
    number = (parts[0].cast("bigint") * 16777216 + parts[1].cast("bigint") * 65536
              + parts[2].cast("bigint") * 256 + parts[3].cast("bigint"))
    return F.when(valid, number)
