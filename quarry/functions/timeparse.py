"""Parsing the hour text of grid readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour-ending Eastern standard time as exported: "HH:MM EST MM/DD/YYYY", where
# hour, month and day may lack their leading zero. Nothing else is accepted:
# no surrounding white space, no EDT, no ISO text. \z is the true end of input
# (in Java regex "$" also matches before a final line feed).
EST_PERIOD_PATTERN = r"^(\d{1,2}):(\d{2}) EST (\d{1,2})/(\d{1,2})/(\d{4})\z"


def parse_est_period(period: Column | str) -> Column:
    """Wall-clock timestamp_ntz of an EST period text, or null if it does not parse."""
    col = F.col(period) if isinstance(period, str) else period

    def part(i: int) -> Column:
        return F.regexp_extract(col, EST_PERIOD_PATTERN, i).cast("int")

    ok = col.rlike(EST_PERIOD_PATTERN)
    ts = F.try_make_timestamp_ntz(part(5), part(3), part(4), part(1), part(2), F.lit(0))
    return F.when(ok, ts)
