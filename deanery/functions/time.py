"""Zone-free calendar arithmetic on TIMESTAMP_NTZ columns.

The registrar's timestamps carry no time zone. Spark's ``date_trunc``
returns a zoned timestamp and so depends on the session time zone; these
helpers rebuild the value from its own fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its hour, still without a time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
