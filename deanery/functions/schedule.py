"""Parse free-text section schedules such as ``Mon/Wed 10:00-11:30``.

A schedule is usable when, lower-cased and trimmed, it starts with a list of
day names joined by '/', one space and a time range HH:MM-HH:MM whose start
is before its end; text after the range is ignored. Anything else (NULL,
``TBA``, notes only) never clashes with another section.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names a schedule may use.
DAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

_DAY = "(?:" + "|".join(DAYS) + ")"
SCHEDULE_PATTERN = rf"^({_DAY}(?:/{_DAY})*) ([0-9]{{2}}):([0-9]{{2}})-([0-9]{{2}}):([0-9]{{2}})"


def schedule_parts(schedule: Column) -> Column:
    """struct(days array<string>, start int, end int) in minutes after midnight, or NULL when unusable."""
    s = F.lower(F.trim(schedule))

    def group(i: int) -> Column:
        return F.regexp_extract(s, SCHEDULE_PATTERN, i)

    start = group(2).try_cast("int") * 60 + group(3).try_cast("int")
    end = group(4).try_cast("int") * 60 + group(5).try_cast("int")
    usable = s.rlike(SCHEDULE_PATTERN) & (start < end)
    return F.when(usable, F.struct(F.array_distinct(F.split(group(1), "/")).alias("days"),
                                   start.alias("start"), end.alias("end")))
