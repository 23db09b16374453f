"""Restricted deletes of dropped enrollments and their DELETE audit rows.

No foreign key cascades, so an enrollment that still has attendance rows
cannot be deleted; it is reported as blocked instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.functions.rules import is_dropped
from deanery.plans.common import distinct_rows
from deanery.plans.enrollment import (BATCH_ACTOR, BATCH_TIME, ENROLLMENT_COLUMNS, audit_rows,
                                      max_audit_id)
from deanery.sources.tables import Tables


def restricted_delete(enrollment: DataFrame, attendance: DataFrame, keys: DataFrame) -> DataFrame:
    """enrollment_id, result ('deleted', 'blocked' or 'not_found') for each key to delete."""
    keys = keys.select("enrollment_id").distinct()
    stored = enrollment.select("enrollment_id").distinct().withColumn("_stored", F.lit(True))
    children = (attendance.select("enrollment_id").join(keys, "enrollment_id", "left_semi").distinct()
                .withColumn("_child", F.lit(True)))
    looked = keys.join(stored, "enrollment_id", "left").join(children, "enrollment_id", "left")
    result = (F.when(F.col("_stored").isNull(), F.lit("not_found"))
              .when(F.col("_child").isNotNull(), F.lit("blocked"))
              .otherwise(F.lit("deleted")))
    return looked.select("enrollment_id", result.alias("result"))


def dropped_keys(enrollment: DataFrame) -> DataFrame:
    return enrollment.where(is_dropped(F.col("status"))).select("enrollment_id").distinct()


def delete_restricted(t: Tables) -> DataFrame:
    """Dropped enrollments: deleted when no attendance names them, else blocked."""
    return restricted_delete(t.enrollment, t.attendance, dropped_keys(t.enrollment))


def enrollment_after_delete(t: Tables, decisions: DataFrame | None = None) -> DataFrame:
    """Distinct stored enrollment rows except the deleted ones."""
    decisions = delete_restricted(t) if decisions is None else decisions
    deleted = decisions.where(F.col("result") == "deleted").select("enrollment_id")
    return distinct_rows(t.enrollment.select(*ENROLLMENT_COLUMNS)).join(deleted, "enrollment_id", "left_anti")


def audit_deletes(t: Tables, as_of: str = BATCH_TIME, actor: str = BATCH_ACTOR,
                  decisions: DataFrame | None = None) -> DataFrame:
    """One DELETE audit row per deleted enrollment, with its old ids, in enrollment_id order."""
    decisions = delete_restricted(t) if decisions is None else decisions
    deleted = decisions.where(F.col("result") == "deleted").select("enrollment_id")
    rows = distinct_rows(t.enrollment, "enrollment_id", "student_id", "offering_id").join(deleted, "enrollment_id")
    return audit_rows(rows, "DELETE", "enrollment_id", max_audit_id(t.enrollment_audit), as_of, actor,
                      sized_by=t.enrollment.select("enrollment_id"))


DELETE_RESTRICTED_SQL = """
SELECT k.enrollment_id,
       CASE WHEN EXISTS (SELECT 1 FROM attendance a WHERE a.enrollment_id = k.enrollment_id) THEN 'blocked'
            ELSE 'deleted' END AS result
FROM (SELECT DISTINCT enrollment_id FROM enrollment WHERE lower(status) = 'dropped') k
"""

AUDIT_DELETES_SQL = f"""
WITH d AS ({DELETE_RESTRICTED_SQL}),
rows AS (SELECT DISTINCT e.enrollment_id, e.student_id, e.offering_id
         FROM enrollment e JOIN d ON e.enrollment_id = d.enrollment_id WHERE d.result = 'deleted')
SELECT (SELECT coalesce(max(audit_id), 0) FROM enrollment_audit) + row_number() OVER (ORDER BY enrollment_id) AS audit_id,
       enrollment_id, student_id, offering_id, 'DELETE' AS action_type,
       TIMESTAMP '2025-10-15 00:00:00' AS action_date, 'registrar_batch@localhost' AS changed_by
FROM rows
"""
