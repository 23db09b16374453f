"""Declared table rules, checked over whole tables as DataFrames of violations.

Parquet tables enforce no keys, checks or NOT NULL, so each declared rule
becomes a job returning ``table_name, rule, row_key, value`` (all text). The
rules are declared as data below; every check reads only the columns it
needs, and rules over one table share one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deanery.functions.rules import GRADES, MARK_STATUSES
from deanery.operators.ordering import dense_ids
from deanery.plans.common import dealt
from deanery.sources.tables import DEFAULTS, PRIMARY_KEYS, Tables

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "value"]

# Required (NOT NULL) columns of each stored table.
REQUIRED = {
    "department": ["dept_id", "dept_name"],
    "faculty": ["faculty_id", "first_name", "last_name", "dept_id", "email"],
    "student": ["student_id", "first_name", "last_name", "dept_id", "email"],
    "course": ["course_id", "course_title", "dept_id", "credits"],
    "semester": ["semester_id", "semester_name", "start_date", "end_date"],
    "course_offering": ["offering_id", "course_id", "semester_id", "faculty_id"],
    "enrollment": ["enrollment_id", "student_id", "offering_id", "enrollment_date"],
    "attendance": ["attendance_id", "enrollment_id", "date", "status"],
}

# Case-insensitive unique columns, each within its own table.
UNIQUE = [("department", "dept_name"), ("faculty", "email"), ("student", "email")]

# Composite unique keys: table, rule, columns.
UNIQUE_COMPOSITE = [
    ("course_offering", "unique_offering", ["course_id", "semester_id", "faculty_id"]),
    ("enrollment", "unique_enrollment", ["student_id", "offering_id"]),
    ("attendance", "unique_attendance", ["enrollment_id", "date"]),
]

# Foreign keys: child table, child column, parent table, parent key.
FOREIGN_KEYS = [
    ("faculty", "dept_id", "department", "dept_id"),
    ("student", "dept_id", "department", "dept_id"),
    ("course", "dept_id", "department", "dept_id"),
    ("course_offering", "course_id", "course", "course_id"),
    ("course_offering", "semester_id", "semester", "semester_id"),
    ("course_offering", "faculty_id", "faculty", "faculty_id"),
    ("enrollment", "student_id", "student", "student_id"),
    ("enrollment", "offering_id", "course_offering", "offering_id"),
    ("attendance", "enrollment_id", "enrollment", "enrollment_id"),
]

# Declared length limits in characters; the two long-text columns are limited in UTF-8 bytes.
LENGTH_LIMITS = {
    "department": {"dept_id": 5, "dept_name": 50, "hod_name": 100, "office_location": 50,
                   "contact_phone": 15},
    "faculty": {"faculty_id": 10, "first_name": 50, "last_name": 50, "dept_id": 5, "email": 100,
                "phone": 15, "specialization": 100},
    "student": {"student_id": 10, "first_name": 50, "last_name": 50, "dept_id": 5, "email": 100,
                "phone": 15, "address": 65535},
    "course": {"course_id": 10, "course_title": 100, "dept_id": 5, "description": 65535},
    "semester": {"semester_id": 10, "semester_name": 20},
    "course_offering": {"offering_id": 15, "course_id": 10, "semester_id": 10, "faculty_id": 10,
                        "classroom": 20, "schedule": 50},
    "enrollment": {"enrollment_id": 15, "student_id": 10, "offering_id": 15, "grade": 2,
                   "status": 20},
}
BYTE_LIMITED = {"address", "description"}

WARNING_RULES = {"valid_grade"}


def _violations(df: DataFrame, table: str, rule: Column, row_key: Column, value: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), rule.alias("rule"),
                     row_key.cast("string").alias("row_key"), value.cast("string").alias("value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(t: Tables) -> DataFrame:
    """One row per distinct row and required column that holds NULL."""
    out = []
    for table, cols in REQUIRED.items():
        df = t[table]
        first = df.columns[0]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        rows = df.where(any_null).distinct()
        rules = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
                                          for c in cols]))
        exploded = rows.select(F.col(first).alias("_key"), F.explode(rules).alias("_rule"))
        out.append(_violations(exploded, table, F.col("_rule"), F.col("_key"), F.lit(None)))
    return _union(out)


def check_primary_key(t: Tables) -> DataFrame:
    """Key values held by two or more rows, identical repeats included."""
    out = []
    for table in REQUIRED.keys() | {"enrollment_audit"}:
        key = PRIMARY_KEYS[table]
        dup = (dealt(t[table].where(F.col(key).isNotNull()).select(key), key).groupBy(key)
               .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        out.append(_violations(dup, table, F.lit("primary_key"), F.col(key), F.col("n")))
    return _union(out)


def check_unique(t: Tables) -> DataFrame:
    """Values shared (ignoring case) by rows with different keys."""
    out = []
    for table, col in UNIQUE:
        key = PRIMARY_KEYS[table]
        shared = (t[table].select(key, F.lower(col).alias("_v")).where(F.col("_v").isNotNull())
                  .groupBy("_v").agg(F.countDistinct(key).alias("n"), F.min(key).alias("_k"))
                  .where("n >= 2"))
        out.append(_violations(shared, table, F.lit(f"unique:{col}"), F.col("_k"), F.col("_v")))
    return _union(out)


def check_unique_composite(t: Tables) -> DataFrame:
    """Composite keys held by two or more distinct rows."""
    out = []
    for table, rule, cols in UNIQUE_COMPOSITE:
        rows = t[table].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        dup = (dealt(rows, *cols).distinct().groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        out.append(_violations(dup, table, F.lit(rule), key, F.col("n")))
    return _union(out)


def check_foreign_key(t: Tables) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    out = []
    for child, col, parent, pkey in FOREIGN_KEYS:
        first = t[child].columns[0]
        parents = t[parent].select(F.col(pkey).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = (dealt(t[child].select(first, col).where(F.col(col).isNotNull()), col)
                   .join(parents, col, "left_anti").distinct())
        out.append(_violations(orphans, child, F.lit(f"fk:{col}"), F.col(first), F.col(col)))
    return _union(out)


def check_positive_credits(t: Tables) -> DataFrame:
    """Courses whose credits are not above zero."""
    bad = t.course.where(F.col("credits") <= 0)
    return _violations(bad, "course", F.lit("credits_positive"), F.col("course_id"), F.col("credits"))


def check_date_order(t: Tables) -> DataFrame:
    """Terms that do not end strictly after they start."""
    bad = t.semester.where(F.col("end_date") <= F.col("start_date"))
    value = F.concat(F.col("start_date").cast("string"), F.lit("/"), F.col("end_date").cast("string"))
    return _violations(bad, "semester", F.lit("date_check"), F.col("semester_id"), value)


def check_grade_domain(t: Tables) -> DataFrame:
    """Warnings: distinct enrollment rows whose grade is outside the allowed list."""
    bad = (t.enrollment.select("enrollment_id", "student_id", "offering_id", "enrollment_date",
                               "grade", "status")
           .where(F.col("grade").isNotNull() & ~F.upper("grade").isin(GRADES)).distinct())
    return _violations(bad, "enrollment", F.lit("valid_grade"), F.col("enrollment_id"), F.col("grade"))


def check_enum(t: Tables) -> DataFrame:
    """Attendance marks whose status is not Present, Absent or Late (trimmed, any case)."""
    ok = F.lower(F.trim("status")).isin([s.lower() for s in MARK_STATUSES])
    bad = t.attendance.where(F.col("status").isNull() | ~ok)
    return _violations(bad, "attendance", F.lit("enum:status"), F.col("attendance_id"), F.col("status"))


def check_length(t: Tables) -> DataFrame:
    """Text values longer than their declared limit (bytes for the two long-text columns)."""
    out = []
    for table, limits in LENGTH_LIMITS.items():
        df = t[table]
        first = df.columns[0]

        def size(c: str) -> Column:
            return F.octet_length(c) if c in BYTE_LIMITED else F.char_length(c)

        over = reduce(lambda a, b: a | b, [size(c) > n for c, n in limits.items()])
        rows = df.where(over).distinct()
        hits = F.array_compact(F.array(*[
            F.when(size(c) > n, F.struct(F.lit(f"length:{c}").alias("rule"),
                                         size(c).cast("string").alias("value")))
            for c, n in limits.items()]))
        exploded = rows.select(F.col(first).alias("_key"), F.explode(hits).alias("_hit"))
        out.append(_violations(exploded, table, F.col("_hit.rule"), F.col("_key"), F.col("_hit.value")))
    return _union(out)


def _row_rules(table: str) -> list[tuple[str, Column, Column, bool]]:
    """The rules of a table that each row keeps or breaks by itself: name, condition of a breach, value, and whether
    identical repeats of a row count again."""
    def size(c: str) -> Column:
        return F.octet_length(c) if c in BYTE_LIMITED else F.char_length(c)

    rules = [(f"not_null:{c}", F.col(c).isNull(), F.lit(None), False) for c in REQUIRED[table]]
    rules += [(f"length:{c}", size(c) > n, size(c), False) for c, n in LENGTH_LIMITS.get(table, {}).items()]
    if table == "course":
        rules.append(("credits_positive", F.col("credits") <= 0, F.col("credits"), True))
    if table == "semester":
        dates = F.concat(F.col("start_date").cast("string"), F.lit("/"), F.col("end_date").cast("string"))
        rules.append(("date_check", F.col("end_date") <= F.col("start_date"), dates, True))
    if table == "enrollment":
        rules.append(("valid_grade", ~F.upper("grade").isin(GRADES), F.col("grade"), False))
    if table == "attendance":
        known = F.lower(F.trim("status")).isin([s.lower() for s in MARK_STATUSES])
        rules.append(("enum:status", F.col("status").isNull() | ~known, F.col("status"), True))
    return rules


def row_violations(t: Tables, table: str) -> DataFrame:
    """Every breach of a table's row rules, found in one scan: each row yields an array of the rules that it breaks."""
    rules = _row_rules(table)
    broken = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value"), F.lit(again).alias("again")))
        for name, bad, value, again in rules]))
    bad_rows = t[table].where(reduce(lambda a, b: a | b, [F.coalesce(bad, F.lit(False)) for _, bad, _, _ in rules]))
    bad_rows = bad_rows.groupBy(*bad_rows.columns).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    hits = F.flatten(F.transform(broken, lambda hit: F.array_repeat(hit, F.when(hit["again"], F.col("_n")).otherwise(1))))
    found = bad_rows.select(F.col(PRIMARY_KEYS[table]).alias("_key"), F.explode(hits).alias("_hit"))
    return _violations(found, table, F.col("_hit.rule"), F.col("_key"), F.col("_hit.value"))


def quality_scan(t: Tables) -> DataFrame:
    """Every rule over every stored table, with a severity per violation.

    Rules about single rows share one scan per table; those about keys compare rows and need their own.
    """
    rows = _union([*(row_violations(t, table) for table in REQUIRED), check_primary_key(t), check_unique(t),
                   check_unique_composite(t), check_foreign_key(t)])
    severity = F.when(F.col("rule").isin(list(WARNING_RULES)), F.lit("warning")).otherwise(F.lit("error"))
    return rows.withColumn("severity", severity)


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Fill declared defaults for columns the insert omits; an explicit NULL stays NULL."""
    for col, value in DEFAULTS.get(table, {}).items():
        if col not in df.columns:
            df = df.withColumn(col, F.lit(value))
    return df


def enrollment_insert_rows(t: Tables) -> DataFrame:
    """Enrollment requests seen as inserts that omit status, with the default filled in."""
    rows = t.enroll_request.select("request_seq", "student_id", "offering_id")
    return apply_defaults(rows, "enrollment").select("request_seq", "student_id", "offering_id", "status")


def assign_attendance_ids(t: Tables, start: int = 0) -> DataFrame:
    """Dense ids start+1, start+2, ... for the first mark per (enrollment, date), in that order."""
    firsts = (t.attendance.groupBy("enrollment_id", "date")
              .agg(F.min("attendance_id").alias("old_id")))
    return dense_ids(firsts, ["enrollment_id", "date"], out="new_id", start=start,
                     sized_by=t.attendance.select("enrollment_id", "date")) \
        .select("enrollment_id", "date", "old_id", "new_id")


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, CAST({PK} AS VARCHAR) AS row_key, "
    f"CAST(NULL AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM {table}) WHERE {c} IS NULL"
    for table, cols in REQUIRED.items() for PK in [PRIMARY_KEYS[table]] for c in cols])

CHECK_PRIMARY_KEY_SQL = _sql_union([
    f"SELECT '{table}' AS table_name, 'primary_key' AS rule, CAST({PRIMARY_KEYS[table]} AS VARCHAR) AS row_key, "
    f"CAST(count(*) AS VARCHAR) AS value FROM {table} WHERE {PRIMARY_KEYS[table]} IS NOT NULL "
    f"GROUP BY {PRIMARY_KEYS[table]} HAVING count(*) > 1"
    for table in list(REQUIRED) + ["enrollment_audit"]])

CHECK_UNIQUE_SQL = _sql_union([
    f"SELECT '{table}' AS table_name, 'unique:{col}' AS rule, min({PRIMARY_KEYS[table]}) AS row_key, "
    f"lower({col}) AS value FROM {table} WHERE {col} IS NOT NULL GROUP BY lower({col}) "
    f"HAVING count(DISTINCT {PRIMARY_KEYS[table]}) >= 2"
    for table, col in UNIQUE])

CHECK_UNIQUE_COMPOSITE_SQL = _sql_union([
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, "
    f"concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS row_key, "
    f"CAST(count(*) AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM {table}) "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for table, rule, cols in UNIQUE_COMPOSITE])

CHECK_FOREIGN_KEY_SQL = _sql_union([
    f"SELECT DISTINCT '{child}' AS table_name, 'fk:{col}' AS rule, CAST(c.{PRIMARY_KEYS[child]} AS VARCHAR) AS row_key, "
    f"c.{col} AS value FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{col})"
    for child, col, parent, pkey in FOREIGN_KEYS])

CHECK_POSITIVE_CREDITS_SQL = """
SELECT 'course' AS table_name, 'credits_positive' AS rule, course_id AS row_key,
       CAST(credits AS VARCHAR) AS value FROM course WHERE credits <= 0
"""

CHECK_DATE_ORDER_SQL = """
SELECT 'semester' AS table_name, 'date_check' AS rule, semester_id AS row_key,
       strftime(start_date, '%Y-%m-%d') || '/' || strftime(end_date, '%Y-%m-%d') AS value
FROM semester WHERE end_date <= start_date
"""

CHECK_GRADE_DOMAIN_SQL = f"""
SELECT 'enrollment' AS table_name, 'valid_grade' AS rule, enrollment_id AS row_key, grade AS value
FROM (SELECT DISTINCT * FROM enrollment)
WHERE grade IS NOT NULL AND upper(grade) NOT IN ({', '.join(repr(g) for g in GRADES)})
"""

CHECK_ENUM_SQL = """
SELECT 'attendance' AS table_name, 'enum:status' AS rule, CAST(attendance_id AS VARCHAR) AS row_key,
       status AS value
FROM attendance WHERE status IS NULL OR lower(trim(status)) NOT IN ('present', 'absent', 'late')
"""

CHECK_LENGTH_SQL = _sql_union([
    f"SELECT '{table}' AS table_name, 'length:{c}' AS rule, CAST({PRIMARY_KEYS[table]} AS VARCHAR) AS row_key, "
    f"CAST({'octet_length(encode(' + c + '))' if c in BYTE_LIMITED else 'length(' + c + ')'} AS VARCHAR) AS value "
    f"FROM (SELECT DISTINCT * FROM {table}) "
    f"WHERE {'octet_length(encode(' + c + '))' if c in BYTE_LIMITED else 'length(' + c + ')'} > {n}"
    for table, limits in LENGTH_LIMITS.items() for c, n in limits.items()])

QUALITY_SCAN_SQL = "SELECT *, CASE WHEN rule = 'valid_grade' THEN 'warning' ELSE 'error' END AS severity FROM (" + \
    _sql_union([f"SELECT * FROM ({q})" for q in [
        CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_UNIQUE_SQL, CHECK_UNIQUE_COMPOSITE_SQL,
        CHECK_FOREIGN_KEY_SQL, CHECK_POSITIVE_CREDITS_SQL, CHECK_DATE_ORDER_SQL,
        CHECK_GRADE_DOMAIN_SQL, CHECK_ENUM_SQL, CHECK_LENGTH_SQL]]) + ")"

APPLY_DEFAULTS_SQL = """
SELECT request_seq, student_id, offering_id, 'Active' AS status FROM enroll_request
"""

ASSIGN_IDS_SQL = """
SELECT enrollment_id, date, old_id, row_number() OVER (ORDER BY enrollment_id, date) AS new_id
FROM (SELECT enrollment_id, date, min(attendance_id) AS old_id FROM attendance GROUP BY enrollment_id, date)
"""
