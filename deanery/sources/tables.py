"""Declared schemas of the registrar tables and typed reads of their Parquet extracts.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). Reads always apply the declared schema, so a drifted extract fails
loudly instead of changing types under a job, and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "department": _schema(("dept_id", S), ("dept_name", S), ("hod_name", S),
                          ("office_location", S), ("contact_phone", S), ("established_date", D)),
    "semester": _schema(("semester_id", S), ("semester_name", S), ("start_date", D), ("end_date", D)),
    "course": _schema(("course_id", S), ("course_title", S), ("dept_id", S), ("credits", I),
                      ("description", S)),
    "faculty": _schema(("faculty_id", S), ("first_name", S), ("last_name", S), ("dept_id", S),
                       ("email", S), ("phone", S), ("hire_date", D), ("specialization", S)),
    "student": _schema(("student_id", S), ("first_name", S), ("last_name", S), ("dept_id", S),
                       ("email", S), ("phone", S), ("dob", D), ("address", S), ("enrollment_date", D)),
    "course_offering": _schema(("offering_id", S), ("course_id", S), ("semester_id", S),
                               ("faculty_id", S), ("classroom", S), ("schedule", S),
                               ("max_capacity", I)),
    "enrollment": _schema(("enrollment_id", S), ("student_id", S), ("offering_id", S),
                          ("enrollment_date", D), ("grade", S), ("status", S)),
    "attendance": _schema(("attendance_id", L), ("enrollment_id", S), ("date", D), ("status", S),
                          ("recorded_at", TS)),
    "enrollment_audit": _schema(("audit_id", L), ("enrollment_id", S), ("student_id", S),
                                ("offering_id", S), ("action_type", S), ("action_date", TS),
                                ("changed_by", S)),
    "enroll_request": _schema(("request_seq", L), ("student_id", S), ("offering_id", S),
                              ("requested_at", TS)),
    "grade_request": _schema(("request_seq", L), ("enrollment_id", S), ("grade", S),
                             ("requested_at", TS)),
    "student_change": _schema(("change_seq", L), ("student_id", S), ("first_name", S),
                              ("last_name", S), ("dept_id", S), ("email", S), ("phone", S),
                              ("address", S), ("changed_at", TS)),
    "grade_posting": _schema(("posting_id", L), ("enrollment_id", S), ("grade", S), ("requested_at", TS),
                             ("audit_id", L)),
    "classroom": _schema(("classroom", S), ("seats", I)),
}

# Primary key of each stored table (its first column).
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Parents first, the order in which a full load validates tables.
LOAD_ORDER = ["department", "semester", "course", "faculty", "student", "course_offering",
              "enrollment", "attendance", "enrollment_audit"]


# Columns filled in when an insert omits them (never when it sends NULL).
DEFAULTS = {"enrollment": {"status": "Active"}}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def conform(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame | None]:
    """``raw`` converted to the declared schema, and the rows with a value that does not convert.

    The latter keep their columns as they came and gain ``rule``, naming the first such column. They are
    None where every column already has its declared type. A missing column holds its declared default, or NULL.
    """
    fields = SCHEMAS[name].fields
    present = {c.lower(): c for c in raw.columns}
    typed = {f.name: F.col(present[f.name]).try_cast(f.dataType) if f.name in present else F.lit(DEFAULTS.get(name, {}).get(f.name)).cast(f.dataType)
             for f in fields}
    changed = [f.name for f in fields if f.name in present and raw.schema[present[f.name]].dataType != f.dataType]
    columns = [typed[f.name].alias(f.name) for f in fields]
    if not changed:
        return raw.select(*columns), None
    rule = F.coalesce(*[F.when(F.col(present[c]).isNotNull() & typed[c].isNull(), F.lit(f"type:{c}")) for c in changed])
    return raw.where(rule.isNull()).select(*columns), raw.withColumn("rule", rule).where("rule IS NOT NULL")


class Tables:
    """Lazy, typed access to the tables under one folder: ``tables.enrollment``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None,
                 read: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._read = read or (lambda name: read_table(spark, root, name))
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy that serves the given frames in place of the stored ones."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self._read)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A DataFrame of one table built from literal rows, with the declared schema."""
    return spark.createDataFrame(rows, SCHEMAS[name])
