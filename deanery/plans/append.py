"""Adding a second registrar extract, still text, to the stored sections and enrollments.

Every line is judged in the order of the file, sections before enrollments: values must be there and
convert, references must be known, and no stored row or earlier accepted line may hold the line's keys.
Accepted lines are appended in their declared types with an INSERT audit row per enrollment; the others
are set aside with the reason. All of it becomes visible together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.functions.rules import canonical_enrollment_status
from deanery.operators.unique import first_come
from deanery.plans.enrollment import BATCH_ACTOR, BATCH_TIME, audit_rows, max_audit_id
from deanery.plans.loads import bad_grades, first_failure, with_parent
from deanery.sources.store import TableStore, store_for
from deanery.sources.tables import SCHEMAS, Tables, table_path

MISSING, BAD, UNKNOWN, DUPLICATE, ACCEPTED = "missing value", "bad value", "unknown reference", "duplicate", "accepted"


def written_date(text: Column) -> Column:
    """The real date that ``text`` writes as YYYY-MM-DD, spaces around it aside; else NULL."""
    return F.when(F.rlike(F.trim(text), F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), F.trim(text).try_cast("date"))


def written_int(text: Column) -> Column:
    """The 32-bit whole number that ``text`` writes in digits, spaces around it aside; else NULL."""
    return F.when(F.rlike(F.trim(text), F.lit(r"^-?[0-9]+\z")), F.trim(text).try_cast("int"))


def _with_stored(lines: DataFrame, stored: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """``lines`` with ``flag``: True where a stored row holds the same ``keys``, else NULL."""
    return lines.join(stored.select(*keys).dropna().distinct().withColumn(flag, F.lit(True)), keys, "left")


def _judged(lines: DataFrame, checks: list[tuple[str, Column]], unique: dict[str, list[str]]) -> DataFrame:
    """``lines`` with ``result``, the first check that a line fails, after which its keys are taken in line order."""
    failed = lines.withColumn("_failed", first_failure(checks))
    settled = first_come(failed, ["line_id"], unique, F.col("_failed").isNull())
    lost = F.when(F.col("lost").isNotNull(), F.lit(DUPLICATE))
    return settled.withColumn("result", F.coalesce("_failed", lost, F.lit(ACCEPTED)))


def judge_sections(lines: DataFrame, t: Tables) -> DataFrame:
    """The lines of a section extract with ``capacity`` as a number and ``result``."""
    triple = ["course_id", "semester_id", "faculty_id"]
    rows = lines.withColumn("capacity", written_int(F.col("max_capacity")))
    for key, parent in zip(triple, ("course", "semester", "faculty")):
        rows = with_parent(rows, key, t[parent], key, f"_{parent}")
    rows = _with_stored(_with_stored(rows, t.course_offering, ["offering_id"], "_id"), t.course_offering, triple, "_triple")
    present = F.col("offering_id").isNotNull()
    for key in triple:
        present &= F.col(key).isNotNull()
    return _judged(rows, [
        (MISSING, present), (BAD, F.col("max_capacity").isNull() | F.col("capacity").isNotNull()),
        (UNKNOWN, F.col("_course") & F.col("_semester") & F.col("_faculty")),
        (DUPLICATE, F.col("_id").isNull() & F.col("_triple").isNull())], {"id": ["offering_id"], "triple": triple})


def judge_enrollments(lines: DataFrame, student: DataFrame, offering: DataFrame, enrollment: DataFrame) -> DataFrame:
    """The lines of an enrollment extract with ``day``, the date they write, and ``result``."""
    pair = ["student_id", "offering_id"]
    rows = with_parent(lines.withColumn("day", written_date(F.col("enrollment_date"))), "student_id", student, "student_id", "_student")
    rows = with_parent(rows, "offering_id", offering, "offering_id", "_offering")
    rows = _with_stored(_with_stored(rows, enrollment, ["enrollment_id"], "_id"), enrollment, pair, "_pair")
    return _judged(rows, [
        (MISSING, F.col("enrollment_id").isNotNull() & F.col("student_id").isNotNull() & F.col("offering_id").isNotNull()
         & F.col("enrollment_date").isNotNull()),
        (BAD, F.col("day").isNotNull()), (UNKNOWN, F.col("_student") & F.col("_offering")),
        (DUPLICATE, F.col("_id").isNull() & F.col("_pair").isNull())], {"id": ["enrollment_id"], "pair": pair})


def append_extract(store: TableStore, batch_id: str, sections: DataFrame, enrollments: DataFrame,
                   as_of: str = BATCH_TIME, actor: str = BATCH_ACTOR) -> DataFrame:
    """Add an extract to the store's tables once; returns source, line_id and result of every line."""
    def staged(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = store.stage(batch_id, name, df)
        return path, store.spark.read.schema(df.schema).parquet(path)

    if not store.committed(batch_id):
        t = Tables(store.spark, store.source or store.root, read=store.read)
        extract = sections.columns
        section_path, judged = staged("judged_sections", judge_sections(sections, t).select(*extract, "capacity", "result"))
        offering_path, offering = staged("course_offering", judged.where(F.col("result") == ACCEPTED).select(
            *[F.col("capacity").alias(c) if c == "max_capacity" else F.col(c) for c in SCHEMAS["course_offering"].fieldNames()]))
        offerings = t.course_offering.select("offering_id").unionByName(offering.select("offering_id"))
        extract = enrollments.columns
        line_path, lines = staged("judged_enrollments", judge_enrollments(
            enrollments, t.student, offerings, t.enrollment).select(*extract, "day", "result"))
        enrollment_path, added = staged("enrollment", lines.where(F.col("result") == ACCEPTED).select(
            "enrollment_id", "student_id", "offering_id", F.col("day").alias("enrollment_date"), "grade",
            canonical_enrollment_status(F.col("status")).alias("status")))
        audit = store.stage(batch_id, "enrollment_audit", audit_rows(
            added, "INSERT", "enrollment_id", max_audit_id(t.enrollment_audit), as_of, actor))
        store.publish(batch_id, append={"course_offering": offering_path, "enrollment": enrollment_path, "enrollment_audit": audit},
                      replace={f"lines.course_offering.{batch_id}": section_path, f"lines.enrollment.{batch_id}": line_path,
                               f"enrollment_audit.{batch_id}": audit,
                               f"warnings.enrollment.{batch_id}": store.stage(batch_id, "warnings_enrollment", bad_grades(added))})
    parts = [store.read(f"lines.{table}.{batch_id}", None).select(F.lit(source).alias("source"), "line_id", "result")
             for source, table in (("offering", "course_offering"), ("enrollment", "enrollment"))]
    return parts[0].unionByName(parts[1])


def quarantined_lines(store: TableStore, batch_id: str, table: str) -> DataFrame:
    """The lines of an extract of ``table`` that were not accepted, as they came, with the reason."""
    lines = store.read(f"lines.{table}.{batch_id}", None).where(F.col("result") != ACCEPTED)
    return lines.drop("capacity", "day")


def extract_append(spark: SparkSession, folder: str) -> DataFrame:
    """Add the folder's second extract to its sections and enrollments; returns what became of every line."""
    sections, enrollments = (spark.read.parquet(table_path(folder, f"{name}_extract")) for name in ("offering", "enrollment"))
    return append_extract(store_for(spark, "extract_append", folder), "extract", sections, enrollments)
