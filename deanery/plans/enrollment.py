"""Bulk enrollment: decide a whole request table as if each request were a procedure call.

The enroll procedure answers one call at a time: the student must exist, the
section must exist, the pair must not be enrolled already, and the section
must have a free seat (NULL capacity is unlimited). Each success takes a seat
that later calls see. The batch gives the same answers without a loop:

1. Requests are dealt by (student, section) pair, and each pair is looked up
   once: the student and a stored enrollment of the pair. Its first request is
   the candidate for a seat; later requests of the pair are retries.
2. Candidates are counted per section and block of request numbers. A section's
   free seats at the start of a block are its capacity less the stored
   enrollments and the candidates of earlier blocks. Candidate k of the block is
   admitted when k does not exceed them, because seats only ever fill up within
   a batch. So even the most requested section is spread over many tasks.
3. A retry is "already enrolled" when its pair's first request was admitted,
   else the section is still full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deanery.functions.rules import (MSG_ALREADY, MSG_ENROLLED, MSG_FULL, MSG_NO_OFFERING,
                                     MSG_NO_STUDENT, new_enrollment_id)
from deanery.operators.ordering import ordered_positions
from deanery.plans.common import dealt, distinct_rows, section_seats
from deanery.sources.tables import Tables

ENROLLMENT_COLUMNS = ["enrollment_id", "student_id", "offering_id", "enrollment_date", "grade", "status"]
AUDIT_COLUMNS = ["audit_id", "enrollment_id", "student_id", "offering_id", "action_type",
                 "action_date", "changed_by"]
BATCH_DATE = "2025-10-15"
BATCH_TIME = "2025-10-15 00:00:00"
BATCH_ACTOR = "registrar_batch@localhost"
PAIR = "struct(student_id, offering_id) AS _pair"
#: Request numbers in a block, and so the most candidates for one section that a single task puts in order.
REQUESTS_PER_BLOCK = 500_000


def requested_pairs(requests: DataFrame, student: DataFrame, offering: DataFrame, enrollment: DataFrame,
                    seats: DataFrame | None = None) -> DataFrame:
    """_pair, requests, first_seq, first, later: how often each pair was requested, and the answers it got.

    ``requests`` holds request_seq and _pair (student_id, offering_id). A struct equals another with NULL in
    the same place, so pairs without a student or section get their answer like all others.
    """
    students = (student.select("student_id").where(F.col("student_id").isNotNull()).distinct()
                .withColumn("_student", F.lit(True)))
    stored = (enrollment.where(F.col("student_id").isNotNull() & F.col("offering_id").isNotNull())
              .selectExpr(PAIR).distinct().withColumn("_stored", F.lit(True)))
    looked = (requests.groupBy("_pair").agg(F.min("request_seq").alias("first_seq"), F.count(F.lit(1)).alias("requests"))
              .join(stored, "_pair", "left")
              .select(F.col("_pair.student_id").alias("student_id"), F.col("_pair.offering_id").alias("offering_id"),
                      "first_seq", "requests", "_stored")
              .join(students, "student_id", "left")
              .withColumn("_block", F.expr(f"struct(offering_id, first_seq - pmod(first_seq, {REQUESTS_PER_BLOCK}) AS start)"))
              .withColumn("_candidate", (F.col("_student").isNotNull() & F.col("_stored").isNull()).cast("int")))

    earlier = Window.partitionBy("offering_id").orderBy("_block.start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (looked.groupBy("_block").agg(F.sum("_candidate").alias("_n")).withColumn("offering_id", F.col("_block.offering_id"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    sections = offering.select("offering_id", "max_capacity", F.lit(True).alias("_offering"))
    free = (blocks.join(sections, "offering_id", "left")
            .join(section_seats(enrollment) if seats is None else seats, "offering_id", "left")
            .select("_block", "_offering",
                    (F.col("max_capacity") - F.coalesce("seats", F.lit(0)) - F.col("_before")).alias("_free")))

    in_turn = Window.partitionBy("_block").orderBy("first_seq").rowsBetween(Window.unboundedPreceding, 0)
    answered = looked.withColumn("_k", F.sum("_candidate").over(in_turn)).join(free, "_block")
    refused = (F.when(F.col("_student").isNull(), F.lit(MSG_NO_STUDENT))
               .when(F.col("_offering").isNull(), F.lit(MSG_NO_OFFERING))
               .when(F.col("_stored").isNotNull(), F.lit(MSG_ALREADY))
               .when(F.col("_k") > F.col("_free"), F.lit(MSG_FULL)))
    return answered.select(F.expr(PAIR), "requests", "first_seq", F.coalesce(refused, F.lit(MSG_ENROLLED)).alias("first"),
                           F.coalesce(refused, F.lit(MSG_ALREADY)).alias("later"))


def requests_by_pair(requests: DataFrame) -> DataFrame:
    """request_seq and _pair, with all requests of a pair in one partition."""
    return dealt(requests.selectExpr("request_seq", PAIR), "_pair")


def decide_enrollments(requests: DataFrame, student: DataFrame, offering: DataFrame,
                       enrollment: DataFrame, seats: DataFrame | None = None) -> DataFrame:
    """request_seq, student_id, offering_id, result for every request.

    ``seats`` (offering_id, seats) overrides the stored seat counts, for
    callers that keep them as state between batches.
    """
    asked = requests_by_pair(requests)
    answers = requested_pairs(asked, student, offering, enrollment, seats)
    return asked.join(answers, "_pair").select(
        "request_seq", "_pair.student_id", "_pair.offering_id",
        F.when(F.col("request_seq") == F.col("first_seq"), F.col("first")).otherwise(F.col("later")).alias("result"))


def enroll_outcomes(t: Tables) -> DataFrame:
    """The enroll procedure's answer to every request of the request table."""
    return decide_enrollments(t.enroll_request, t.student, t.course_offering, t.enrollment)


def admitted_rows(outcomes: DataFrame, as_of: str = BATCH_DATE) -> DataFrame:
    """New enrollment rows for the successful requests: new id, batch date, no grade, Active."""
    return (outcomes.where(F.col("result") == MSG_ENROLLED)
            .select(new_enrollment_id(F.col("request_seq")).alias("enrollment_id"),
                    "student_id", "offering_id",
                    F.lit(as_of).cast("date").alias("enrollment_date"),
                    F.lit(None).cast("string").alias("grade"),
                    F.lit("Active").alias("status")))


def enroll_apply(t: Tables, as_of: str = BATCH_DATE, outcomes: DataFrame | None = None) -> DataFrame:
    """The enrollment table after the batch: stored rows once, plus the admitted requests."""
    outcomes = enroll_outcomes(t) if outcomes is None else outcomes
    stored = distinct_rows(t.enrollment.select(*ENROLLMENT_COLUMNS))
    return stored.unionByName(admitted_rows(outcomes, as_of))


def max_audit_id(audit: DataFrame) -> int:
    """The largest stored audit id (0 for an empty log); one scalar aggregate."""
    value = audit.agg(F.max("audit_id")).first()[0]
    return int(value or 0)


def audit_rows(changed: DataFrame, action: str, order_by: str, start: int,
               as_of: str = BATCH_TIME, actor: str = BATCH_ACTOR,
               sized_by: DataFrame | None = None) -> DataFrame:
    """Audit log rows for changed enrollments, ids continuing densely after ``start``.

    ``sized_by`` is a cheap table of about the same size, from which the number of ranges follows.
    """
    keep = ["enrollment_id", "student_id", "offering_id"]
    rows = changed.select(*dict.fromkeys([order_by, *keep]))
    numbered = ordered_positions(rows, [order_by], (), out="audit_id", start=start, sized_by=sized_by)
    return numbered.select("audit_id", "enrollment_id", "student_id", "offering_id",
                           F.lit(action).alias("action_type"),
                           F.lit(as_of).cast("timestamp_ntz").alias("action_date"),
                           F.lit(actor).alias("changed_by"))


def audit_inserts(t: Tables, as_of: str = BATCH_TIME, actor: str = BATCH_ACTOR,
                  outcomes: DataFrame | None = None) -> DataFrame:
    """One INSERT audit row per enrollment the request batch adds, in enrollment_id order."""
    outcomes = enroll_outcomes(t) if outcomes is None else outcomes
    added = admitted_rows(outcomes)
    keys = t.enroll_request.select(new_enrollment_id(F.col("request_seq")).alias("enrollment_id"))
    return audit_rows(added, "INSERT", "enrollment_id", max_audit_id(t.enrollment_audit), as_of, actor,
                      sized_by=keys)


def capacity_demand(t: Tables) -> DataFrame:
    """Per requested section: requests, admitted, turned away as full, and distinct students turned away.

    All requests of a pair that was turned away found the section full, so the pairs' answers tell everything.
    """
    pairs = requested_pairs(requests_by_pair(t.enroll_request), t.student, t.course_offering, t.enrollment)
    full = F.col("first") == MSG_FULL
    return (pairs.where(~F.col("first").isin(MSG_NO_STUDENT, MSG_NO_OFFERING))
            .groupBy(F.col("_pair.offering_id").alias("offering_id")).agg(
                F.sum("requests").alias("requests"),
                F.count(F.when(F.col("first") == MSG_ENROLLED, 1)).alias("admitted"),
                F.coalesce(F.sum(F.when(full, F.col("requests"))), F.lit(0)).alias("rejected_full"),
                F.count(F.when(full, 1)).alias("rejected_students")))


def offering_waitlist(t: Tables, outcomes: DataFrame | None = None) -> DataFrame:
    """Students turned away by a full section, in the order they first asked, per section.

    offering_id, position (1, 2, ...), student_id, request_seq (the student's
    first turned-away request). When seats free up, the section offers them
    in position order. The most requested section holds most of the queue, so
    positions come from the skew-safe ordered numbering.
    """
    outcomes = enroll_outcomes(t) if outcomes is None else outcomes
    turned_away = (outcomes.where(F.col("result") == MSG_FULL)
                   .groupBy("offering_id", "student_id").agg(F.min("request_seq").alias("request_seq")))
    numbered = ordered_positions(turned_away, ["request_seq"], ["offering_id"], out="position",
                                 sized_by=t.enroll_request.select("offering_id", "request_seq"))
    return numbered.select("offering_id", F.col("position").cast("int").alias("position"),
                           "student_id", "request_seq")


def seat_availability(t: Tables, outcomes: DataFrame | None = None) -> DataFrame:
    """Seats taken and left in each existing section named by a request, after the batch."""
    outcomes = enroll_outcomes(t) if outcomes is None else outcomes
    named = outcomes.where(F.col("result") != MSG_NO_OFFERING).select("offering_id").distinct()
    gained = outcomes.where(F.col("result") == MSG_ENROLLED).groupBy("offering_id") \
        .agg(F.count(F.lit(1)).alias("gained"))
    return (named.join(t.course_offering.select("offering_id", "max_capacity"), "offering_id")
            .join(section_seats(t.enrollment), "offering_id", "left")
            .join(gained, "offering_id", "left")
            .select("offering_id", "max_capacity",
                    (F.coalesce("seats", F.lit(0)) + F.coalesce("gained", F.lit(0))).cast("long")
                    .alias("seats_taken"))
            .withColumn("seats_left", (F.col("max_capacity") - F.col("seats_taken")).cast("long")))


_DECIDE_SQL = """
WITH req AS (SELECT request_seq, student_id, offering_id FROM enroll_request),
st AS (SELECT DISTINCT student_id FROM student WHERE student_id IS NOT NULL),
seats AS (SELECT offering_id, count(DISTINCT enrollment_id) AS seats FROM enrollment GROUP BY offering_id),
sec AS (SELECT co.offering_id, co.max_capacity, coalesce(s.seats, 0) AS stored_seats
        FROM course_offering co LEFT JOIN seats s ON co.offering_id = s.offering_id),
pairs AS (SELECT DISTINCT student_id, offering_id FROM enrollment),
looked AS (
  SELECT r.*, st.student_id IS NOT NULL AS has_student, sec.offering_id IS NOT NULL AS has_offering,
         p.student_id IS NOT NULL AS stored, sec.max_capacity, sec.stored_seats
  FROM req r LEFT JOIN st ON r.student_id = st.student_id
  LEFT JOIN sec ON r.offering_id = sec.offering_id
  LEFT JOIN pairs p ON r.student_id = p.student_id AND r.offering_id = p.offering_id),
firsts AS (
  SELECT student_id, offering_id, min(request_seq) AS first_seq, any_value(max_capacity) AS cap,
         any_value(stored_seats) AS stored_seats
  FROM looked WHERE has_student AND has_offering AND NOT stored GROUP BY student_id, offering_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY offering_id ORDER BY first_seq) AS k FROM firsts),
adm AS (SELECT student_id, offering_id, first_seq, (cap IS NULL OR stored_seats + k <= cap) AS admitted FROM ranked)
SELECT l.request_seq, l.student_id, l.offering_id,
  CASE WHEN NOT l.has_student THEN 'Error: Student does not exist'
       WHEN NOT l.has_offering THEN 'Error: Course offering does not exist'
       WHEN l.stored THEN 'Error: Student already enrolled in this course'
       WHEN l.request_seq = a.first_seq THEN
         CASE WHEN a.admitted THEN 'Success: Student enrolled successfully'
              ELSE 'Error: Course has reached maximum capacity' END
       WHEN a.admitted THEN 'Error: Student already enrolled in this course'
       ELSE 'Error: Course has reached maximum capacity' END AS result
FROM looked l LEFT JOIN adm a ON l.student_id = a.student_id AND l.offering_id = a.offering_id
"""

ENROLL_OUTCOMES_SQL = _DECIDE_SQL

ENROLL_APPLY_SQL = f"""
WITH o AS ({_DECIDE_SQL})
SELECT DISTINCT enrollment_id, student_id, offering_id, enrollment_date, grade, status FROM enrollment
UNION ALL
SELECT 'ENR' || lpad(CAST(request_seq AS VARCHAR), 12, '0'), student_id, offering_id,
       DATE '2025-10-15', CAST(NULL AS VARCHAR), 'Active'
FROM o WHERE result = 'Success: Student enrolled successfully'
"""

AUDIT_INSERTS_SQL = f"""
WITH o AS ({_DECIDE_SQL}),
added AS (SELECT 'ENR' || lpad(CAST(request_seq AS VARCHAR), 12, '0') AS enrollment_id, student_id, offering_id
          FROM o WHERE result = 'Success: Student enrolled successfully')
SELECT (SELECT coalesce(max(audit_id), 0) FROM enrollment_audit)
         + row_number() OVER (ORDER BY enrollment_id) AS audit_id,
       enrollment_id, student_id, offering_id, 'INSERT' AS action_type,
       TIMESTAMP '2025-10-15 00:00:00' AS action_date, 'registrar_batch@localhost' AS changed_by
FROM added
"""

CAPACITY_DEMAND_SQL = f"""
WITH o AS ({_DECIDE_SQL}),
real AS (SELECT * FROM o WHERE result NOT IN ('Error: Student does not exist', 'Error: Course offering does not exist')),
pp AS (SELECT offering_id, student_id,
              count(*) AS n,
              count(*) FILTER (WHERE result = 'Success: Student enrolled successfully') AS ok,
              count(*) FILTER (WHERE result = 'Error: Course has reached maximum capacity') AS nfull
       FROM real GROUP BY offering_id, student_id)
SELECT offering_id, sum(n)::BIGINT AS requests, sum(ok)::BIGINT AS admitted, sum(nfull)::BIGINT AS rejected_full,
       count(*) FILTER (WHERE nfull > 0 AND ok = 0)::BIGINT AS rejected_students
FROM pp GROUP BY offering_id
"""

OFFERING_WAITLIST_SQL = f"""
WITH o AS ({_DECIDE_SQL}),
away AS (SELECT offering_id, student_id, min(request_seq) AS request_seq FROM o
         WHERE result = 'Error: Course has reached maximum capacity' GROUP BY offering_id, student_id)
SELECT offering_id, (row_number() OVER (PARTITION BY offering_id ORDER BY request_seq))::INTEGER AS position,
       student_id, request_seq
FROM away
"""

SEAT_AVAILABILITY_SQL = f"""
WITH o AS ({_DECIDE_SQL}),
named AS (SELECT DISTINCT o.offering_id FROM o JOIN course_offering co ON o.offering_id = co.offering_id),
seats AS (SELECT offering_id, count(DISTINCT enrollment_id) AS seats FROM enrollment GROUP BY offering_id),
gained AS (SELECT offering_id, count(*) AS g FROM o WHERE result = 'Success: Student enrolled successfully' GROUP BY offering_id)
SELECT n.offering_id, co.max_capacity,
       (coalesce(s.seats, 0) + coalesce(g.g, 0))::BIGINT AS seats_taken,
       (co.max_capacity - (coalesce(s.seats, 0) + coalesce(g.g, 0)))::BIGINT AS seats_left
FROM named n JOIN course_offering co ON n.offering_id = co.offering_id
LEFT JOIN seats s ON n.offering_id = s.offering_id
LEFT JOIN gained g ON n.offering_id = g.offering_id
"""
