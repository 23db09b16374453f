"""Approximate distinct counts, quantiles and heavy hitters with bounded error.

Distinct students per course are counted with mergeable theta sketches: one
sketch per section is built map-side, sketches are unioned per course, and
only sketches cross the network. A theta sketch holds every value until it
is full, so small courses come out exact. Section-size quantiles use
``percentile_approx``; the heavy-hitter counts come from a grouped count
that combines map-side, which is exact and as cheap as a sketch when
sections are far fewer than requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.plans.common import section_seats
from deanery.sources.tables import Tables

# log2 of the values a sketch holds: exact up to 16,384, then a relative standard error of 1 / 2^(14/2) = 0.8%.
SKETCH_LG_K = 14


def approx_distinct_students_per_course(t: Tables) -> DataFrame:
    """course_id, students_est: distinct students ever enrolled in any section of the course."""
    per_section = (t.enrollment.where(F.col("offering_id").isNotNull()).groupBy("offering_id")
                   .agg(F.theta_sketch_agg("student_id", SKETCH_LG_K).alias("sketch")))
    return (per_section.join(t.course_offering.select("offering_id", "course_id"), "offering_id")
            .groupBy("course_id").agg(F.theta_union_agg("sketch", SKETCH_LG_K).alias("sketch"))
            .select("course_id", F.theta_sketch_estimate("sketch").cast("double").alias("students_est")))


APPROX_DISTINCT_STUDENTS_EXACT_SQL = """
SELECT co.course_id, count(DISTINCT e.student_id)::DOUBLE AS students
FROM enrollment e JOIN course_offering co ON e.offering_id = co.offering_id GROUP BY co.course_id
"""


def approx_section_size_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """dept_id, sections, p50, p90 of section sizes (sections of existing courses, empty ones as 0)."""
    sizes = (t.course_offering.select("offering_id", "course_id")
             .join(t.course.select("course_id", "dept_id"), "course_id")
             .join(section_seats(t.enrollment), "offering_id", "left")
             .select("dept_id", F.coalesce("seats", F.lit(0)).cast("long").alias("size")))
    q = sizes.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("sections"),
        F.percentile_approx("size", [0.5, 0.9], accuracy).alias("q"))
    return q.select("dept_id", "sections", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"))


SECTION_SIZES_SQL = """
SELECT c.dept_id, co.offering_id, count(DISTINCT e.enrollment_id) AS size
FROM course_offering co JOIN course c ON co.course_id = c.course_id
LEFT JOIN enrollment e ON e.offering_id = co.offering_id
GROUP BY c.dept_id, co.offering_id
"""


def heavy_requested_offerings(t: Tables, share: float = 0.01) -> DataFrame:
    """Sections named by at least ``share`` of all requests, with their request counts."""
    r = t.enroll_request.select("offering_id")
    total = r.agg(F.count(F.lit(1))).first()[0]
    counts = (r.where(F.col("offering_id").isNotNull()).groupBy("offering_id")
              .agg(F.count(F.lit(1)).cast("double").alias("requests_est")))
    return counts.where(F.col("requests_est") >= F.lit(share * total))


HEAVY_REQUESTED_EXACT_SQL = """
SELECT offering_id, count(*)::DOUBLE AS requests, (SELECT count(*) FROM enroll_request) AS total
FROM enroll_request WHERE offering_id IS NOT NULL GROUP BY offering_id
"""
