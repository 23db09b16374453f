"""Who meets whom: co-enrollment components and contact tracing within a term.

Two students are linked when they have an enrollment in the same section of
the term. The walks run on the (student, section) membership table; no
student-pair table is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.operators.graph import connected_components, hops_from
from deanery.sources.tables import Tables


def term_memberships(t: Tables, term: str) -> DataFrame:
    """(student_id, offering_id) of enrollments, any status, in existing sections of the term."""
    sections = t.course_offering.where(F.col("semester_id") == term).select("offering_id")
    return (t.enrollment.select("student_id", "offering_id")
            .where(F.col("student_id").isNotNull() & F.col("offering_id").isNotNull())
            .join(sections, "offering_id", "left_semi").distinct())


def co_enrollment_components(t: Tables, term: str = "FALL2025") -> DataFrame:
    """Each student of the term with the smallest student id of its component and the component size."""
    return connected_components(term_memberships(t, term), "student_id", "offering_id")


def exposure_contacts(t: Tables, term: str = "FALL2025", max_hops: int = 2) -> DataFrame:
    """Students within ``max_hops`` shared-section links of the term's smallest student id."""
    members = term_memberships(t, term)
    index = members.select("student_id").distinct().orderBy("student_id").limit(1)
    return hops_from(members, "student_id", "offering_id", index, max_hops)
