"""deanery: academic-records analytics on Spark.

Reports, bulk enrollment and grading, audit logging, data-quality rules,
validated loads, timetable and attendance analysis, streams and models over
a registrar's tables (departments, teachers, students, courses, terms,
sections, enrollments, attendance and the enrollment audit log). Every job
is a DataFrame plan over Parquet, so it scales out with the cluster.
"""

__version__ = "0.1.0"
