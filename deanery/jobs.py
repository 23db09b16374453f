"""Every job as a function of (spark, folder): the command-line and scheduling surface.

Each function reads the registrar tables under ``folder`` (one Parquet file
or folder per table, named after the table) and returns the job's result as
a DataFrame. Jobs with side effects (batches, loads, streams) keep their
tables in a store under the cluster's shared checkpoint folder; see
``deanery.sources.store``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deanery.plans import (academics, append, attendance, audit, batches, enrollment, grades, loads, models, network,
                           purge, quality, reports, sketches, students, timetable)
from deanery.sources.tables import Tables
from deanery.streaming import activity as activity_streams
from deanery.streaming import requests as request_streams

Job = Callable[[SparkSession, str], DataFrame]


def on_folder(plan: Callable[[Tables], DataFrame]) -> Job:
    """Turn a plan over tables into a job over a folder of extracts."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return plan(Tables(spark, folder))
    job.__name__ = plan.__name__
    job.__qualname__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


# Standing reports and views.
active_enrollments = on_folder(reports.active_enrollments)
faculty_per_department = on_folder(reports.faculty_per_department)
course_popularity = on_folder(reports.course_popularity)
faculty_workload = on_folder(reports.faculty_workload)
student_directory = on_folder(reports.student_directory)
faculty_directory = on_folder(reports.faculty_directory)
student_course_detail = on_folder(reports.student_course_detail)
department_summary = on_folder(reports.department_summary)
department_term_summary = on_folder(reports.department_term_summary)

# Table rules.
check_not_null = on_folder(quality.check_not_null)
check_primary_key = on_folder(quality.check_primary_key)
check_unique = on_folder(quality.check_unique)
check_unique_composite = on_folder(quality.check_unique_composite)
check_foreign_key = on_folder(quality.check_foreign_key)
check_positive_credits = on_folder(quality.check_positive_credits)
check_date_order = on_folder(quality.check_date_order)
check_grade_domain = on_folder(quality.check_grade_domain)
check_enum = on_folder(quality.check_enum)
check_length = on_folder(quality.check_length)
apply_defaults = on_folder(quality.enrollment_insert_rows)
assign_ids = on_folder(quality.assign_attendance_ids)

# Bulk writes, computed without side effects.
enroll_outcomes = on_folder(enrollment.enroll_outcomes)
enroll_apply = batches.enroll_apply
audit_inserts = batches.audit_inserts
capacity_demand = on_folder(enrollment.capacity_demand)
offering_waitlist = on_folder(enrollment.offering_waitlist)
grade_outcomes = on_folder(grades.grade_outcomes)
grade_apply = batches.grade_apply
audit_updates = batches.audit_updates
delete_restricted = batches.dropped_enrollment_purge
audit_deletes = batches.audit_deletes
student_insert_gate = on_folder(students.student_insert_gate)
student_update_gate = on_folder(students.student_update_gate)
student_department_moves = on_folder(students.student_department_moves)
possible_duplicate_students = on_folder(students.possible_duplicate_students)

# Analytics.
grade_distribution = on_folder(grades.grade_distribution)
offering_fill_rate = on_folder(academics.offering_fill_rate)
enrollment_by_term = on_folder(academics.enrollment_by_term)
course_term_trend = on_folder(academics.course_term_trend)
top_courses_per_department = on_folder(academics.top_courses_per_department)
course_retakes = on_folder(academics.course_retakes)
student_term_load = on_folder(academics.student_term_load)
unoffered_courses = on_folder(academics.unoffered_courses)
idle_faculty = on_folder(academics.idle_faculty)
unenrolled_students = on_folder(academics.unenrolled_students)
section_size_stats = on_folder(academics.section_size_stats)
cohort_retention = on_folder(academics.cohort_retention)
student_term_gpa = on_folder(academics.student_term_gpa)
student_cumulative_gpa = on_folder(academics.student_cumulative_gpa)
student_transcript = on_folder(academics.student_transcript)
credits_earned = on_folder(academics.credits_earned)
faculty_grade_average = on_folder(academics.faculty_grade_average)
registration_rush_profile = on_folder(academics.registration_rush_profile)
attendance_rate_enrollment = on_folder(attendance.attendance_rate_enrollment)
attendance_rate_offering = on_folder(attendance.attendance_rate_offering)
chronic_absence = on_folder(attendance.chronic_absence)
longest_absence_streak = on_folder(attendance.longest_absence_streak)
attendance_daily_counts = on_folder(attendance.attendance_daily_counts)
attendance_lateness_profile = on_folder(attendance.attendance_lateness_profile)
audit_activity = on_folder(audit.audit_activity)
enrollment_state_as_of = on_folder(audit.enrollment_state_as_of)
audit_reconcile = on_folder(audit.audit_reconcile)
grade_change_history = on_folder(audit.grade_change_history)
grade_change_detail = on_folder(audit.grade_change_detail)
unexplained_grades = on_folder(audit.unexplained_grades)
classroom_conflicts = on_folder(timetable.classroom_conflicts)
faculty_timetable_clash = on_folder(timetable.faculty_timetable_clash)
student_timetable_clash = on_folder(timetable.student_timetable_clash)
undersized_classrooms = on_folder(timetable.undersized_classrooms)

# Graphs, sketches and models.
co_enrollment_components = on_folder(network.co_enrollment_components)
exposure_contacts = on_folder(network.exposure_contacts)
approx_distinct_students_per_course = on_folder(sketches.approx_distinct_students_per_course)
approx_section_size_quantiles = on_folder(sketches.approx_section_size_quantiles)
heavy_requested_offerings = on_folder(sketches.heavy_requested_offerings)
withdrawal_risk_model = on_folder(models.withdrawal_risk_model)
grade_prediction = on_folder(models.grade_prediction)
course_recommendation = on_folder(models.course_recommendation)
student_segments = on_folder(models.student_segments)

# Jobs with side effects: they publish tables in a store under the shared checkpoint folder.
enroll_batch = batches.enroll_batch
grade_batch = batches.grade_batch
registrar_daily_run = batches.registrar_daily_run
dropped_enrollment_purge = batches.dropped_enrollment_purge
quality_scan = batches.quality_scan
student_upsert = batches.student_upsert
student_versions = batches.student_versions
load_records = loads.load_records
offering_load = loads.offering_load
student_intake = loads.student_intake
enrollment_load = loads.enrollment_load
staff_load = loads.staff_load
extract_append = append.extract_append
attendance_ingest = loads.attendance_ingest
enroll_request_stream = request_streams.enroll_request_stream
seat_availability_stream = request_streams.seat_availability_stream
grade_request_stream = request_streams.grade_request_stream
attendance_stream = activity_streams.attendance_stream
audit_activity_stream = activity_streams.audit_activity_stream
