"""Learned models over enrollments: withdrawal risk, grade points, course suggestions, student segments.

Features describe an enrollment without its own grade or status:

* its accepted attendance marks (count, absent and late shares, and the
  marks in the first two weeks of the term);
* the student's results in earlier terms only (credit-weighted GPA,
  withdrawal share, number of graded enrollments), found with a window over
  the student's per-term totals, one row per term;
* the section and course (credits, size against capacity, term season).

Models are Spark ML pipelines, trained on past terms that start before a
cut-off date and scored on the later past terms.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deanery.functions.rules import grade_points
from deanery.operators.ordering import dense_ids
from deanery.plans.common import accepted_marks, dealt, distinct_rows, mark_counts, section_seats
from deanery.sources.tables import Tables

AS_OF = "2025-10-15"
SPLIT = "2024-08-01"
#: How many similar courses each taken course speaks for: the k of the nearest-neighbour model.
NEIGHBOURS = 50

FEATURES = ["marks", "absent_share", "late_share", "early_marks", "early_absent_share",
            "prior_gpa", "prior_has_gpa", "prior_w_share", "prior_graded", "prior_terms",
            "credits", "fill", "season_fall", "season_spring", "enroll_lag_days"]


def enrollment_features(t: Tables) -> DataFrame:
    """One row per distinct enrollment of an existing section and term, with features and targets."""
    e = distinct_rows(t.enrollment, "enrollment_id", "student_id", "offering_id", "enrollment_date", "grade")
    sec = (t.course_offering.select("offering_id", "course_id", "semester_id", "max_capacity")
           .join(t.semester.select("semester_id", "start_date", "end_date"), "semester_id")
           .join(t.course.select("course_id", "credits"), "course_id", "left")
           .join(section_seats(t.enrollment), "offering_id", "left"))
    base = e.join(sec, "offering_id")

    marks = accepted_marks(t.attendance, t.enrollment)
    dated = marks.join(base.select("enrollment_id", "start_date"), "enrollment_id")
    early = (dated.where(F.datediff("date", "start_date") < 14)
             .groupBy("enrollment_id").agg(F.count(F.lit(1)).alias("early_marks"),
                                           F.avg((F.col("status") == "Absent").cast("double"))
                                           .alias("early_absent_share")))
    counts = mark_counts(marks, "enrollment_id")

    graded = base.withColumn("points", grade_points(F.col("grade"))).where(F.col("grade").isNotNull())
    per_term = graded.groupBy("student_id", "start_date").agg(
        F.sum(F.when(F.col("points").isNotNull() & (F.col("credits") > 0), F.col("points") * F.col("credits")))
        .alias("pc"),
        F.sum(F.when(F.col("points").isNotNull() & (F.col("credits") > 0), F.col("credits"))).alias("c"),
        F.sum((F.upper("grade") == "W").cast("int")).alias("w"),
        F.count(F.lit(1)).alias("n"))
    # One row per (student, term): a student's history is bounded by the terms it spans.
    earlier = Window.partitionBy("student_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    history = per_term.select(
        "student_id", "start_date",
        (F.sum("pc").over(earlier) / F.sum("c").over(earlier)).alias("prior_gpa"),
        (F.sum("w").over(earlier) / F.sum("n").over(earlier)).alias("prior_w_share"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("prior_graded"),
        F.coalesce(F.count(F.lit(1)).over(earlier), F.lit(0)).alias("prior_terms"))

    out = (base.join(counts, "enrollment_id", "left").join(early, "enrollment_id", "left")
           .join(history, ["student_id", "start_date"], "left"))
    marks_n = F.coalesce(F.col("marks"), F.lit(0))
    return out.select(
        "enrollment_id", "student_id", "course_id", "semester_id", "start_date", "end_date", "grade",
        marks_n.cast("double").alias("marks"),
        F.when(marks_n > 0, F.col("absent") / marks_n).otherwise(F.lit(0.0)).alias("absent_share"),
        F.when(marks_n > 0, F.col("late") / marks_n).otherwise(F.lit(0.0)).alias("late_share"),
        F.coalesce("early_marks", F.lit(0)).cast("double").alias("early_marks"),
        F.coalesce("early_absent_share", F.lit(0.0)).alias("early_absent_share"),
        F.coalesce("prior_gpa", F.lit(0.0)).alias("prior_gpa"),
        F.col("prior_gpa").isNotNull().cast("double").alias("prior_has_gpa"),
        F.coalesce("prior_w_share", F.lit(0.0)).alias("prior_w_share"),
        F.coalesce("prior_graded", F.lit(0)).cast("double").alias("prior_graded"),
        F.coalesce("prior_terms", F.lit(0)).cast("double").alias("prior_terms"),
        F.coalesce("credits", F.lit(0)).cast("double").alias("credits"),
        F.when(F.col("max_capacity") > 0, F.coalesce("seats", F.lit(0)) / F.col("max_capacity"))
        .otherwise(F.lit(0.0)).alias("fill"),
        F.col("semester_id").startswith("FALL").cast("double").alias("season_fall"),
        F.col("semester_id").startswith("SPRING").cast("double").alias("season_spring"),
        F.coalesce(F.datediff("enrollment_date", "start_date"), F.lit(0)).cast("double").alias("enroll_lag_days"),
        grade_points(F.col("grade")).alias("points"),
        (F.upper("grade") == "W").cast("double").alias("withdrew"))


def _split(features: DataFrame, as_of: str, split: str) -> tuple[DataFrame, DataFrame]:
    past = features.where(F.col("end_date") < F.lit(as_of).cast("date"))
    return (past.where(F.col("start_date") < F.lit(split).cast("date")),
            past.where(F.col("start_date") >= F.lit(split).cast("date")))


def withdrawal_risk_model(t: Tables, as_of: str = AS_OF, split: str = SPLIT) -> DataFrame:
    """enrollment_id, p_withdraw for graded enrollments of the held-out terms."""
    features = enrollment_features(t).where(F.col("grade").isNotNull())
    train, evaluate = _split(features, as_of, split)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="withdrew", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
    ]).fit(train)
    scored = model.transform(evaluate)
    return scored.select("enrollment_id",
                         F.element_at(vector_to_array(F.col("probability")), 2).alias("p_withdraw"))


def grade_prediction(t: Tables, as_of: str = AS_OF, split: str = SPLIT) -> DataFrame:
    """enrollment_id, predicted_points for enrollments with grade points in the held-out terms."""
    features = enrollment_features(t).where(F.col("points").isNotNull())
    train, evaluate = _split(features, as_of, split)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(labelCol="points", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
    ]).fit(train)
    return model.transform(evaluate).select(
        "enrollment_id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(4.0)).alias("predicted_points"))


def summed_scores(heard: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """student_id, place, score: for each student the sum of ``nears`` per course in ``others``, less those with a NULL.

    Both arrays are dealt by student before they are spread out, and what they hold is not shuffled again.
    """
    return (dealt(heard, "student_id", spread=neighbours + 1)
            .select("student_id", "nears", F.posexplode("others").alias("_at", "place"))
            .select("student_id", "place", F.col("nears")[F.col("_at")].alias("near"))
            .groupBy("student_id", "place").agg(F.sum("near").alias("score"), F.count("near").alias("_scored"),
                                                F.count("*").alias("_all"))
            .where("_scored = _all").select("student_id", "place", "score"))


def recommend(taken: DataFrame, students: DataFrame, courses: DataFrame, k: int,
              neighbours: int = NEIGHBOURS) -> DataFrame:
    """student_id, rank, course_id, score: the ``k`` best untaken ``courses`` for each of ``students``.

    ``taken`` holds distinct (student_id, course_id). Two courses are as near as the cosine between the
    sets of students who took them, and a course scores the sum over the courses the student has taken,
    each speaking for its ``neighbours`` nearest. Students with fewer than ``k`` scored courses get the
    most taken courses they lack, with score 0, so everyone gets ``k`` courses while untaken ones exist.

    A course goes by its place among the most taken ones, which also settles equal scores. Its neighbours
    travel to the students as one pair of arrays and are spread out only there, so what is shuffled grows
    with the courses taken, not with every course that is scored for a student.
    """
    takers = courses.join(taken.groupBy("course_id").count(), "course_id", "left").select(
        "course_id", F.coalesce("count", F.lit(0)).alias("takers"))
    named = dense_ids(takers.withColumn("_rare", -F.col("takers")), ["course_id"], "name")
    by_demand = (dense_ids(named, ["_rare", "course_id"], "place")
                 .select("course_id", "takers", F.col("place").cast("int"), F.col("name").cast("int")).checkpoint())
    own = taken.join(by_demand, "course_id").select("student_id", "place", "takers", "name").checkpoint()
    other = own.select("student_id", *(F.col(c).alias(o) for c, o in (("place", "other"), ("takers", "other_takers"), ("name", "other_name"))))
    halves = (own.join(other, "student_id").where("place < other").groupBy("place", "other").agg(
        (F.count("*") / F.sqrt(F.first("takers") * F.first("other_takers").cast("double"))).alias("near"),
        F.first("name").alias("name"), F.first("other_name").alias("other_name")))
    pairs = halves.select(F.explode(F.array(F.struct("place", "other", "near", F.col("other_name").alias("name")),
                                            F.struct(F.col("other").alias("place"), F.col("place").alias("other"), "near", "name")))
                          .alias("_p")).select("_p.*")
    nearest = Window.partitionBy("place").orderBy(F.desc("near"), "name")
    lists = (pairs.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= neighbours)
             .groupBy("place").agg(F.collect_list("other").alias("others"), F.collect_list("near").alias("nears")))
    # A taken course leads its own list, with no score, and so drops out of the student's candidates.
    heard = (own.join(students, "student_id", "left_semi").join(lists, "place")
             .select("student_id", F.concat(F.array("place"), "others").alias("others"),
                     F.concat(F.array(F.lit(None).cast("double")), "nears").alias("nears")))
    near = summed_scores(heard, neighbours)
    best = Window.partitionBy("student_id").orderBy(F.desc("score"), "place")
    scored = (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
              .select("student_id", "rank", "place", "score").checkpoint())
    # A student who took n courses finds k others among the n + k most taken ones.
    short = (students.join(own.groupBy("student_id").agg(F.count("*").alias("own")), "student_id", "left")
             .join(scored.groupBy("student_id").agg(F.count("*").alias("scored")), "student_id", "left")
             .where(F.coalesce("scored", F.lit(0)) < k)
             .select("student_id", F.coalesce("scored", F.lit(0)).alias("scored"),
                     F.explode(F.sequence(F.lit(1), F.coalesce("own", F.lit(0)) + F.coalesce("scored", F.lit(0)) + k))
                     .alias("place")).withColumn("place", F.col("place").cast("int")))
    found = ["student_id", "place"]
    fill = (short.join(by_demand.select("place"), "place", "left_semi").join(own, found, "left_anti").join(scored, found, "left_anti")
            .withColumn("rank", F.col("scored") + F.row_number().over(Window.partitionBy("student_id").orderBy("place")))
            .where(F.col("rank") <= k))
    return (scored.unionByName(fill.select("student_id", F.col("rank").cast("int").alias("rank"), "place", F.lit(0.0).alias("score")))
            .join(by_demand, "place").select("student_id", "rank", "course_id", "score"))


def courses_taken(t: Tables) -> DataFrame:
    """Distinct (student_id, course_id) over enrollments of known students in sections of known courses."""
    return (t.enrollment.select("student_id", "offering_id")
            .join(t.course_offering.select("offering_id", "course_id"), "offering_id")
            .join(t.course.select("course_id"), "course_id", "left_semi")
            .join(t.student.select("student_id"), "student_id", "left_semi")
            .select("student_id", "course_id").distinct())


def course_recommendation(t: Tables, k: int = 5) -> DataFrame:
    """student_id, rank, course_id, score: k courses that each student has not taken, from who took what."""
    students = t.student.select("student_id").where("student_id IS NOT NULL").distinct()
    courses = t.course.select("course_id").where("course_id IS NOT NULL").distinct()
    return recommend(courses_taken(t), students, courses, k)


def student_segments(t: Tables, k: int = 4) -> DataFrame:
    """student_id, segment and the profile it was clustered on (attendance, grades, withdrawals)."""
    marks = accepted_marks(t.attendance, t.enrollment)
    owners = distinct_rows(t.enrollment, "enrollment_id", "student_id")
    attend = (mark_counts(marks, "enrollment_id").join(owners, "enrollment_id")
              .groupBy("student_id").agg(F.sum("marks").alias("m"), F.sum("present").alias("p"),
                                         F.sum("late").alias("l"), F.sum("absent").alias("a")))
    results = (distinct_rows(t.enrollment, "enrollment_id", "student_id", "grade")
               .groupBy("student_id").agg(
                   F.count(F.lit(1)).alias("enrollments"),
                   F.avg(grade_points(F.col("grade"))).alias("mean_points"),
                   F.avg((F.upper("grade") == "W").cast("double")).alias("w_share")))
    students = distinct_rows(t.student, "student_id")
    profile = (students.join(results, "student_id", "left").join(attend, "student_id", "left")
               .select("student_id",
                       F.coalesce("enrollments", F.lit(0)).cast("double").alias("enrollments"),
                       F.coalesce("mean_points", F.lit(0.0)).alias("mean_points"),
                       F.coalesce("w_share", F.lit(0.0)).alias("w_share"),
                       F.when(F.col("m") > 0, (F.col("p") + F.col("l")) / F.col("m")).otherwise(F.lit(0.0))
                       .alias("attendance_rate"),
                       F.when(F.col("m") > 0, F.col("a") / F.col("m")).otherwise(F.lit(0.0)).alias("absence_rate")))
    cols = ["enrollments", "mean_points", "w_share", "attendance_rate", "absence_rate"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=7, featuresCol="features", predictionCol="segment"),
    ]).fit(profile)
    return model.transform(profile).select("student_id", F.col("segment").cast("int").alias("segment"), *cols)
