"""Statistical models over the enrolment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.academic.common import enrolments_in_courses
from quarry.session import written
from quarry.sources.tables import read_dimension, read_table


def marks_with_prior_average(spark: SparkSession, base: str) -> DataFrame:
    """Each mark (mark >= 0, existing course and semester) with the student's mean mark in
    semesters that start strictly earlier (NULL when there is none).

    The window is one student's record, ordered by semester start.
    """
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "starting")
    marks = enrolments_in_courses(spark, base, "mark").filter(F.col("mark") >= 0).join(semesters, "semester")
    day = F.unix_date("starting")
    earlier = Window.partitionBy("student").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    return marks.select("student", "course", "semester", "mark",
                        (F.sum("mark").over(earlier) / F.count("mark").over(earlier)).alias("prior_average"))


def mark_from_prior_average(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of a course mark on the student's earlier average mark."""
    points = marks_with_prior_average(spark, base).filter(F.col("prior_average").isNotNull())
    return points.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("mark", "prior_average").alias("slope"),
        F.regr_intercept("mark", "prior_average").alias("intercept"))


def student_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Per (student, course): the student's earlier record and the course's subject and program.

    Features: earlier average mark, earlier marked courses, earlier pass share, the
    subject's pass share in earlier semesters, and the student's program in that semester.
    """
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "starting")
    rows = enrolments_in_courses(spark, base, "mark").join(semesters, "semester")
    day = F.unix_date("starting")
    earlier = Window.partitionBy("student").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    marked = F.when(F.col("mark") >= 0, F.col("mark"))
    passed = F.when(F.col("mark") >= 0, (F.col("mark") >= 50).cast("int"))
    feats = rows.select(
        "student", "course", "subject", "semester", "starting", "mark",
        F.avg(marked).over(earlier).alias("prior_average"),
        F.count(marked).over(earlier).alias("prior_marks"),
        F.avg(passed).over(earlier).alias("prior_pass_share"))
    subject_terms = (rows.filter(F.col("mark") >= 0).groupBy("subject", "starting")
                     .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("mark") >= 50).alias("_p")))
    # Per subject, cumulative counts over its terms (a handful of rows per subject).
    before = Window.partitionBy("subject").orderBy(F.unix_date("starting")).rangeBetween(Window.unboundedPreceding, -1)
    subject_rates = subject_terms.select(
        "subject", "starting", (F.sum("_p").over(before) / F.sum("_n").over(before)).alias("subject_pass_share"))
    programs = (read_table(spark, base, "program_enrolments").groupBy("student", "semester")
                .agg(F.min("program").alias("program")))
    return (feats.join(subject_rates, ["subject", "starting"], "left")
            .join(programs, ["student", "semester"], "left"))


def course_pass_predictor(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Train a logistic model of passing from the student's history, program and subject,
    then score the enrolments that have no mark yet.

    Training uses marked enrolments (mark >= 0). Returns one row per unmarked enrolment
    with its pass probability, and the held-out accuracy and pass base rate of the model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    # Fitting, testing and scoring each read the features, so they are computed once.
    feats = written(student_history_features(spark, base).select(
        "student", "course", "mark",
        F.coalesce("prior_average", F.lit(-1.0)).alias("prior_average"),
        F.col("prior_marks").cast("double").alias("prior_marks"),
        F.coalesce("prior_pass_share", F.lit(-1.0)).alias("prior_pass_share"),
        F.coalesce("subject_pass_share", F.lit(-1.0)).alias("subject_pass_share"),
        F.coalesce(F.col("program").cast("string"), F.lit("none")).alias("program"),
        (F.col("prior_average").isNull()).cast("double").alias("no_history")), "features")
    labelled = feats.filter(F.col("mark") >= 0).withColumn("label", (F.col("mark") >= 50).cast("double"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="program", outputCol="program_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["program_ix"], outputCols=["program_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["prior_average", "prior_marks", "prior_pass_share", "subject_pass_share",
                                   "no_history", "program_vec"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = pipeline.fit(train)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(model.transform(test))
    base_rate = test.agg(F.avg("label")).first()[0] or 0.0
    to_score = feats.filter(F.col("mark").isNull())
    scored = model.transform(to_score)
    from pyspark.ml.functions import vector_to_array
    return scored.select(
        "student", "course", vector_to_array("probability")[1].alias("pass_probability"),
        (vector_to_array("probability")[1] >= 0.5).alias("predicted_pass"),
        F.lit(accuracy).alias("holdout_accuracy"), F.lit(max(base_rate, 1 - base_rate)).alias("majority_accuracy"))


def standing_from_record(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Learn a program enrolment's standing (1-3) from the student's marks in that semester
    and the recorded weighted average mark; returns predictions for every enrolment with
    a recorded standing, with the model's held-out accuracy."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    marks = (enrolments_in_courses(spark, base, "mark").filter(F.col("mark") >= 0)
             .groupBy("student", "semester").agg(
                 F.count(F.lit(1)).cast("double").alias("marked"),
                 F.count_if(F.col("mark") >= 50).cast("double").alias("passed"),
                 F.avg("mark").alias("avg_mark")))
    pe = (read_table(spark, base, "program_enrolments").filter(F.col("standing").isNotNull())
          .select("id", "student", "semester", "wam", "standing"))
    rows = (pe.join(marks, ["student", "semester"], "left")
            .select("id", "standing", (F.col("standing") - 1).cast("double").alias("label"),
                    F.coalesce("wam", F.lit(-1.0)).alias("wam"), F.coalesce("marked", F.lit(0.0)).alias("marked"),
                    F.coalesce("passed", F.lit(0.0)).alias("passed"), F.coalesce("avg_mark", F.lit(-1.0)).alias("avg_mark"),
                    F.coalesce(F.col("passed") / F.col("marked"), F.lit(-1.0)).alias("pass_share")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["wam", "marked", "passed", "avg_mark", "pass_share"], outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.001, family="multinomial"),
    ])
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    model = pipeline.fit(train)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(model.transform(test))
    return model.transform(rows).select(
        "id", "standing", (F.col("prediction") + 1).cast("int").alias("predicted_standing"),
        F.array_max(vector_to_array("probability")).alias("confidence"), F.lit(accuracy).alias("holdout_accuracy"))
