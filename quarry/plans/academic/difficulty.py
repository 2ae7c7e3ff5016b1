"""How hard courses are, once the ability of those who take them is accounted for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import written
from quarry.sources.tables import read_table

# Enrolments that one task holds in arrays; more tasks mean more numbers sent between them.
ROWS_PER_PACK = 4_000_000


def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All marks of a task's students as one row of arrays, ordered by student, repeats removed.

    ``taken`` counts each student's marks; ``places`` has each mark's course as its place in ``courses``.
    """
    rows = pd.concat([*batches] or [pd.DataFrame()])
    if len(rows):
        rows = rows.drop_duplicates(["student", "course"]).sort_values("student")
        courses, places = np.unique(rows["course"], return_inverse=True)
        taken = np.unique(rows["student"], return_counts=True)[1]
        yield pd.DataFrame({
            "pack": rows["pack"].iloc[:1], "n": len(rows), "total": rows["mark"].sum(), "taken": taken.astype("int32").tobytes(),
            "places": places.astype("int32").tobytes(), "courses": courses.tobytes(), "marks": rows["mark"].astype("int8").to_numpy().tobytes()})


def abilities(values: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """For each mark, the sum of its student's values over one more than their number."""
    return np.repeat(np.add.reduceat(values, np.cumsum(taken) - taken) / (taken + 1), taken)


def course_sums(packs: DataFrame, mean: float) -> DataFrame:
    """Per course: n and total of its marks, what abilities leave of them (rest), and the packs that hold them."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            places, marks = np.frombuffer(row.places, "int32"), np.frombuffer(row.marks, "int8")
            over = marks - mean
            yield pd.DataFrame({
                "pack": row.pack, "course": np.frombuffer(row.courses, "int64"), "n": np.bincount(places),
                "total": np.bincount(places, marks).astype("int64"),
                "rest": np.bincount(places, over - abilities(over, np.frombuffer(row.taken, "int32")))})

    found = packs.mapInPandas(sums, "pack int, course long, n long, total long, rest double")
    return found.groupBy("course").agg(*[F.sum(c).alias(c) for c in ("n", "total", "rest")], F.collect_list("pack").alias("packs"))


def returned(packs: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
    """What a pack's students give back to each of its courses when the courses' ease moves by ``step``."""
    steps = steps.sort_values("course")
    places, taken = (np.frombuffer(packs[c].iloc[0], "int32") for c in ("places", "taken"))
    back = np.bincount(places, abilities(steps["step"].to_numpy()[places], taken))
    return pd.DataFrame({"course": steps["course"], "back": back})


def course_ease(packs: DataFrame, sums: DataFrame, tolerance: float = 1e-9, max_rounds: int = 200) -> DataFrame:
    """Ease of every course in a ridge regression of marks on students and courses.

    ``packs`` has the marks as ``pack`` gives them, partitioned by pack, ``sums`` their ``course_sums``. Students'
    abilities are eliminated, and the equations that remain, one for each course, are solved by
    conjugate gradients scaled by the number of marks. The marks stay where they are: a round
    sends one number per course to each pack that holds marks of it, and one back. Each round
    is written, so a lost executor costs one round at most. It ends when the scaled residual has
    shrunk by ``tolerance``. Columns: course, ease.
    """
    weight = F.col("n") + 1
    state = sums.select("course", "n", "packs", F.lit(0.0).alias("ease"), "rest", (F.col("rest") / weight).alias("step"))
    first = state.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0]
    for _ in range(max_rounds):
        if not first:
            break
        steps = state.select(F.explode("packs").alias("pack"), "course", "step")
        back = (packs.groupBy("pack").cogroup(steps.groupBy("pack")).applyInPandas(returned, "course long, back double")
                .groupBy("course").agg(F.sum("back").alias("back")))
        moved = written(state.join(back, "course").withColumn("pull", weight * F.col("step") - F.col("back")).drop("back"), "ease")
        now, along, cross, pull = moved.agg(
            F.sum(F.col("rest") ** 2 / weight), F.sum(F.col("step") * F.col("pull")),
            F.sum(F.col("rest") * F.col("pull") / weight), F.sum(F.col("pull") ** 2 / weight)).first()
        size = now / along
        left = max(0.0, now - 2 * size * cross + size * size * pull)
        rest = F.col("rest") - size * F.col("pull")
        state = moved.select("course", "n", "packs", (F.col("ease") + size * F.col("step")).alias("ease"), rest.alias("rest"),
                             (rest / weight + left / now * F.col("step")).alias("step"))
        if left <= first * tolerance ** 2:
            break
    else:
        raise RuntimeError(f"course ease did not settle in {max_rounds} rounds")
    return state.select("course", "ease")


def course_difficulty(spark: SparkSession, base: str) -> DataFrame:
    """Per course, its mean mark and the mark that an average student could expect there."""
    enrolments = read_table(spark, base, "course_enrolments")
    tasks = max(spark.sparkContext.defaultParallelism, enrolments.count() // ROWS_PER_PACK + 1)
    marks = enrolments.select("student", "course", "mark").where("mark BETWEEN 0 AND 100").dropna()
    packs = written(marks.repartition(tasks, "student").withColumn("pack", F.spark_partition_id()).mapInPandas(
        pack, "pack int, n long, total long, taken binary, places binary, courses binary, marks binary"), "marks")
    mean = packs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    sums = written(course_sums(packs, mean), "sums")
    held = packs.select("pack", "taken", "places").repartition(max(1, packs.count()), "pack").persist()
    try:
        ease = course_ease(held, sums)
    finally:
        held.unpersist()
    return ease.join(sums, "course").select(
        "course", F.col("n").alias("marks"), (F.col("total") / F.col("n")).alias("mean_mark"), (F.col("ease") + mean).alias("expected_mark"))
