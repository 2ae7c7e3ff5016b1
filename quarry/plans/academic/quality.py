"""Constraint checks, clean loading and result checking for the enrolment extract.

The extract's declared constraints (required columns, keys, references and value rules)
are stated once here and used both to report violations and to quarantine rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import (
    broken_rules, null_counts, repeated_keys, rule_violations,
)
from quarry.session import new_work_dir
from quarry.sources.schemas import ACADEMIC_TABLES, FIXED_TABLES
from quarry.sources.tables import read_table, spread

# Columns declared NOT NULL (key columns included), per table.
REQUIRED_COLUMNS = {
    "people": ["given", "sortname", "name", "email"],
    "orgunits": ["utype", "name"],
    "semesters": ["uid", "term", "name", "longname", "starting", "ending"],
    "programs": ["code", "name"],
    "subjects": ["code", "name"],
    "courses": ["subject", "semester"],
    "program_enrolments": ["student", "semester", "program"],
    "affiliations": ["staff", "orgunit", "role", "starting"],
    "course_enrolments": ["student", "course"],
}

# Declared primary and unique keys: (table, key columns).
DECLARED_KEYS = [
    ("people", ["id"]), ("people", ["uid"]), ("semesters", ["id"]), ("semesters", ["uid"]),
    ("orgunits", ["id"]), ("programs", ["id"]), ("subjects", ["id"]), ("courses", ["id"]),
    ("program_enrolments", ["id"]), ("course_enrolments", ["student", "course"]),
    ("affiliations", ["staff", "orgunit", "role", "starting"]),
]

# The first of them for each table, its primary key.
PRIMARY_KEYS = {table: keys for table, keys in reversed(DECLARED_KEYS)}

# Declared references: (child table, child column, parent name). ``courses.staff.staff``
# is a reference from every element of the staff list.
FOREIGN_KEYS = [
    ("course_enrolments", "student", "students"),
    ("course_enrolments", "course", "courses.id"),
    ("courses", "subject", "subjects.id"),
    ("courses", "semester", "semesters.id"),
    ("courses", "staff.staff", "staff"),
    ("program_enrolments", "student", "students"),
    ("program_enrolments", "semester", "semesters.id"),
    ("program_enrolments", "program", "programs.id"),
    ("program_enrolments", "advisor", "staff"),
    ("programs", "offeredby", "orgunits.id"),
    ("subjects", "offeredby", "orgunits.id"),
    ("subjects", "replaces", "subjects.id"),
    ("orgunits", "parent", "orgunits.id"),
    ("affiliations", "staff", "staff"),
    ("affiliations", "orgunit", "orgunits.id"),
    ("people", "supervisor", "staff"),
]

# Career codes of programs and subjects.
CAREERS = ["UG", "PG", "HY", "RS", "NA"]

# Grade codes an enrolment result may carry.
GRADES = ["AF", "AS", "CR", "DF", "DN", "EC", "FL", "FN", "GP", "HD", "LE", "NA", "NC", "NF", "PC", "PE", "PS",
          "PT", "RC", "RD", "RS", "SS", "SY", "UF", "WA", "WC", "WD", "WJ", "XE", "A", "B", "C", "D", "E"]

# Semester terms.
TERMS = ["S1", "S2", "X1", "X2"]


def _in(values):
    return lambda c: c.isin(*values)


def _between(lo, hi):
    return lambda c: c.between(lo, hi)


# Value rules: rule name -> (table, column path, predicate that is true for a good value).
# Rules on ``courses.classes.*`` apply to every element of a course's class list.
ROW_RULES = {
    "people.email": ("people", "email", lambda c: c.contains("@")),
    "orgunits.email": ("orgunits", "email", lambda c: c.contains("@")),
    "orgunits.website": ("orgunits", "website", lambda c: c.startswith("http://")),
    "courses.homepage": ("courses", "homepage", lambda c: c.startswith("http://")),
    "programs.career": ("programs", "career", _in(CAREERS)),
    "subjects.career": ("subjects", "career", _in(CAREERS)),
    "course_enrolments.grade": ("course_enrolments", "grade", _in(GRADES)),
    "semesters.year": ("semesters", "year", lambda c: c > 1945),
    "semesters.term": ("semesters", "term", _in(TERMS)),
    "people.gender": ("people", "gender", _in(["m", "f"])),
    "people.stype": ("people", "stype", _in(["local", "intl"])),
    "programs.uoc": ("programs", "uoc", lambda c: c >= 0),
    "subjects.uoc": ("subjects", "uoc", lambda c: c >= 0),
    "course_enrolments.mark": ("course_enrolments", "mark", _between(0, 100)),
    "course_enrolments.stueval": ("course_enrolments", "stueval", _between(1, 6)),
    "courses.classes.dayofwk": ("courses", "classes.dayofwk", _between(0, 6)),
    "courses.classes.starttime": ("courses", "classes.starttime", _between(8, 22)),
    "courses.classes.endtime": ("courses", "classes.endtime", _between(9, 23)),
}


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in ACADEMIC_TABLES}


def parent_keys(tables: dict[str, DataFrame], parent: str) -> DataFrame:
    """Key column of a referenced parent: a table id, students (stype set) or staff (employed set)."""
    if parent == "students":
        return tables["people"].filter(F.col("stype").isNotNull()).select("id")
    if parent == "staff":
        return tables["people"].filter(F.col("employed").isNotNull()).select("id")
    table, column = parent.split(".")
    return tables[table].select(column)


def child_values(tables: dict[str, DataFrame], table: str, column: str) -> DataFrame:
    """Referencing values of a child column (one row per list element for list columns)."""
    if column == "staff.staff":
        return tables[table].select(F.explode("staff.staff").alias("v"))
    return tables[table].select(F.col(column).alias("v"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Null counts of every declared required column, zeros included."""
    tables = _tables(spark, base)
    return _union([null_counts(tables[t], t, cols) for t, cols in REQUIRED_COLUMNS.items()])


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Repeated values of every declared primary and unique key."""
    tables = _tables(spark, base)
    return _union([repeated_keys(tables[t], t, keys) for t, keys in DECLARED_KEYS])


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """Orphaned references per declared reference; NULL references pass.

    All references are checked together: child values are tagged with their reference
    and counted per distinct value (partially, before any shuffle), then one anti-join
    against the tagged parent keys finds the orphans.
    """
    tables = _tables(spark, base)
    children = _union([child_values(tables, t, c).select(
        F.lit(f"{t}.{c}").alias("child"), F.lit(p).alias("parent"), F.col("v").cast("long").alias("v"))
        for t, c, p in FOREIGN_KEYS])
    per_value = (children.filter(F.col("v").isNotNull())
                 .groupBy("child", "parent", "v").agg(F.count(F.lit(1)).alias("n")))
    parents = _union([parent_keys(tables, p).select(F.lit(p).alias("parent"), F.col(parent_keys(tables, p).columns[0])
                                                    .cast("long").alias("v"))
                      for p in dict.fromkeys(p for _, _, p in FOREIGN_KEYS)]).distinct()
    orphans = (per_value.join(parents, ["parent", "v"], "left_anti")
               .groupBy("child", "parent").agg(F.sum("n").alias("orphan_rows")))
    declared = spark.createDataFrame([(f"{t}.{c}", p) for t, c, p in FOREIGN_KEYS], "child string, parent string")
    return (declared.join(orphans, ["child", "parent"], "left")
            .select("child", "parent", F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows")))


def check_row_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rows (class elements for class rules) breaking each value rule; NULL passes."""
    tables = _tables(spark, base)
    parts = []
    for table in ACADEMIC_TABLES:
        rules = {n: (p, pred) for n, (t, p, pred) in ROW_RULES.items() if t == table}
        plain = {n: pred(F.col(p)) for n, (p, pred) in rules.items() if not p.startswith("classes.")}
        nested = {n: pred(F.col("c." + p.split(".", 1)[1])) for n, (p, pred) in rules.items() if p.startswith("classes.")}
        if plain:
            parts.append(rule_violations(tables[table], plain))
        if nested:
            parts.append(rule_violations(tables[table].select(F.explode("classes").alias("c")), nested))
    return _union(parts)


def _row_checks(table: str, df: DataFrame) -> dict[str, Column]:
    """Checks that are true when a row must be quarantined (required columns and value rules)."""
    checks = {f"{table}.{c} not null": F.col(c).isNull() for c in REQUIRED_COLUMNS.get(table, [])}
    for name, (t, path, pred) in ROW_RULES.items():
        if t != table:
            continue
        if path.startswith("classes."):
            field = path.split(".", 1)[1]
            checks[name] = F.exists(F.coalesce("classes", F.array()), lambda e: ~F.coalesce(pred(e[field]), F.lit(True)))
        else:
            checks[name] = ~F.coalesce(pred(F.col(path)), F.lit(True))
    return checks


def _with_reference_flags(tables: dict[str, DataFrame], table: str, df: DataFrame) -> tuple[DataFrame, dict]:
    """Add one boolean column per outgoing reference, true when the row's reference is orphaned."""
    checks = {}
    for i, (t, column, parent) in enumerate(FOREIGN_KEYS):
        if t != table:
            continue
        flag = f"_fk{i}"
        keys = parent_keys(tables, parent)
        keys = keys.select(F.col(keys.columns[0]).alias("_k")).distinct().withColumn(flag, F.lit(False))
        if column == "staff.staff":
            # A course is orphaned when any staff element matches no staff member.
            rowkey = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
            df = df.withColumn("_rowkey", rowkey)
            elems = df.select("_rowkey", F.explode("staff.staff").alias("_k")).filter(F.col("_k").isNotNull())
            bad_rows = elems.join(keys, "_k", "left_anti").select("_rowkey").distinct().withColumn(flag, F.lit(True))
            df = df.join(bad_rows, "_rowkey", "left").drop("_rowkey")
            df = df.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        else:
            if parent in ("students", "staff") or parent.split(".")[0] not in FIXED_TABLES:
                keys = keys.hint("shuffle_hash")  # holds the keys in memory and not the rows
            # Rows without a reference match nothing, so they may go to any task; by NULL all would go to one.
            value = F.coalesce(F.col(column).cast("long"), F.xxhash64(*PRIMARY_KEYS[table]))
            df = df.join(keys, value == keys["_k"].cast("long"), "left").drop("_k")
            df = df.withColumn(flag, F.col(column).isNotNull() & F.col(flag).isNull())
        checks[f"{t}.{column} -> {parent}"] = F.col(flag)
    return df, checks


def quarantine_plan(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """Distinct rows of a table with ``_broken``, the names of the rules each one breaks."""
    # Equal rows have equal keys.
    df = spread(tables[table], tables[table].count(), *PRIMARY_KEYS[table]).distinct()
    source_cols = df.columns
    df, fk_checks = _with_reference_flags(tables, table, df)
    checks = {**_row_checks(table, df), **fk_checks}
    return df.select(*source_cols, broken_rules(checks).alias("_broken"))


def academic_tables_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the nine tables, drop exact repeats, quarantine rows breaking declared rules,
    and write clean and quarantined tables; returns read, kept and quarantined counts.

    Each run writes every output with overwrite, so a rerun replaces earlier output.
    References are judged against the parent tables as read, before quarantine.
    """
    out = (out_dir or new_work_dir(spark, "academic-load")).rstrip("/")
    tables = _tables(spark, base)
    summaries = []
    for table in ACADEMIC_TABLES:
        staged = f"{out}/_staged/{table}"
        quarantine_plan(tables, table).write.mode("overwrite").parquet(staged)
        checked = spark.read.parquet(staged)
        clean = checked.filter(F.size("_broken") == 0).drop("_broken")
        bad = checked.filter(F.size("_broken") > 0).withColumnRenamed("_broken", "broken_rules")
        clean.write.mode("overwrite").parquet(f"{out}/clean/{table}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/{table}")
        summaries.append(checked.agg(
            F.count_if(F.size("_broken") == 0).alias("rows_kept"),
            F.count_if(F.size("_broken") > 0).alias("rows_quarantined"))
            .select(F.lit(table).alias("table_name"),
                    F.lit(None).cast("long").alias("rows_read"), "rows_kept", "rows_quarantined"))
    counts = _union(summaries)
    read_counts = _union([tables[t].agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(t).alias("table_name"), "rows_read")
                          for t in ACADEMIC_TABLES])
    result = counts.drop("rows_read").join(read_counts, "table_name")
    result.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").select("table_name", "rows_read", "rows_kept", "rows_quarantined")
