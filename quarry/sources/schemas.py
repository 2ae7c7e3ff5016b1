"""Declared schemas of the raw extracts.

Reading with a declared schema skips inference, fixes column types across files and lets
the Parquet reader prune to the columns a job selects.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MOVIES = _schema(
    ("id", LongType()), ("title", StringType()), ("budget", LongType()), ("genres", StringType()),
    ("homepage", StringType()), ("original_language", StringType()), ("overview", StringType()),
    ("popularity", DoubleType()), ("production_companies", StringType()),
    ("production_countries", StringType()), ("release_date", StringType()), ("revenue", LongType()),
    ("runtime", DoubleType()), ("spoken_languages", StringType()), ("tagline", StringType()),
    ("vote_average", DoubleType()), ("vote_count", LongType()),
)

CREDITS = _schema(("id", LongType()), ("cast", StringType()), ("crew", StringType()))

INDICATOR_PAGES = _schema(
    ("fetch_id", LongType()), ("indicator_id", StringType()), ("page", IntegerType()),
    ("pages", IntegerType()), ("fetched_at", TimestampType()), ("payload", StringType()),
)

SEMESTERS = _schema(
    ("id", IntegerType()), ("uid", IntegerType()), ("year", IntegerType()), ("term", StringType()),
    ("name", StringType()), ("longname", StringType()), ("starting", DateType()), ("ending", DateType()),
)

ORGUNITS = _schema(
    ("id", IntegerType()), ("utype", StringType()), ("name", StringType()), ("longname", StringType()),
    ("uid", StringType()), ("email", StringType()), ("website", StringType()),
    ("starting", DateType()), ("ending", DateType()), ("parent", IntegerType()),
)

PROGRAMS = _schema(
    ("id", IntegerType()), ("code", StringType()), ("name", StringType()), ("uoc", IntegerType()),
    ("offeredby", IntegerType()), ("career", StringType()), ("duration", IntegerType()),
    ("description", StringType()),
)

SUBJECTS = _schema(
    ("id", IntegerType()), ("code", StringType()), ("name", StringType()), ("longname", StringType()),
    ("uoc", IntegerType()), ("offeredby", IntegerType()), ("eftsload", DoubleType()),
    ("career", StringType()), ("syllabus", StringType()), ("replaces", IntegerType()),
)

PEOPLE = _schema(
    ("id", LongType()), ("uid", LongType()), ("family", StringType()), ("given", StringType()),
    ("sortname", StringType()), ("name", StringType()), ("email", StringType()),
    ("gender", StringType()), ("birthday", DateType()), ("stype", StringType()),
    ("employed", DateType()), ("supervisor", LongType()),
)

STAFF_ELEMENT = _schema(("staff", LongType()), ("role", StringType()))

CLASS_ELEMENT = _schema(
    ("class_id", LongType()), ("room_id", IntegerType()), ("room_uid", StringType()),
    ("room_longname", StringType()), ("room_type", StringType()), ("ctype", StringType()),
    ("dayofwk", IntegerType()), ("starttime", IntegerType()), ("endtime", IntegerType()),
)

COURSES = _schema(
    ("id", LongType()), ("subject", IntegerType()), ("semester", IntegerType()),
    ("homepage", StringType()), ("staff", ArrayType(STAFF_ELEMENT)), ("classes", ArrayType(CLASS_ELEMENT)),
)

COURSE_ENROLMENTS = _schema(
    ("student", LongType()), ("course", LongType()), ("mark", IntegerType()), ("grade", StringType()),
    ("stueval", IntegerType()), ("recorded_at", TimestampType()),
)

STREAM_ELEMENT = _schema(("stream", IntegerType()), ("code", StringType()), ("name", StringType()))

PROGRAM_ENROLMENTS = _schema(
    ("id", LongType()), ("student", LongType()), ("semester", IntegerType()), ("program", IntegerType()),
    ("wam", DoubleType()), ("standing", IntegerType()), ("advisor", LongType()), ("notes", StringType()),
    ("streams", ArrayType(STREAM_ELEMENT)),
)

AFFILIATIONS = _schema(
    ("staff", LongType()), ("orgunit", IntegerType()), ("role", StringType()),
    ("isprimary", BooleanType()), ("starting", DateType()), ("ending", DateType()),
)

# Files may omit ``negated``; it then takes its declared default, false.
OBJECT_GROUPS = _schema(
    ("id", LongType()), ("name", StringType()), ("gtype", StringType()), ("glogic", StringType()),
    ("gdefby", StringType()), ("negated", BooleanType()), ("parent", LongType()), ("definition", StringType()),
    ("members", ArrayType(LongType())),
)

TABLES = {
    "movies": MOVIES,
    "credits": CREDITS,
    "indicator_pages": INDICATOR_PAGES,
    "semesters": SEMESTERS,
    "orgunits": ORGUNITS,
    "programs": PROGRAMS,
    "subjects": SUBJECTS,
    "people": PEOPLE,
    "courses": COURSES,
    "course_enrolments": COURSE_ENROLMENTS,
    "program_enrolments": PROGRAM_ENROLMENTS,
    "affiliations": AFFILIATIONS,
    "object_groups": OBJECT_GROUPS,
}

# Enrolment tables, in dependency order.
ACADEMIC_TABLES = [
    "people", "orgunits", "semesters", "programs", "subjects", "courses",
    "course_enrolments", "program_enrolments", "affiliations",
]

# Catalogue tables whose row counts do not grow with the enrolment history; they are
# the only sides the jobs hint for broadcast.
FIXED_TABLES = frozenset({"semesters", "orgunits", "programs", "subjects"})
