"""Declared schemas, keys and foreign keys of the platform's tables.

Each entity has one spec; readers apply the declared schema instead of
inferring one, and ingestion takes keys, parents and upsert order from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LONG, INT, DOUBLE, STRING, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


@dataclass(frozen=True)
class ForeignKey:
    """A child column set that must exist in a parent table."""

    parent: str
    columns: tuple[str, ...]

    @property
    def reason(self) -> str:
        cols = ", ".join(f"'{c}'" for c in self.columns)
        return f"Foreign key constraint violation with {self.parent} in [{cols}]"


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key, parents and the order that decides between repeats of a key.

    ``order`` lists the columns compared (greatest wins, NULL lowest) when the
    same key occurs more than once; ``merge_order`` says whether that order also
    applies between the incoming batch and the stored table (otherwise the
    batch replaces stored rows).
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    order: tuple[str, ...] = ()
    merge_order: bool = False
    partition_by: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SPECS: dict[str, TableSpec] = {
    "test": TableSpec(
        "test",
        _schema(("test_id", LONG), ("total_questions", INT), ("deadline", DOUBLE), ("status", INT)),
        key=("test_id",),
        order=("total_questions", "deadline", "status"),
    ),
    "student": TableSpec(
        "student",
        _schema(("student_id", LONG), ("name", STRING), ("email", STRING)),
        key=("student_id",),
        order=("name", "email"),
    ),
    "question": TableSpec(
        "question",
        _schema(("question_id", LONG), ("test_id", LONG), ("question_text", STRING), ("order_id", INT)),
        key=("question_id",),
        foreign_keys=(ForeignKey("test", ("test_id",)),),
        order=("test_id", "question_text", "order_id"),
    ),
    "choice": TableSpec(
        "choice",
        _schema(("choice_id", LONG), ("question_id", LONG), ("choice_text", STRING), ("is_correct", INT)),
        key=("choice_id",),
        foreign_keys=(ForeignKey("question", ("question_id",)),),
        order=("question_id", "choice_text", "is_correct"),
    ),
    "test_assignment": TableSpec(
        "test_assignment",
        _schema(("assignment_id", LONG), ("test_id", LONG), ("student_id", LONG),
                ("assignment_date", TS), ("submission_date", TS)),
        key=("assignment_id",),
        foreign_keys=(ForeignKey("test", ("test_id",)), ForeignKey("student", ("student_id",))),
        order=("submission_date", "test_id", "student_id", "assignment_date"),
        merge_order=True,
    ),
    "answer": TableSpec(
        "answer",
        _schema(("answer_id", STRING), ("question_id", LONG), ("student_id", LONG), ("choice_id", LONG),
                ("test_id", LONG), ("answer_timestamp", TS)),
        key=("answer_id",),
        foreign_keys=(ForeignKey("test", ("test_id",)), ForeignKey("question", ("question_id",)),
                      ForeignKey("choice", ("choice_id",)), ForeignKey("student", ("student_id",))),
        order=("answer_timestamp", "choice_id"),
        merge_order=True,
    ),
    "session_log": TableSpec(
        "session_log",
        _schema(("session_id", LONG), ("test_id", LONG), ("student_id", LONG), ("question_id", LONG),
                ("session_start_time", TS), ("session_end_time", TS), ("processed_time", TS)),
        key=("session_id",),
        foreign_keys=(ForeignKey("test", ("test_id",)), ForeignKey("student", ("student_id",))),
        order=("processed_time", "test_id", "student_id", "question_id", "session_start_time",
               "session_end_time"),
        merge_order=True,
        partition_by=("visit_date",),
    ),
    "user_session_log": TableSpec(
        "user_session_log",
        _schema(("user_session_id", LONG), ("test_id", LONG), ("student_id", LONG), ("session_timestamp", TS)),
        key=("user_session_id",),
        foreign_keys=(ForeignKey("test", ("test_id",)), ForeignKey("student", ("student_id",))),
    ),
    "visit_messages": TableSpec(
        "visit_messages",
        _schema(("key", STRING), ("value", STRING), ("topic", STRING), ("partition", INT), ("offset", LONG),
                ("timestamp", TS), ("timestampType", INT)),
        key=("topic", "partition", "offset"),
    ),
}

# The landing tables a batch load reads, parents before children.
LOAD_ORDER = ("test", "student", "question", "choice", "answer", "test_assignment")


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the platform's tables with its declared schema."""
    return spark.read.schema(SPECS[name].schema).parquet(table_path(root, name))


class Tables:
    """The platform's tables under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return self[name]
        raise AttributeError(name)
