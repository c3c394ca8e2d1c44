"""Running dead letters again after a fix: those that now pass join the tables of their loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluice import schemas
from sluice.functions.records import MALFORMED_JSON
from sluice.operators.files import LOADED, route_files
from sluice.operators.routing import kv_to_row
from sluice.plans.employees import parse_messages
from sluice.plans.files import FILE_ROW
from sluice.plans.weather import classify
from sluice.session import fresh_dir
from sluice.sinks.runs import Runs
from sluice.sinks.streams import append_once, stream_name
from sluice.sinks.tables import conform
from sluice.sources.files import named_files

LETTER = [f.name for f in schemas.ERROR.fields]
WEATHER, EMPLOYEE, FILE = "weather", "employee", "file"
# What a dead letter gave: the fields of its load, the others NULL.
PASSED = StructType(
    [StructField("target", StringType())]
    + [StructField(f.name, f.dataType) for f in (*schemas.WEATHER.fields, *schemas.EMPLOYEE.fields)]
    + [StructField("path", StringType()), StructField("content", StringType())]
)
# A run's decisions: equal letters that pass as one row with their number.
DECISION = StructType([*schemas.ERROR.fields, StructField("copies", LongType()), *PASSED.fields])
# Copies that one array may hold when equal letters become rows again.
COPIES_AT_ONCE = 1 << 16


@dataclass
class LoadTables:
    """The tables (folders or names) of the three loads."""

    weather: str
    employee: str
    file: str


def open_letters(letters: DataFrame, decided: DataFrame) -> DataFrame:
    """Distinct ``letters`` with ``copies``, the number of them that no earlier run has taken.

    Equal letters are failures of their own; as no column tells them apart, they are counted.
    """
    counts = letters.groupBy(*LETTER).agg(F.count(F.lit(1)).alias("n"))
    taken = decided.groupBy(*(F.col(c).alias(f"taken_{c}") for c in LETTER)).agg(F.sum("copies").alias("taken"))
    same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in LETTER]
    left = counts.join(taken, same, "left").withColumn("copies", F.col("n") - F.coalesce("taken", F.lit(0)))
    return left.where("copies > 0").select(*LETTER, "copies")


def passing_letters(letters: DataFrame, decided: DataFrame, landing: str) -> DataFrame:
    """The open ``letters`` that pass today's rules, with the row that each gives (``DECISION``).

    ``element`` tells the load: ``{"path"}`` is a file below ``landing``; ``{"value"}`` is a message if it was
    malformed JSON or begins with ``{``, else a weather line.  Letters of any other form stay open.  A file
    is taken once, however often it failed.
    """
    element = F.from_json("element", "value STRING, path STRING")
    stored = fresh_dir(letters.sparkSession, "open-letters")
    open_letters(letters, decided.where(F.col("target") != FILE)).withColumn("from", element).select(*LETTER, "copies", "from.*").write.parquet(stored)
    rows = letters.sparkSession.read.parquet(stored)
    texts = rows.where("path IS NULL AND value IS NOT NULL").drop("path")
    is_message = F.col("exception_type").eqNullSafe(MALFORMED_JSON) | F.col("value").rlike(r"^\s*\{")
    weather = classify(texts.where(~is_message)).withColumn("target", F.lit(WEATHER))
    employee = parse_messages(texts.where(is_message)).withColumn("target", F.lit(EMPLOYEE))
    known = decided.where(F.col("target") == FILE).select("path")
    paths = rows.where("path IS NOT NULL AND value IS NULL").select("path").distinct().join(known, "path", "left_anti")
    files = route_files(named_files(paths, landing)).where(F.col("status") == LOADED)
    files = files.select(F.lit(FILE).alias("target"), "path", "content", F.lit(1).alias("copies"), F.lit(None).cast("string").alias("error"))
    found = weather.unionByName(employee, allowMissingColumns=True).unionByName(files, allowMissingColumns=True)
    return found.where("error IS NULL").select([F.col(f.name).cast(f.dataType) for f in DECISION.fields])


def single_rows(decisions: DataFrame) -> DataFrame:
    """One row per letter again."""
    blocks = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    rows = decisions.withColumn("block", F.explode(blocks))
    size = F.least(F.lit(COPIES_AT_ONCE), F.col("copies") - F.col("block")).cast("int")
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), size))).select(PASSED.names)


def job_dead_letter_reprocess(letters: DataFrame, landing: str, tables: LoadTables, state: str) -> DataFrame:
    """Append the dead letters that now pass to the tables of their loads; return the appended rows (``PASSED``).

    ``letters`` is the dead-letter table, which stays as it is: what fails again can be tried again.
    ``state`` is a folder of this job that remembers the letters taken, so a second call appends nothing,
    and a call after a stop finishes the stopped run first.  Header lines and missing files give nothing.
    """
    runs = Runs(letters.sparkSession, state)
    done = []
    for run in runs.unfinished():
        _append(runs, run, tables)
        done.append(run)
    run = runs.decide(passing_letters(letters, runs.read(DECISION), landing))
    _append(runs, run, tables)
    return single_rows(runs.read(DECISION, [*done, run]))


def _append(runs: Runs, run: str, tables: LoadTables) -> None:
    """Append what a run decided, each table once, also when called again."""
    decisions = runs.read(DECISION, [run])
    name = stream_name(f"{runs.folder}/{run}")
    for target, table, schema in ((WEATHER, tables.weather, schemas.WEATHER), (EMPLOYEE, tables.employee, schemas.EMPLOYEE), (FILE, tables.file, FILE_ROW)):
        rows = single_rows(decisions.where(F.col("target") == target))
        if target == FILE:
            rows = kv_to_row(rows, "path", "content")
        append_once(conform(rows, schema), table, f"{name}-{target}")
    runs.end(run)
