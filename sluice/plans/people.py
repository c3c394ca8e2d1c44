"""People listed in the daily dump files: a typed table, dead letters for bad lines and files, and each person's history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.records import BAD_VALUE
from sluice.operators.files import LOADED
from sluice.operators.records import quoted_records
from sluice.operators.routing import error_records, fan_out, route_rows
from sluice.plans.files import file_error_records
from sluice.session import run_time
from sluice.sinks.parts import PartTable
from sluice.sinks.tables import dead_letter_sink, table_append

FIELDS = ["name", "phone", "age", "sex"]
# The day of a dump in its file name, as in dump_31_05_2024.csv.
DUMP_DAY = r"(?:^|/)dump[_ ]([0-9]{2})[_ ]([0-9]{2})[_ ]([0-9]{4})(?![0-9])[^/]*$"


def file_lines(files: DataFrame) -> DataFrame:
    """``(path, value)``: the non-empty lines of each file's ``content``; they end with LF or CR LF."""
    lines = files.select("path", F.explode(F.split("content", "\r?\n")).alias("value"))
    return lines.where("value != ''")


def parse_people(lines: DataFrame) -> DataFrame:
    """Add ``people``, the people that a line lists, and ``error``.

    A line counts as a whole: if it is not of the form of :func:`quoted_records`, or one age is not an integer
    of decimal digits within 64 bits, it has an error and no people.
    """
    parsed = quoted_records(lines, FIELDS, out="people")
    ages = F.forall("people", lambda p: p["age"].rlike(r"^[0-9]+\z") & p["age"].try_cast("long").isNotNull())
    error = F.coalesce("error", F.when(~ages, BAD_VALUE))
    return parsed.withColumn("error", error).withColumn("people", F.when(F.col("error").isNull(), F.col("people")))


def job_people_load(files: DataFrame, target: str, error_table: str, at: datetime | None = None) -> None:
    """Append the people of all readable ``files`` to ``target``, one row each, repeats included.

    ``files`` is what :func:`sluice.plans.files.route_file_reads` returns.  Failed files and bad lines are
    appended to ``error_table``; the element of a line holds its path and text.
    """
    at = run_time(at)
    routed = files.select("path", "status", "error", "content")

    def people(df: DataFrame) -> None:
        rows = route_rows(df)[0].select("path", F.inline("people"))
        table_append(rows, target, schemas.PERSON)

    def bad_lines(df: DataFrame) -> None:
        dead_letter_sink(error_records(route_rows(df)[1], ["path", "value"], at), error_table)

    def lines(df: DataFrame) -> None:
        fan_out(parse_people(file_lines(df.where(F.col("status") == LOADED))), [people, bad_lines])

    def bad_files(df: DataFrame) -> None:
        dead_letter_sink(file_error_records(df, at), error_table)

    fan_out(routed, [lines, bad_files])


def people_days(spark: SparkSession, folder: str) -> PartTable:
    """The table of what each day's dumps say about a person, known by phone: one row per phone and day.

    Of different records of one day the last by name, then age, then sex counts.
    """

    def last(rows: DataFrame) -> DataFrame:
        return rows.groupBy("phone", "day").agg(F.max(F.struct("name", "age", "sex")).alias("last")).select("phone", "day", "last.*")

    return PartTable(spark, folder, schemas.PERSON_DAY, F.col("day"), last)


def job_people_history(files: DataFrame, folder: str) -> DataFrame:
    """Add the people of all readable ``files`` to the table of days in ``folder`` and return everyone's history.

    ``files`` is what :func:`sluice.plans.files.route_file_reads` returns; those without a calendar date in their
    name take no part, nor do bad lines.  Dumps may come late, in any order and again.
    """
    days = people_days(files.sparkSession, folder)
    date = F.concat_ws("-", *(F.regexp_extract("path", DUMP_DAY, i) for i in (3, 2, 1))).try_cast("date")
    dated = files.where(F.col("status") == LOADED).withColumn("day", date).where("day IS NOT NULL")
    lines = dated.select("day", F.explode(F.split("content", "\r?\n")).alias("value")).where("value != ''")
    people = route_rows(parse_people(lines))[0].select("day", F.inline("people"))
    days.add(days.fold(people.withColumn("age", F.col("age").cast("long"))))
    return people_history(days.read())


def people_history(days: DataFrame) -> DataFrame:
    """``(phone, name, age, sex, valid_from, valid_to)``: one row per phone and run of listed days with equal details.

    ``valid_to`` is the first day of the next run and null for the last; days that do not list a phone change
    nothing.
    """
    in_order = Window.partitionBy("phone").orderBy("day")
    details = F.struct("name", "age", "sex")
    runs = days.withColumn("before", F.lag(details).over(in_order)).where(~details.eqNullSafe(F.col("before")))
    return runs.select("phone", "name", "age", "sex", F.col("day").alias("valid_from"), F.lead("day").over(in_order).alias("valid_to"))
