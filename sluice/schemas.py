"""Fixed schemas of the tables the jobs write.

``nullable=False`` marks a REQUIRED field: loads check it explicitly, because file formats such
as Parquet store every column as nullable.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Typed weather readings: City and Temp are required.
WEATHER = StructType(
    [
        StructField("City", StringType(), False),
        StructField("Temp", LongType(), False),
        StructField("Month", StringType(), True),
        StructField("Date", DateType(), True),
    ]
)

# Employee records parsed from JSON messages: both fields required.
EMPLOYEE = StructType(
    [
        StructField("Name", StringType(), False),
        StructField("Age", LongType(), False),
    ]
)

# People listed in the daily dump files.
PERSON = StructType(
    [
        StructField("path", StringType(), False),
        StructField("name", StringType(), False),
        StructField("phone", StringType(), False),
        StructField("age", LongType(), False),
        StructField("sex", StringType(), False),
    ]
)

# An exported log entry.
LOG_ENTRY = StructType(
    [
        StructField("insert_id", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("receive_timestamp", TimestampType(), True),
        StructField("severity", StringType(), True),
        StructField("resource", StructType([StructField(c, StringType(), True) for c in ("type", "instance_id", "zone")]), True),
        StructField("log_name", StringType(), True),
        StructField("payload", StringType(), True),
    ]
)

# A log entry in the archive by day of the event.
DAILY_LOG_ENTRY = StructType([*LOG_ENTRY.fields, StructField("day", DateType(), True)])

# The message that an employee's current row comes from.
EMPLOYEE_STATE = StructType(
    [*EMPLOYEE.fields, StructField("publish_time", TimestampType(), True), StructField("message_id", StringType(), True)]
)

# What a dump says about a person on its day.
PERSON_DAY = StructType(
    [
        StructField("phone", StringType(), True),
        StructField("day", DateType(), True),
        StructField("name", StringType(), True),
        StructField("age", LongType(), True),
        StructField("sex", StringType(), True),
    ]
)

# One dead-letter schema shared by every load.
ERROR = StructType(
    [
        StructField("exception_type", StringType(), True),
        StructField("element", StringType(), True),
        StructField("ingestion_timestamp", TimestampType(), True),
    ]
)

# A message of a topic kept as files: its body and the time the topic accepted it.
TOPIC = StructType(
    [
        StructField("value", StringType(), True),
        StructField("publish_time", TimestampType(), True),
    ]
)

# The metadata and bytes of a file, as the binaryFile source returns them.
FILE = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modification_time", TimestampType(), True),
        StructField("length", LongType(), True),
        StructField("content", BinaryType(), True),
    ]
)
