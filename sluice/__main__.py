"""Command line for the five jobs: ``python -m sluice <job> ...`` or ``spark-submit``.

Examples::

    spark-submit --py-files sluice.zip sluice/__main__.py word-count --input s3a://b/corpus/ --output s3a://b/wc/
    python -m sluice csv-load --input /data/weather/ --glob '*.csv' --table /tables/weather --dead-letters /tables/dead
    python -m sluice json-stream-load --source /topics/employees --table /tables/employees \\
        --checkpoint /state/employees --dead-letters /tables/dead --trigger "1 minute"
    python -m sluice file-ingest --root /landing --glob 'dump_*.csv*' --table /tables/files \\
        --dead-letters /tables/dead --archive /archive --quarantine /quarantine
    python -m sluice log-forward --entries /logs/entries --topic /topics/logs --checkpoint /state/logs \\
        --pull log_export_pull=/received/pull --push log_export_push=https://intake.example/v1 \\
        --resource-type gce_instance --min-severity WARNING
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("sluice").getOrCreate()


def _word_count(args) -> None:
    from sluice.plans.wordcount import job_word_count, job_word_count_to
    from sluice.sources.text import text_scan

    spark = _session()
    lines = text_scan(spark, args.input, args.glob, recursive=True)
    if args.output:
        job_word_count(lines, args.output)
    elif args.histogram_out and args.counts_out:
        job_word_count_to(lines, args.histogram_out, args.counts_out)
    else:
        raise SystemExit("word-count needs --output, or both --histogram-out and --counts-out")


def _csv_load(args) -> None:
    from sluice.plans.weather import job_csv_load
    from sluice.sources.text import text_scan

    spark = _session()
    job_csv_load(text_scan(spark, args.input, args.glob, recursive=True), args.table, args.dead_letters)


def _json_stream_load(args) -> None:
    from sluice.sinks.streams import await_all
    from sluice.sources.streams import message_stream_scan
    from sluice.streaming.loads import job_json_stream_load

    spark = _session()
    options = dict(o.split("=", 1) for o in args.option)
    schema = None
    if args.format != "kafka":
        schema = spark.read.format(args.format).options(**options).load(args.source).schema
    stream = message_stream_scan(spark, args.format, args.source, schema, options)
    await_all(job_json_stream_load(stream, args.table, args.checkpoint, args.dead_letters, trigger=args.trigger))


def _file_ingest(args) -> None:
    from sluice.plans.files import job_file_ingest

    spark = _session()
    job_file_ingest(
        spark, args.root, args.glob, args.table, args.dead_letters,
        archive_root=args.archive, quarantine_root=args.quarantine,
    )


def _log_forward(args) -> None:
    from sluice.operators.logs import entry_predicate
    from sluice.sinks.push import HttpSender
    from sluice.sinks.streams import await_all
    from sluice.sources.streams import parquet_stream
    from sluice.streaming.logs import Subscriber, job_log_forward

    spark = _session()
    subs = [Subscriber(n, "pull", output=o) for n, o in (p.split("=", 1) for p in args.pull)]
    subs += [Subscriber(n, "push", sender=HttpSender(u)) for n, u in (p.split("=", 1) for p in args.push)]
    predicate = None
    if args.resource_type:
        predicate = entry_predicate(args.resource_type, args.min_severity)
    queries = job_log_forward(
        spark, parquet_stream(spark, args.entries), args.topic, subs, args.checkpoint, predicate, trigger=args.trigger
    )
    await_all(queries)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("word-count", help="per-line histograms and global word counts")
    p.add_argument("--input", required=True)
    p.add_argument("--glob")
    p.add_argument("--output", help="one root for both outputs, written in a single job")
    p.add_argument("--histogram-out", help="folder for the histograms (with --counts-out)")
    p.add_argument("--counts-out", help="folder for the word counts (with --histogram-out)")
    p.set_defaults(run=_word_count)

    p = jobs.add_parser("csv-load", help="weather CSV lines into the typed weather table")
    p.add_argument("--input", required=True)
    p.add_argument("--glob")
    p.add_argument("--table", required=True)
    p.add_argument("--dead-letters")
    p.set_defaults(run=_csv_load)

    p = jobs.add_parser("json-stream-load", help="JSON employee messages into the Name/Age table")
    p.add_argument("--format", default="parquet")
    p.add_argument("--source")
    p.add_argument("--option", action="append", default=[], help="source option key=value")
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--dead-letters")
    p.add_argument("--trigger", default="available")
    p.set_defaults(run=_json_stream_load)

    p = jobs.add_parser("file-ingest", help="whole files into a table with dead letters and copies")
    p.add_argument("--root", required=True)
    p.add_argument("--glob", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--dead-letters", required=True)
    p.add_argument("--archive")
    p.add_argument("--quarantine")
    p.set_defaults(run=_file_ingest)

    p = jobs.add_parser("log-forward", help="log entries to a topic and on to its subscribers")
    p.add_argument("--entries", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--pull", action="append", default=[], help="name=output folder")
    p.add_argument("--push", action="append", default=[], help="name=endpoint URL")
    p.add_argument("--resource-type")
    p.add_argument("--min-severity", default="WARNING")
    p.add_argument("--trigger", default="available")
    p.set_defaults(run=_log_forward)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
