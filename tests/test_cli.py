"""The command line runs the jobs end to end on small inputs built by the test."""

from __future__ import annotations

import os

from sluice.__main__ import main
from sluice.sinks.tables import read_table


def test_word_count_and_csv_load_from_the_command_line(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/a.txt", "w") as f:
        f.write("the cat the\n\nHi, hi!\n")
    main(["word-count", "--input", f"{tmp_dir}/in", "--output", f"{tmp_dir}/wc"])
    counts = {r.value for r in spark.read.text(f"{tmp_dir}/wc/output=counts").collect()}
    assert counts == {"the: 2", "cat: 1", "Hi: 1", "hi: 1"}
    hist = sorted(r.value for r in spark.read.text(f"{tmp_dir}/wc/output=histogram").collect())
    assert hist == sorted(["{cat=1, the=2}", "{=1}", "{=1, Hi=1, hi=1}"])
    main(["word-count", "--input", f"{tmp_dir}/in", "--histogram-out", f"{tmp_dir}/h", "--counts-out", f"{tmp_dir}/c"])
    assert {r.value for r in spark.read.text(f"{tmp_dir}/c").collect()} == counts

    os.makedirs(f"{tmp_dir}/csv")
    with open(f"{tmp_dir}/csv/w.csv", "w") as f:
        f.write("City,Temp,Month,Date\nOslo,-4,January,2022-01-15\nBern\n")
    main(["csv-load", "--input", f"{tmp_dir}/csv", "--table", f"{tmp_dir}/t", "--dead-letters", f"{tmp_dir}/d"])
    assert [tuple(r)[:2] for r in read_table(spark, f"{tmp_dir}/t").collect()] == [("Oslo", -4)]
    assert [r.exception_type for r in read_table(spark, f"{tmp_dir}/d").collect()] == ["MISSING_REQUIRED"]
