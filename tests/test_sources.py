"""CSV line numbering, parsing, quarantine and staging, on small files that
the tests write themselves (all flight values below are made up)."""

import bz2
import gzip
import os
import tempfile
import time

from contrail.functions import parse_decimal
from contrail.operators.cleaning import FLIGHT_COLUMNS
from contrail.session import shared_table
from contrail.streaming.ingest import ingest_flight_files

HEADER = ",".join(FLIGHT_COLUMNS).replace("DayofMonth", "DayOfMonth")


def flight_line(year, i, carrier='"C1"'):
    return (f"{year},1,{1 + i % 28},3,{700 + i},700,900,905,{carrier},{i},N{i},120,125,100,5,{i % 9},"
            f"AAA,BBB,500,6,10,0,,0,NA,NA,NA,NA,NA")


def write(path, lines, opener=open):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with opener(path, "wt", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")


def year_file(year, n, extra=()):
    lines = [HEADER] + [flight_line(year, i) for i in range(n)]
    for pos, line in extra:
        lines.insert(pos, line)
    return lines


def test_incremental_ingest_survives_restarts(spark):
    root = tempfile.mkdtemp()
    src, dest, ckpt = f"{root}/src", f"{root}/staged", f"{root}/ckpt"
    glob = src + "/*/*/*"
    write(f"{src}/ontime/2007/a.csv", year_file(2007, 10))
    write(f"{src}/ontime/2007/b.csv.gz", year_file(2007, 7), gzip.open)
    first = ingest_flight_files(spark, glob, dest, ckpt, max_files=1).count()
    assert first == 17
    # Nothing new: a restart adds nothing.
    assert ingest_flight_files(spark, glob, dest, ckpt, max_files=1).count() == 17
    write(f"{src}/ontime/2008/c.csv.bz2", year_file(2008, 4), bz2.open)
    # The same name delivered again with other content is not taken again.
    write(f"{src}/ontime/2007/a.csv", year_file(2007, 2))
    out = ingest_flight_files(spark, glob, dest, ckpt, max_files=1)
    assert out.count() == 21
    assert out.select("file_name", "line_no").distinct().count() == 21


def test_ingest_takes_old_files_and_none_twice(spark):
    root = tempfile.mkdtemp()
    src, dest, ckpt = f"{root}/src", f"{root}/staged", f"{root}/ckpt"
    write(f"{src}/ontime/2007/new.csv", year_file(2007, 10))
    assert ingest_flight_files(spark, src + "/*/*/*", dest, ckpt).count() == 10
    write(f"{src}/ontime/2007/old.csv", year_file(2007, 5))
    month_ago = time.time() - 30 * 86_400
    os.utime(f"{src}/ontime/2007/old.csv", (month_ago, month_ago))
    assert ingest_flight_files(spark, src + "/*/*/*", dest, ckpt).count() == 15
    write(f"{src}/ontime/2007/old.csv", year_file(2007, 6))
    assert ingest_flight_files(spark, src + "/*/*/*", dest, ckpt).count() == 15


def test_shared_table_follows_a_table_replaced_in_place(spark):
    path = f"{tempfile.mkdtemp()}/t.parquet"
    for rows in (10, 20):
        spark.range(rows).coalesce(1).write.mode("overwrite").parquet(path)
        source = spark.read.parquet(path)
        assert shared_table(spark, "replaced", source, lambda source=source: source).count() == rows


def test_numbers_end_with_the_text(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "v string").select(parse_decimal("v").alias("n")).collect()
    assert [r.n for r in rows] == [12.0, None]
