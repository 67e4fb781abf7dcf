"""Streaming landing: each line once across batches, restart without loss or double counting.

The records are made up for the test.
"""

import glob
import os
import re
import shutil
import tempfile

from starloom.operators.lines import line_words, unseen_lines
from starloom.schema import SOURCE_FIELDS

FIELDS = ["id"] + SOURCE_FIELDS[1:]
SCHEMA = "source_file string, source_line long, " + ", ".join(f"{f} string" for f in FIELDS)


def record(file, line, date, amount, product="Ball"):
    values = {f: None for f in FIELDS}
    values.update(id=str(line), sale_date=date, sale_total_price=amount, product_name=product, sale_quantity="1")
    return (file, line, *[values[f] for f in FIELDS])


def drop_file(spark, folder, name, rows, mtime):
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(staging, "out"))
    part = glob.glob(os.path.join(staging, "out", "part-*.parquet"))[0]
    target = os.path.join(folder, f"{name}.parquet")
    shutil.copyfile(part, target)
    os.utime(target, (mtime, mtime))


def test_landing_does_not_shuffle_records(spark, capsys):
    lines = spark.createDataFrame([record("l/a.csv", n, "1/5/2021", "1") for n in range(9)], SCHEMA).localCheckpoint()
    unseen = unseen_lines(lines, line_words(lines.where("source_line < 4")))
    unseen.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(r.source_line for r in unseen.collect()) == [4, 5, 6, 7, 8]
