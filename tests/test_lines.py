import random

from starloom.operators.lines import distinct_lines

LINES = [("a.csv", n) for n in (1, 2, 3, 63, 64, 65, 66, 4095, 4096, 4097, 4160, 9000, 10**12)] + [("b/c.csv", n) for n in range(40, 300, 3)] + [("_d.csv", 5)]


def records(spark, lines):
    rows = [(file, line, f"{file}:{line}") for file, line in lines]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "source_file string, source_line long, value string").repartition(3)


def test_lines_with_gaps_and_copies_are_numbered_in_order(spark):
    repeated = LINES + LINES[4:9] + LINES[20:50] + LINES[4:6]
    found = distinct_lines(records(spark, repeated), "key").collect()
    assert sorted((r.key, r.source_file, r.source_line, r.value) for r in found) == [
        (n, file, line, f"{file}:{line}") for n, (file, line) in enumerate(sorted(LINES), 1)
    ]


def test_each_line_comes_once_and_lines_without_number_stay_one_per_file(spark):
    found = distinct_lines(records(spark, LINES + LINES[:7] + [("a.csv", None)] * 2)).collect()
    assert sorted(r.value for r in found) == sorted([f"{file}:{line}" for file, line in LINES] + ["a.csv:None"])


def test_records_stay_where_they_are(spark):
    """Only the index is sent around; a shuffle of whole records grows with their fifty fields."""
    plan = distinct_lines(records(spark, LINES).localCheckpoint(), "key")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "strategy=broadcast" in plan
