"""Header binding and header checks on small made-up records."""

from starloom.schema import SOURCE_FIELDS
from starloom.sources.landing import conform_to_headers, csv_records, landed_records

FIELDS = ["id"] + SOURCE_FIELDS[1:]


def records(spark, rows):
    schema = "source_file string, source_line long, " + ", ".join(f"{f} string" for f in FIELDS)
    full = [(f, n, *[values.get(c) for c in FIELDS]) for f, n, values in rows]
    return spark.createDataFrame(full, schema)


def files(spark, rows):
    return spark.createDataFrame(rows, "file_path string, size_bytes long, header array<string>")


def test_fields_missing_from_the_header_are_null(spark):
    header = ["source_row_id"] + [f for f in SOURCE_FIELDS[1:] if f != "customer_age"] + ["notes"]
    recs = records(
        spark,
        [
            ("l/a.csv", 1, {"id": "7", "customer_age": "33", "customer_email": "x@example.test"}),
            ("l/a.csv", 1, {"id": "7", "customer_age": "33", "customer_email": "x@example.test"}),
            ("l/b.csv.bak", 1, {"id": "8"}),
            ("l/c.csv", 1, {"id": "9", "customer_email": "y@example.test"}),
        ],
    )
    landing = files(spark, [("l/a.csv", 1, header), ("l/b.csv.bak", 1, header)])
    out = {r.source_file: r for r in conform_to_headers(landed_records(recs), landing).collect()}
    assert set(out) == {"l/a.csv", "l/c.csv"}
    a = out["l/a.csv"]
    assert a.source_row_id == "7" and a.customer_age is None and a.customer_email == "x@example.test"
    assert all(v is None for k, v in out["l/c.csv"].asDict().items() if k not in ("source_file", "source_line"))
    assert conform_to_headers(landed_records(recs), landing).columns == ["source_file", "source_line"] + SOURCE_FIELDS


def test_csv_records_keep_case_variants_of_the_extension(spark):
    recs = records(spark, [("a/X.CSV", 1, {"id": "1"}), ("a/y.Csv", 2, {"id": "2"}), ("a/z.txt", 3, {"id": "3"})])
    assert sorted(r.source_file for r in csv_records(recs).collect()) == ["a/X.CSV", "a/y.Csv"]
