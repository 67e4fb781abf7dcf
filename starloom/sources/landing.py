"""Landed sale records: which lines count, and binding fields to file headers.

`sale_records` holds every line read from the landing folder, one row per
line, possibly more than once (a line can be read twice), and also lines of
files that are not CSV. A job reads only CSV files, with any letter case of
the extension and at any depth (folders starting with `_` included), and
counts each (source_file, source_line) once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lines import distinct_lines
from starloom.schema import LINEAGE_FIELDS, ROW_ID_ALIASES, SOURCE_FIELDS


def is_csv_path(path: Column | str) -> Column:
    """True for paths ending in '.csv' in any letter case."""
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(p).endswith(F.lit(".csv"))


def csv_records(sale_records: DataFrame) -> DataFrame:
    """Lines of CSV files with the id field named `source_row_id`; repeated reads still present.

    Output: source_file, source_line, then the 50 source fields in order.
    """
    row_id = "id" if "id" in sale_records.columns else "source_row_id"
    return sale_records.where(is_csv_path("source_file")).select(
        *LINEAGE_FIELDS,
        F.col(row_id).alias("source_row_id"),
        *SOURCE_FIELDS[1:],
    )


def landed_records(sale_records: DataFrame, fields: Sequence[str] = tuple(SOURCE_FIELDS)) -> DataFrame:
    """Each line of each CSV file once, with the wanted source fields.

    Repeated reads of one line are equal in every column, so any of them
    serves, and the line's file and number are all that is compared.
    """
    return distinct_lines(csv_records(sale_records).select(*LINEAGE_FIELDS, *fields))


def csv_files(landing_files: DataFrame) -> DataFrame:
    """Landing files that a CSV job reads."""
    return landing_files.where(is_csv_path("file_path"))


def header_presence(landing_files: DataFrame) -> DataFrame:
    """Per CSV file, one boolean per source field: does the header name it (case-sensitively)?

    The first field counts as present under either of its names. Output:
    source_file and `has_<field>` for the 50 fields.
    """
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    flags = []
    for field in SOURCE_FIELDS:
        names = ROW_ID_ALIASES if field == "source_row_id" else (field,)
        present = F.lit(False)
        for name in names:
            present = present | F.array_contains(header, F.lit(name))
        flags.append(present.alias(f"has_{field}"))
    return csv_files(landing_files).select(F.col("file_path").alias("source_file"), *flags)


def conform_to_headers(records: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Bind fields by header name: a field the file's header lacks is NULL in all its rows.

    Header columns outside the 50 never appear, and the output has exactly
    source_file, source_line and the 50 fields in order. The header table has
    one row per file, far fewer than records; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    presence = header_presence(landing_files)
    joined = records.join(presence, on="source_file", how="left")
    return joined.select(
        *LINEAGE_FIELDS,
        *[
            F.when(F.coalesce(F.col(f"has_{field}"), F.lit(False)), F.col(field)).alias(field)
            for field in SOURCE_FIELDS
        ],
    )
