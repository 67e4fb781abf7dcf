"""DuckDB twins of the queries, used to test the Spark plans.

A query with a twin has `<name>.sql` in the `sql/` folder beside its code
(`plans/sql/` for batch queries, `streaming/sql/` for streaming ones): a
final SELECT, which may use the shared views of `plans/sql/star_views.sql`
(landed lines, raw table, typed records, business keys, dimensions, fact,
joined sales, marts) when it starts with the line `-- uses star_views`.
The views restate the rules in plain SQL over the same Parquet tables.
"""

from __future__ import annotations

import os

_PACKAGE = os.path.dirname(os.path.dirname(__file__))
_FOLDERS = [os.path.join(_PACKAGE, "plans", "sql"), os.path.join(_PACKAGE, "streaming", "sql")]
_SHARED_MARK = "-- uses star_views"


def _read(name: str) -> str | None:
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                return fh.read()
    return None


def reference_sql(name: str) -> str | None:
    """Full DuckDB SQL for query `name`, or None when it has no twin."""
    body = _read(name)
    if body is None or name == "star_views":
        return None
    if body.lstrip().startswith(_SHARED_MARK):
        return (_read("star_views") or "") + "\n" + body
    return body
