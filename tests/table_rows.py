"""Rows of Spark and DuckDB results in one comparable form."""

from __future__ import annotations

import math
import os


def normalise(value, digits: int = 6):
    """A hashable, rounding-tolerant form of a result cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 6) -> list:
    return sorted((normalise(tuple(r), digits) for r in df.collect()), key=repr)


def duckdb_rows(data_dir: str, sql: str, digits: int = 6) -> list:
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[:-8]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{name}'")
            # The same rows with their position in the file, for "last wins" rules.
            con.execute(f"CREATE VIEW {table}_numbered AS SELECT * FROM read_parquet("
                        f"'{data_dir}/{name}', file_row_number = true)")
    rows = con.execute(sql).fetchall()
    return sorted((normalise(tuple(r), digits) for r in rows), key=repr)
