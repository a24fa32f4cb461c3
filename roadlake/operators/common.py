"""Small column helpers used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """The value, or NULL when it is NaN, so aggregates skip NaN like NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def not_null(df: DataFrame, *names: str) -> DataFrame:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return df.where(cond)


def nulls_last_key(c: Column | str) -> list[Column]:
    """Sort expressions that order ``c`` ascending with NULL after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


# SQL fragments for the reference SQL kept beside the jobs.  They state each
# job's result in plain SQL over the tables (DuckDB dialect), as tests.


def sql_coordinate(location: str, index: int) -> str:
    """The ``index``-th element of a JSON position array, when it is a number."""
    return (
        f"(CASE WHEN json_valid({location}) AND json_type({location}, '$[{index}]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract({location}, '$[{index}]') AS DOUBLE) END)"
    )


def sql_strip(text: str) -> str:
    return f"regexp_replace({text}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


def sql_condition(text: str) -> str:
    """Weather condition: stripped, first letter upper case, the rest lower case."""
    s = sql_strip(text)
    return f"(upper(substr({s}, 1, 1)) || lower(substr({s}, 2)))"


def sql_incident(type_col: str) -> str:
    return f"({type_col} IS NOT NULL AND lower({sql_strip(type_col)}) <> 'none')"


def sql_finite(col: str) -> str:
    return f"(CASE WHEN NOT isnan({col}) THEN {col} END)"


def sql_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


def sql_utc(ts: str) -> str:
    """A timestamp as UTC wall-clock time, whatever the session zone."""
    return f"timezone('UTC', {ts})"


def row_fingerprint(df: DataFrame) -> Column:
    """A 128-bit fingerprint of the whole row: two seeded 64-bit hashes over
    every column and the pattern of its NULLs (NaN and -0.0 as Spark's
    grouping treats them)."""
    cols = [F.col(c) for c in df.columns]
    # Which columns are NULL, as bits of one number (hashing skips NULLs).
    nulls = sum(F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(df.columns))
    return F.struct(F.xxhash64(F.lit(17), nulls, *cols).alias("a"), F.xxhash64(F.lit(101), nulls, *cols).alias("b"))


def distinct_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of the rows of ``df`` with exact repeats removed.

    Only the kept columns and a fingerprint of the whole row are shuffled, not
    the whole row: a redelivered record with a long text costs 16 bytes.
    """
    return df.select(*keep, row_fingerprint(df).alias("_row")).dropDuplicates(["_row"]).drop("_row")
