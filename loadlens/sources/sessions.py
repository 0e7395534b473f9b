"""The clean session table every analysis reads.

Device exports land in ``gps_rows`` with repeated copies, NaN loads, free
text shifts and clock times. ``load_sessions`` turns them into one row per
export row, dated to the day, with a normalised shift and a season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.config import METRICS
from loadlens.functions.dates import session_day
from loadlens.functions.numbers import nan_to_null
from loadlens.functions.text import normalize_shift

SESSION_COLUMNS: tuple[str, ...] = (
    "row_id", "upload_id", "session_ts", "session_day", "season", "athlete",
    "squad", "shift", "shift_norm", "match_day", "drill", *METRICS,
)


def shape_sessions(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row-wise part of the session table: day, season, shift code, NaN as NULL.

    Works on batch and streaming frames alike; it neither filters nor
    removes copies. ``keep`` names extra export columns (for example
    ``received_at``) to carry along at the end. A metric or match-day column
    that the export lacks is NULL.
    """
    day = session_day(F.col("session_ts"))
    optional = lambda name, kind: F.col(name) if name in rows.columns else F.lit(None).cast(kind).alias(name)
    return rows.select(
        "row_id",
        "upload_id",
        F.col("session_ts").cast("timestamp_ntz").alias("session_ts"),
        day.alias("session_day"),
        F.year(day).alias("season"),
        "athlete",
        "squad",
        "shift",
        normalize_shift(F.col("shift")).alias("shift_norm"),
        optional("match_day", "string"),
        "drill",
        *[nan_to_null(optional(m, "double")).alias(m) for m in METRICS],
        *keep,
    )


def load_sessions(gps_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Session table from device export rows.

    Rows without a session date are dropped first; rows sharing a row_id
    are identical copies and one is kept.
    """
    return unique_rows(dated_rows(gps_rows, keep))


def dated_rows(gps_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shaped session rows with a date, copies not yet removed.

    Copies share every column, so filters, semi and anti joins and
    idempotent aggregates (max, min, distinct) give the same answer before
    and after removing them; jobs remove copies only after such steps, on
    the rows that are left, instead of shuffling the whole export first.
    """
    return shape_sessions(gps_rows.filter(F.col("session_ts").isNotNull()), keep)


def unique_rows(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per row_id, keeping ``columns`` (default: all, row_id included).

    Rows sharing a row_id are identical copies, so a hash ``distinct`` over
    the kept columns removes them. It keeps the shuffle to the columns a job
    uses and avoids the sort-based aggregation that ``dropDuplicates``
    needs for text columns.
    """
    cols = list(rows.columns if columns is None else columns)
    if "row_id" not in cols:
        cols.insert(0, "row_id")
    return rows.select(*cols).distinct()


def content_digest(rows: DataFrame, content: Sequence[str]) -> Column:
    """128 bits over the content columns; -0.0 counts as 0, every NaN is the same, and NULL differs from any value."""
    doubles = {f.name for f in rows.schema.fields if f.dataType.typeName() == "double"}
    values = [F.col(c) + F.lit(0.0) if c in doubles else F.col(c) for c in content]
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in content])
    return F.struct(F.xxhash64(missing, *values).alias("a"), F.xxhash64(*reversed(values), missing).alias("b"))


def write_sessions(sessions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the session table as parquet partitioned by season."""
    sessions.write.mode(mode).partitionBy("season").parquet(path)
