"""CSV downloads of the risk list and of recent weekly series."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

# Names are written exactly: Spark's CSV writer trims surrounding spaces by default.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

RISK_CSV_COLUMNS = ("athlete", "ratio", "status", "colour")
RECENT_CSV_COLUMNS = ("week_no", "week_close_text", "load", "acute", "chronic", "ratio")

# Characters that Spark writes as %XX in the folder name of a partition value.
_ESCAPED = re.compile(r'[\x01-\x1f\x7f"#%\'*/:=?\\{\[\]^]')


def write_risk_csv(critical: DataFrame, out_dir: str, metrics: Sequence[str]) -> dict[str, str]:
    """One CSV per metric with header athlete, ratio, status, colour, highest ratio first.

    Every listed metric gets a file, with only the header when no athlete
    is critical. Returns metric -> folder holding that metric's file.
    ``out_dir`` is a new folder.
    """
    rows = critical.select(
        "metric", "rank", "athlete", "ratio", F.col("zone").alias("status"), F.col("color").alias("colour")
    )
    paths = {metric: os.path.join(out_dir, f"metric={metric}") for metric in metrics}
    filled = {r["metric"] for r in rows.select("metric").distinct().collect()}
    listed = rows.filter(F.col("metric").isin(*metrics)).repartition("metric").sortWithinPartitions("metric", "rank")
    listed.select("metric", *RISK_CSV_COLUMNS).write.options(**CSV_OPTIONS).partitionBy("metric").csv(out_dir)
    for metric in set(metrics) - filled:
        rows.select(*RISK_CSV_COLUMNS).limit(0).coalesce(1).write.options(**CSV_OPTIONS).csv(paths[metric])
    return paths


def file_names(athletes: DataFrame) -> DataFrame:
    """``athlete, athlete_file`` for every athlete: spaces become underscores, and names that then agree are numbered."""
    names = athletes.select("athlete").distinct().withColumn("_file", F.regexp_replace("athlete", " ", "_"))
    number = F.row_number().over(Window.partitionBy("_file").orderBy("athlete"))
    return names.withColumn("_n", number).select(
        "athlete", F.when(F.col("_n") == 1, F.col("_file")).otherwise(F.concat_ws("_", "_file", "_n")).alias("athlete_file"))


def write_recent_weeks_csv(recent: DataFrame, out_dir: str) -> None:
    """One CSV with header per athlete and metric, in ``athlete_file=<name>/metric=<metric>``, oldest week first.

    There are as many files as series, each of a few lines. Spark's own writer takes many
    times longer to create such a file than to fill it, and moves all of them one by one at the
    end. So Spark makes the text of each file, and the tasks write it themselves. ``out_dir`` is
    a new folder, a path or a URI that ``pyarrow.fs`` knows; ``_SUCCESS`` appears in it last.
    """
    files, root = _located(out_dir)
    if files.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{out_dir} already exists")
    keyed = recent.join(file_names(recent), "athlete")
    line = F.to_csv(F.struct(*RECENT_CSV_COLUMNS), {k: str(v).lower() for k, v in CSV_OPTIONS.items()})
    lines = F.array_sort(F.collect_list(F.struct("week_no", line.alias("line"))))["line"]
    text = F.concat_ws("\n", F.lit(",".join(RECENT_CSV_COLUMNS)), lines, F.lit(""))
    keyed.groupBy("athlete_file", "metric").agg(text.alias("text")).foreachPartition(lambda series: _write_series(series, out_dir))
    files.create_dir(root, recursive=True)
    files.open_output_stream(f"{root}/_SUCCESS").close()


def _located(folder: str) -> tuple[fs.FileSystem, str]:
    local = re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder) if "://" in local else (fs.LocalFileSystem(), os.path.abspath(local))


def _write_series(series: Iterator[Row], out_dir: str) -> None:
    """Write the ``text`` of each series; a file appears complete, and a repeated task replaces it."""
    files, root = _located(out_dir)
    for row in series:
        name = _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", row["athlete_file"]) or "__HIVE_DEFAULT_PARTITION__"
        folder = f"{root}/athlete_file={name}/metric={row['metric']}"
        part = f"{folder}/.{uuid.uuid4().hex}"
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(part) as out:
            out.write(row["text"].encode())
        files.move(part, f"{folder}/part-00000.csv")
