"""DuckDB statements of what the jobs return, used to test them.

Each ``sql/<job>.sql`` file states one job's result over the raw tables,
registered as views under their own names. Shared steps are written once
as named fragments and prefixed as common table expressions.
"""

from __future__ import annotations

import functools
import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Common table expressions available to every statement, in dependency order.
FRAGMENTS: tuple[tuple[str, str], ...] = (
    ("sessions", "session_rows"),
    ("persons", "folded_persons"),
    ("observations", "session_observations"),
    ("weeks", "athlete_weeks"),
    ("acr", "athlete_acr"),
    ("latest", "athlete_latest"),
    ("hist", "analysed_history"),
    ("day_rows", "latest_day_rows"),
    ("sess", "latest_session_rows"),
    ("info", "latest_session_info"),
    ("roster", "session_roster"),
    ("means", "session_means_long"),
    ("baseline", "history_baseline"),
    ("prior", "prior_rows"),
    ("recent", "recent_stats"),
    ("cmp", "comparison_rows"),
    ("sheet", "sheet_cells"),
)


# Jobs whose final result equals another job's: streaming and incremental
# versions end with exactly the table their batch job computes.
SAME_RESULT: dict[str, str] = {
    "streaming_weekly_load": "weekly_load",
    "streaming_risk_monitor": "latest_week",
    "incremental_session_store": "load_sessions",
    "streaming_workbook_ingest": "ingest_workbooks",
    "incremental_baseline": "historical_baseline",
}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


@functools.lru_cache(maxsize=1)
def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    fragment_files = {f for _, f in FRAGMENTS}
    ctes = ",\n".join(f"{alias} AS (\n{_body(_read(f))}\n)" for alias, f in FRAGMENTS)
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        name, ext = os.path.splitext(fn)
        if ext != ".sql" or name in fragment_files:
            continue
        body = _body(_read(name))
        joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
        out[name] = f"WITH {ctes}{joiner}{body}"
    for name, same in SAME_RESULT.items():
        out[name] = out[same]
    return out
