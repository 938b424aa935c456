"""Expected-result SQL for the jobs, as DuckDB queries over the input tables.

Each ``sql/<name>.sql`` file states, in plain SQL over the tables registered
as views under their own names, what the job of the same name returns.  Jobs
whose result equals another's (a stream and its batch job, for instance)
share a file.  The test suite compares every job with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose expected result is stated by another job's SQL file.
SHARED_SQL = {
    "player_weeks_stream_leaderboard": "qb_leaderboard_completion",
    "flagged_readings": "air_check_suite",
    "cleaned": "air_sentinel_clean",
    "wrapped_readings": "readings",
    "text_range_check_skipped": "readings",
    "qb_season_rows": "qb_season_table",
    "date_counts_round_trip": "air_date_counts",
}


def sql_for(name: str) -> str:
    """The SQL text stating the result of job ``name``; ``@job`` in it stands for the SQL of another job."""
    text = (SQL_DIR / f"{SHARED_SQL.get(name, name)}.sql").read_text()
    return re.sub(r"@(\w+)", lambda job: sql_for(job[1]).strip().rstrip(";"), text)


def oracle_queries() -> dict[str, str]:
    """All jobs with expected-result SQL, by job name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql")) + sorted(SHARED_SQL)
    return {name: sql_for(name) for name in names}
