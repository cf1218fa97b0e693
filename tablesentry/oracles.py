"""DuckDB SQL that states the result of jobs whose output is fully determined.

Each statement lives in ``sql/<job name>.sql`` and runs over the stored
tables registered as views under their own names, with the job's default
parameters written into it. Tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracle_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracle_sql()
