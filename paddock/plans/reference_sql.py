"""DuckDB SQL stating what several jobs return, kept beside the jobs as tests of them.

Each ``sql/<name>.sql`` file computes the named job's rows straight from the
raw feed tables, registered as views under their feed names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
