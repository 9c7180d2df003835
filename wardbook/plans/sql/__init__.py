"""Expected results stated as DuckDB SQL over the warehouse tables (registered as
views under their table names), one file per job, named after the job."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
