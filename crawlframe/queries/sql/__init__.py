"""DuckDB reference queries for the relational jobs, each in a file named after its job.

They use naive implementations, with plain windows and all-pairs joins, and so serve as an independent check on
small data. Statements may reference the shared CTEs in `common/`.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load a job's SQL statement, ready to run against views named after the input tables."""
    return _prepend_ctes((_SQL_DIR / f"{name}.sql").read_text())


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by job name."""
    return {
        path.stem: load_statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def _prepend_ctes(sql: str) -> str:
    cte_paths = [
        path for path in sorted(_SQL_DIR.glob("common/*.sql")) if path.stem in sql
    ]
    ctes = ",\n".join(
        f"{path.stem} AS (\n{_prepend_ctes(path.read_text())})" for path in cte_paths
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if cte_paths else sql
