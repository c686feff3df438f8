"""Plans: the jobs that wire sources and operators into tables and reports.

Each public job takes ``(spark, folder)`` -- a folder of landed Parquet tables --
and returns a lazy DataFrame; the DataFrame-level builders beside them take
and return DataFrames so they compose and test without files.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def sql_text(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns, written independently of its plan.

    Tests run it over the same Parquet tables (registered as views under their
    table names) and compare results with the DataFrame job.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Jobs that have such a SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
