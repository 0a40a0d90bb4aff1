"""Jobs: each reads the landed tables under a root folder and runs an operator chain.

Every job takes ``(spark, root)`` and returns a DataFrame; parameters have the
defaults documented on each operator.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what a job returns, by job name, over the landed tables as views."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
