"""DuckDB SQL stating what each query returns, for checking the Spark jobs.

Each ``sql/{name}.sql`` reads the input tables registered as views under their
table names (``listen_records``, ``api_responses``, ...) in a UTC session. The
statements favour plainness over scale; they are specifications, not jobs.
``${other}`` in a statement stands for the text of ``sql/other.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def filled_in(text: str) -> str:
    """A statement with the others that it names written out."""
    return re.sub(r"\$\{(\w+)\}", lambda match: reference_sql(match[1]), text)


def reference_sql(name: str) -> str:
    return filled_in((SQL_DIR / f"{name}.sql").read_text())


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
