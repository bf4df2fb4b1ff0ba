"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for what it computes. Tests run a file over the same
tables, registered as views under their table names, and compare it with
the job. ``{{name}}`` placeholders are filled with other files of this folder.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL of ``<name>.sql`` with its placeholders filled in."""
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
