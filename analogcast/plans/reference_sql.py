"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement reads the landed tables as views under their own names. A
``{name}`` placeholder stands for another statement of this folder, inlined
as a subquery. Tests run these next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The statement ``name`` with every ``{other}`` placeholder expanded."""
    text = (_FOLDER / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{([a-z_][a-z0-9_]*)\}", lambda m: reference_sql(m.group(1)), body)


def reference_names() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))
