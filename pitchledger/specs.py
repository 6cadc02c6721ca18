"""Reference implementations of the queries in DuckDB SQL, stored in each package's `sql` directory.

They read the input tables through views of the same names and are not designed to scale. Tests use them as an
independent oracle. Within a statement, `${name}` expands to the statement in `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


def load_spec_sql(name: str) -> str:
    """Load `<name>.sql`, recursively expanding its placeholders into subqueries."""
    (path,) = PACKAGE_ROOT.rglob(f"{name}.sql")
    statement = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_spec_sql(match[1])}\n)", statement
    )
