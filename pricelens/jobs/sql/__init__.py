"""Reference SQL (DuckDB dialect) stating what some jobs return, used by
the tests to check the Spark plans independently.

``{{name}}`` in a query stands for the query of that file. Files whose name
starts with ``_`` are only parts of others.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql")) as f:
        return re.sub(r"\{\{(\w+)\}\}", lambda part: "\n" + _read(part[1]), f.read())


def reference_sql() -> dict[str, str]:
    """Every reference query of this folder, by job name."""
    names = sorted(name[:-4] for name in os.listdir(HERE) if name.endswith(".sql") and not name.startswith("_"))
    return {name: _read(name) for name in names}
