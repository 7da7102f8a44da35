"""Reference SQL implementations of the plans, in DuckDB's dialect.

They favour clarity over performance, and the tests compare each plan with its reference query.
A ``{{name}}`` placeholder in a file expands to the contents of ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load a statement and expand its placeholders. It queries views named after the input tables."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{statement(f'shared/{match[1]}')}", template
    )
