"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

A statement reads the tables under their own names. ``$name`` stands for the statement in
``name.sql``, as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    """The statement ``name`` with the statements that it uses filled in."""
    text = (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\$([a-z_]+)", lambda use: f"(\n{load_sql(use.group(1))})", text)


def has_sql(name: str) -> bool:
    """Whether there is a statement called ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
