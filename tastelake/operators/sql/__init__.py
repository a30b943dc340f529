"""Reference SQL (DuckDB dialect) stating what some queries return, over the raw
inputs registered as views under their names. Used by the tests as an independent
statement of each result."""

import re
from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder. ``{{other}}`` in it stands for the query
    of ``<other>.sql``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({load(m[1])})", text)
