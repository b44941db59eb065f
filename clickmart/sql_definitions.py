"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each is stored in a `sql` directory next to the query's code. They favor readability over scale, generating every
pair and sorting every click. Tests compare the Spark jobs against them. `{{name}}` expands to the text of `name.sql`.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _FILES


def sql_definition(name: str) -> str:
    """Return the fully expanded SQL for the query `name`. It expects each input table as a view of the same name."""
    template = _FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: sql_definition(match[1]), template)
