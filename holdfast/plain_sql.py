"""Reference SQL for each job's output, run in DuckDB against views named after the raw tables.

Each package keeps its queries in its ``sql`` folder. They favor clarity over scalability and serve as
an independent check on the Spark code. A ``$name`` placeholder expands to the named query as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

STATEMENT_PATHS = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its subquery placeholders."""
    template = Template(STATEMENT_PATHS[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    )
