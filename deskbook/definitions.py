"""Reference SQL definitions of the job outputs.

Each package's `sql` directory holds straightforward DuckDB queries that define what its jobs return, with no regard
for scalability. The tests compare the Spark jobs against them. A file declares its dependencies with a line
`-- uses: first, second`. To run another query on different input, it inlines that query with a `{name}` placeholder.
"""

import re
from pathlib import Path

SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def render_sql(name: str) -> str:
    """Render the named query as a self-contained statement over the source tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = SQL_PATHS[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
                lambda match: render_sql(match[1]), sql
            )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
