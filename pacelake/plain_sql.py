"""Load the DuckDB reference queries that define each job's expected output from the input tables.

`<package>/sql/<job>.sql` sits next to the job's code. It favors readability over scalability and is
independent of the Spark plan; the tests compare the two results. A statement can include
`operators/sql/_<name>.sql` as a subquery with the `{{name}}` placeholder.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_statements(root: Path = _PACKAGE) -> dict[str, str]:
    """Load and expand the reference queries under `root`, keyed by job name."""
    return {
        path.stem: expand_placeholders(path.read_text("utf-8"))
        for path in sorted(root.glob("*/sql/[!_]*.sql"))
    }


def expand_placeholders(statement: str) -> str:
    """Recursively replace each `{{name}}` placeholder with its subquery."""

    def load_subquery(match: re.Match) -> str:
        return (
            "(\n"
            + expand_placeholders(
                (_PACKAGE / "operators" / "sql" / f"_{match[1]}.sql").read_text("utf-8")
            )
            + ")"
        )

    return _PLACEHOLDER_PATTERN.sub(load_subquery, statement)
