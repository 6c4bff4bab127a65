"""Reference implementations of the queries in plain DuckDB SQL, using the source table names.

Each statement lives in a ``sql`` directory next to the code it mirrors. The statements are written
for clarity rather than scale, so tests use them as an independent source of expected results.
"""

import re
from pathlib import Path


def list_statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql(name: str) -> str:
    """Load the SQL statement ``name``, including its dependencies as CTEs."""
    return prepend_dependency_ctes(list_statement_files()[name].read_text())


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the statements listed in a ``-- uses: a, b`` line as CTEs."""
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{load_sql(name)})" for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
