"""DuckDB SQL reference implementations of the named queries, used to cross-check the Spark jobs.

Each table is exposed as a view of the same name. Statements may use the CTEs in `_shared.sql`.
"""

from __future__ import annotations

from importlib import resources


def load_statements() -> dict[str, str]:
    """Load the complete SQL statement for each query that has one, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(
            resources.files(__name__).iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }


def with_shared_ctes(statement: str) -> str:
    """Wrap `statement` in a subquery and prepend the shared CTEs."""
    shared_ctes = (resources.files(__name__) / "_shared.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
