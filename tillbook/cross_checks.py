"""Reference SQL queries for validating plan results with DuckDB on small datasets.

Each query is in the ``sql`` directory next to the code it validates. The queries favour clarity
over scalability and expect each input table to be registered as a view of the same name.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_INPUTS_SQL_PATH = _PACKAGE / "sources" / "sql" / "prepared_inputs.sql"


def with_input_ctes(query: str) -> str:
    """Prefix ``query`` with the shared CTEs that cast and join the input tables."""
    return f"{_INPUTS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_statements() -> dict[str, str]:
    """Load a self-contained query for each plan expressible in SQL, keyed by plan name."""
    return {
        path.stem: with_input_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE.rglob("*.sql"))
        if path != _INPUTS_SQL_PATH
    }
