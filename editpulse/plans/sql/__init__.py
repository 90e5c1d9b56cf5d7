"""What each query must return, stated directly in DuckDB SQL over the tables of a capture.

The statements assume a UTC session. They favour plainness over speed, and the tests hold the
queries to them.
"""

from importlib.resources import files


def equivalent_sql() -> dict[str, str]:
    """The SQL of every query that has one, by the query's name."""
    statements = sorted(files(__name__).iterdir(), key=lambda entry: entry.name)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in statements
        if entry.name.endswith(".sql")
    }
