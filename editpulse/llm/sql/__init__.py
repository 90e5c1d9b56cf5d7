"""DuckDB SQL reference implementations that tests use to validate the corpus queries."""

from importlib.resources import files


def statement(name: str) -> str:
    """Read `<name>.sql` from this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
