"""Reference implementations of the queries in DuckDB SQL, used to validate results independently."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql`. Statements that omit model-derived columns note this at the top."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
