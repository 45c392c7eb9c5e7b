"""Reference implementations in DuckDB SQL, used to independently verify query results."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """List the queries that have a SQL statement, excluding shared subqueries (`_` prefix)."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql`, recursively inlining each `${other}` file as a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def has_all_columns(name: str) -> bool:
    """Return whether a statement selects all columns. Partial ones start with `-- Without`."""
    return not load_statement(name).startswith("-- Without")
