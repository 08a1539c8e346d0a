"""Reference DuckDB SQL for each plan, using the plan's default dates.

The statements favor clarity over performance. They query the archive tables by name, and the
tests check each plan's output against its reference statement.
"""

from importlib.resources import files

_SHARED_CTES_FILE = "_shared_steps.sql"


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL statement."""
    file_names = {entry.name for entry in files(__name__).iterdir()} - {
        _SHARED_CTES_FILE
    }
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a plan's complete SQL statement, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(f"{name}.sql"))


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` so shared CTEs such as ``versions`` and ``change_events`` are in scope."""
    return f"{_read_sql_file(_SHARED_CTES_FILE)}\nSELECT * FROM (\n{query}\n)"


def _read_sql_file(file_name: str) -> str:
    return files(__name__).joinpath(file_name).read_text(encoding="utf-8")
