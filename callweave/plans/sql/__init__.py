"""DuckDB SQL equivalents of selected jobs, run against the exported tables. Timestamps are timezone-naive UTC."""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
