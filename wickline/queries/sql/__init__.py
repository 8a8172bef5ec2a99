"""DuckDB reference implementations of the queries, written for readability rather than speed.

Each statement reads the landed tables as views and expects the UTC time zone. Its first line may
be `-- uses: a, b as c`, listing other statements that it reads as tables. With `as`, `b` replaces
the table `c` in all subsequent statements.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """Build a standalone SQL statement, inlining its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    if not ctes:
        return _read_sql_file(name)
    cte_definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    header = _read_sql_file(name).partition("\n")[0]
    for dependency in (
        header.removeprefix(_USES_PREFIX).split(",")
        if header.startswith(_USES_PREFIX)
        else []
    ):
        source, _, alias = dependency.strip().partition(" as ")
        if (alias or source) not in ctes:
            _collect_ctes(source, ctes)
            ctes[alias or source] = _read_sql_file(source)
