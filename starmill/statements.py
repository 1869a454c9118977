"""Reference DuckDB SQL for each named query. Tests compare the Spark jobs' results against these statements.

Each statement lives in `sql/<name>.sql` in its query's package and reads the feeds as tables. Header lines
such as `-- uses: a, b as c` declare dependencies on other statements, with optional aliases.
A first line `-- apart: d` declares a dependency resolved in its own scope, where those aliases do not apply.
"""

from pathlib import Path

_USES, _APART = "-- uses:", "-- apart:"


def find_statement_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions."""
    sql_files, ctes = find_statement_files(), {}

    def collect_ctes(statement_name: str) -> None:
        if statement_name in ctes:
            return
        sql = sql_files[statement_name].read_text(encoding="utf-8").strip()
        if sql.startswith(_APART):
            header, _, sql = sql.partition("\n")
            ctes.update(
                {
                    dep: statement(dep)
                    for dep in header.removeprefix(_APART).replace(",", " ").split()
                }
            )
        while sql.startswith(_USES):
            header, _, sql = sql.partition("\n")
            for dep in header.removeprefix(_USES).split(","):
                dep, _, alias = dep.strip().partition(" as ")
                collect_ctes(dep)
                if alias:
                    ctes[alias] = f"SELECT * FROM {dep}"
        ctes[statement_name] = sql

    collect_ctes(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
