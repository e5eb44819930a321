"""Reference SQL for the named queries, used to test them.

Each ``sql/<query>.sql`` file states in plain DuckDB SQL what its query
returns, over the raw tables registered as views under their own names.  The
files share the definitions in ``sql/common.sql``; a file either continues
that ``WITH`` list (starting with a comma) or is the final ``SELECT``.  One
whose first line reads ``-- continues <name>`` also has those of ``<name>.sql``.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "ballotlens.plans.sql"
CONTINUES = "-- continues "
SHARED = ("common", "line_scans", "slice", "archived_rolls", "precinct_places")


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(query: str) -> str:
    """The complete reference statement for one query."""
    statement = _read(query)
    first, _, rest = statement.partition("\n")
    if first.startswith(CONTINUES):
        statement = _read(first.removeprefix(CONTINUES).strip()) + rest
    return "WITH " + _read("common").strip() + "\n" + statement


def reference_queries() -> list[str]:
    """Names of the queries that have a reference statement."""
    names = [p.name[: -len(".sql")] for p in resources.files(_PACKAGE).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in SHARED)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_queries()}
