"""DuckDB SQL that states what each query returns, used as a test oracle.

Every query with a stated result keeps a ``<name>.sql`` file beside its code
in one of the plan subpackages.  A file may start with a line
``-- uses: a, b`` naming other SQL files it reads from (the parsed event
tables, or another query's result); ``reference_sql`` inlines them as common
table expressions, so the returned text runs on its own over the raw tables
registered as DuckDB views under their table names.
"""

from __future__ import annotations

from importlib import resources

SUBPACKAGES = ("ingest", "items", "shoppers", "offers", "traffic", "logins", "orders", "quality",
               "archive")


def _locate(name: str) -> str:
    for sub in SUBPACKAGES:
        path = resources.files(f"shopvigil.plans.{sub}").joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name!r}")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- uses:"):
        return []
    return [part.strip() for part in first[len("-- uses:"):].split(",") if part.strip()]


def _ordered_dependencies(name: str, seen: list[str]) -> None:
    for dep in _uses(_locate(name)):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """Standalone DuckDB SQL for query ``name``."""
    deps: list[str] = []
    _ordered_dependencies(name, deps)
    body = _locate(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_locate(dep).strip().rstrip(';')}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    """Names of all queries that have reference SQL (fragments excluded)."""
    names = []
    for sub in SUBPACKAGES:
        for entry in resources.files(f"shopvigil.plans.{sub}").iterdir():
            if entry.name.endswith(".sql") and not entry.name.startswith(("parsed_", "_")):
                names.append(entry.name[:-4])
    return sorted(names)
