"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` folder. They document the queries and let the tests check the Spark
jobs against a second engine. A file declares its dependencies in a ``-- uses:`` line, and uses
``${name}`` to inline a statement as a subquery over tables that it has redefined.
"""

import re
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def render_statement(name: str) -> str:
    """Render statement ``name`` as self-contained SQL. Input tables must be registered under their names."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})"
        for cte_name, body in _with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _with_dependencies(name: str) -> dict[str, str]:
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL statement called {name!r}")
    template = Template(path.read_text(encoding="utf-8"))
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(template.template):
        for dependency in line.split(", "):
            ctes |= _with_dependencies(dependency)
    subqueries = {
        identifier: render_statement(identifier)
        for identifier in template.get_identifiers()
    }
    return ctes | {name: template.safe_substitute(subqueries)}
