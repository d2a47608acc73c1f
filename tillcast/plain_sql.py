"""DuckDB SQL reference implementations of the queries, used by the tests to validate the Spark code.

Each `sql/<name>.sql` file lives next to the code it mirrors and favours clarity over scalability.
The `-- uses: a, b` directive declares dependencies whose results can be read by name. The
`-- like: a with x for y` directive reuses query `a`, replacing each reference to `y` with `x`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement over a data directory's tables, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_get_query_body(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


def _get_query_body(name: str) -> str:
    like_match = re.search(
        r"^-- like: (\w+) with (.*)", _load_sql_files()[name], re.MULTILINE | re.DOTALL
    )
    if not like_match:
        return _load_sql_files()[name]
    body = _load_sql_files()[like_match[1]]
    for new, old in re.findall(r"(\w+) for (\w+)", like_match[2]):
        body = re.sub(rf"\b{old}\b", new, body)
    return body
