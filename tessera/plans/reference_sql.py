"""Reference SQL (DuckDB dialect) stating what each analysis returns, used to test it.

Each analysis with a fixed result has a file ``sql/<name>.sql`` next to this module. A file may
embed a shared relation or another analysis as ``{name}``; it is replaced by that relation's
SQL in parentheses (``<name>_relation.sql`` when present, else ``<name>.sql``). The SQL runs
over views named after the input tables.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _read(name: str) -> str:
    folder = resources.files("tessera.plans").joinpath("sql")
    for candidate in (f"{name}_relation.sql", f"{name}.sql"):
        path = folder.joinpath(candidate)
        if path.is_file():
            text = path.read_text(encoding="utf-8")
            body = "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--"))
            return body.strip().rstrip(";")
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The self-contained SQL of analysis ``name`` with every embedded relation expanded."""

    def expand(text: str, depth: int = 0) -> str:
        if depth > 12:
            raise RecursionError("reference SQL nests too deeply")
        return _PLACEHOLDER.sub(lambda m: expand(_read(m.group(1)), depth + 1), text)

    return expand(_read(name))


def available() -> list[str]:
    """Names of the analyses that have reference SQL."""
    folder = resources.files("tessera.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    shared = {"parsed_events", "checked_lines", "event_gaps_relation", "word_occurrences", "space_tokens_relation"}
    return sorted(n for n in names if n not in shared)
