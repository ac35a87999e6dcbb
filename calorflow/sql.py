"""Reference SQL kept beside the jobs it describes.

Each ``.sql`` file under a package's ``sql/`` folder states, in DuckDB SQL over the input
tables registered as views under their own names, what one job returns. A file whose
first line is ``-- uses: NAME`` continues the common table expressions of ``NAME.sql``;
files named with a leading underscore hold only such shared expressions.
They serve as independent statements of the results for tests.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = [os.path.join(_ROOT, p, "sql") for p in ("sources", "functions", "operators")]


def _path(name: str) -> str:
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            return path
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """Complete SQL text of ``name``, with any shared prefix it uses."""
    with open(_path(name)) as fh:
        text = fh.read()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        prefix = reference_sql(first.split(":", 1)[1].strip())
        return prefix + "\n" + text
    return text


def reference_names() -> list[str]:
    """Jobs that have reference SQL (shared prefixes excluded)."""
    names = []
    for folder in _FOLDERS:
        if os.path.isdir(folder):
            for f in sorted(os.listdir(folder)):
                if f.endswith(".sql") and not f.startswith("_"):
                    names.append(f[:-4])
    return names
