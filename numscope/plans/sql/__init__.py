"""Reference SQL (DuckDB dialect) stating exactly what some jobs return,
over the input tables registered as views under their own names.  The test
suite runs each file in DuckDB and compares it with the Spark job.  A file may
take in another one's query as ``${name}``."""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\$\{(\w+)\}", lambda m: load(m[1]), text)
