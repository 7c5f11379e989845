"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each ``NAME.sql`` is one query over the raw tables (registered as views by
their names). ``@name@`` includes another file of this folder as a CTE body,
so shared steps (clean trades, final candles, the indicator table) are
written once.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def load(name: str) -> str:
    """SQL text of ``name`` with its includes expanded."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = _strip_comments(fh.read())
    return re.sub(r"@(\w+)@", lambda m: load(m.group(1)), text)


def available() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
