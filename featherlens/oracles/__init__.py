"""Reference SQL for queries whose result plain SQL can state, used to test the Spark jobs.

Each file `<query>.sql` in this folder is DuckDB SQL over the input tables registered as views under
their own names. Tests run both and compare.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
