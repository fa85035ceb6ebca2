"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file in this folder is a self-contained query over the raw
tables registered as views under their own names (``invoice_lines``,
``sheet_rows``, ``header_aliases``). The tests run it next to the Spark job on
the same files and compare the rows. It is a specification, not an execution
path: the jobs never run it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_queries() -> dict[str, str]:
    """Map job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
