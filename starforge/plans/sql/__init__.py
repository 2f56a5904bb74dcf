"""Reference SQL (DuckDB dialect) stating what reports and checks return.

The files are written independently of the DataFrame code, and the tests compare the two. They
read the source tables under their own names; reports and checks over a load also read the
staging, dimension and fact tables that it wrote.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql(name: str) -> str:
    """The text of ``name``.sql."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
