"""Independent SQL statements of what reports return, for testing.

Each ``sql/<report>.sql`` file, kept in the package whose code computes that
report (``sources``, ``operators``, ``plans`` or ``streaming``), states the report in plain SQL
over tables named after the five sources (written for DuckDB). The statements
are deliberately naive (range joins against a month calendar, integer
arithmetic in units of 1e-11 dollars) so that they check the Spark plans rather
than mirror them.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent.parent
SQL_DIRS = [PACKAGE_DIR / "sources" / "sql", PACKAGE_DIR / "operators" / "sql",
            PACKAGE_DIR / "plans" / "sql", PACKAGE_DIR / "streaming" / "sql"]


def statements_in(folder: Path) -> dict[str, str]:
    """Report name to SQL text for every ``.sql`` file in ``folder``."""
    return {path.stem: path.read_text() for path in sorted(folder.glob("*.sql"))}


def oracle_queries() -> dict[str, str]:
    """Report name to SQL text, for every statement shipped with the library."""
    out: dict[str, str] = {}
    for folder in SQL_DIRS:
        out.update(statements_in(folder))
    return out
