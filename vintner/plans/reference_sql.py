"""Reference SQL for the deterministic reports, in DuckDB's dialect.

Each report that has an exact answer also has an independent statement of
that answer as SQL over the same tables (registered as views under their
table names).  The statements live in ``sql/<report>.sql``; a first line
``-- uses: tracking`` or ``-- uses: samples`` prepends the shared common
table expressions of ``sql/_tracking_prelude.sql`` or
``sql/_samples_prelude.sql``.  Tests run both engines and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        prelude = first.split(":", 1)[1].strip()
        body = "\n".join(text.splitlines()[1:])
        return (SQL_DIR / f"_{prelude}_prelude.sql").read_text() + body
    return text
