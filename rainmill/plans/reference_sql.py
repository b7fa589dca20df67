"""Reference SQL (DuckDB dialect) stating what a job returns, for tests.

Each ``sql/<job>.sql`` file computes, over the stored tables registered as
views under their own names, exactly the rows the job of that name returns
with its default parameters.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Streaming jobs whose final output equals a batch job over the whole table.
SAME_AS_BATCH = {
}


def reference_sql() -> dict[str, str]:
    sql = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for stream, batch in SAME_AS_BATCH.items():
        sql[stream] = sql[batch]
    return sql
