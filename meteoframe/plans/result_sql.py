"""SQL statements of the jobs' results, used to test them against another engine (DuckDB).

Each job that has a plain-SQL statement of its result has a file ``sql/<job>.sql``
written over the raw tables (``weather_obs``, ``station_text``, ``daily_text``,
``area_lines``).  A file may build on other files: its ``-- uses:`` line names
them, and :func:`result_sql` prepends them as common table expressions.  The
SQL states the result directly (for example it expands every high-low pair), so
it checks the Spark plans rather than repeating them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
USES = "-- uses:"


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith(USES):
            return [n.strip() for n in line[len(USES):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def result_sql(name: str) -> str:
    """Self-contained SQL text for ``name``, with the relations it uses inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in _uses(_text(n)):
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(_text(n))}\n)" for n in order[:-1]]
    main = _body(_text(name))
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main


def available() -> list[str]:
    """Names of all SQL files, helpers included."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
