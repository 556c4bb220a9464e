"""DuckDB reference SQL for the named queries, used to check them.

Each query that SQL can state exactly has a `<query>.sql` file beside its
code. Shared steps (the parsed feeds, the order history, the weblogs) are
fragment files, added as common table expressions to every query that names
them. The SQL runs over views named after the input tables.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE = Path(__file__).resolve().parent

# Shared fragments in dependency order: (name, file).
FRAGMENTS = [
    ("direct_orders", "sources/direct_orders.sql"),
    ("leads", "sources/leads.sql"),
    ("access_log", "sources/access_log.sql"),
    ("changes", "sources/changes.sql"),
    ("new_orders", "operators/new_orders.sql"),
    ("orders", "operators/orders.sql"),
    ("weblogs", "operators/weblogs.sql"),
    ("current_companies", "operators/company_change_load.sql"),
    ("current_orders", "operators/order_upsert.sql"),
]
# The results of these queries serve others as fragments, too.
QUERY_FRAGMENTS = {"current_companies", "current_orders"}
FRAGMENT_FILES = {file for name, file in FRAGMENTS if name not in QUERY_FRAGMENTS}

# Input tables the SQL reads, registered as views of the same name.
INPUT_TABLES = [
    "companies", "customers", "products", "platform_orders", "direct_feed_lines",
    "lead_feed_lines", "access_log_lines", "company_changes", "ip_ranges",
    "country_codes",
]


def _text(relative: str) -> str:
    lines = (PACKAGE / relative).read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def _mentions(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def compose(sql: str) -> str:
    """Prefix `sql` with the fragments it uses, directly or through other fragments."""
    needed: list[str] = []
    pending = sql
    for name, file in reversed(FRAGMENTS):
        if _mentions(pending, name):
            needed.append(name)
            pending += "\n" + _text(file)
    if not needed:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{_text(file)}\n)" for name, file in FRAGMENTS
                      if name in needed)
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def query_files() -> dict[str, Path]:
    files = {}
    for path in sorted(PACKAGE.rglob("*.sql")):
        relative = path.relative_to(PACKAGE).as_posix()
        if relative not in FRAGMENT_FILES:
            files[path.stem] = path
    return files


def reference_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL."""
    return {name: compose(_text(path.relative_to(PACKAGE).as_posix()))
            for name, path in query_files().items()}
