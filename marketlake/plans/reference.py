"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file beside the job modules states, in DuckDB SQL over the
delivered tables (registered as views under their names), what the job
returns. Shared fragments are written once and substituted for tokens:
``@parsed`` (every access-log line parsed, with its failure reason),
``@requests`` (the well-formed lines only), ``@qty`` (the converted
order-line quantity), ``@customer_history`` (the states of every customer),
``@current_orders`` (one row per order id) and
``@visitor_sessions`` (the sessions of every client address).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Converted order-line quantity: trimmed text of an optional sign and ASCII digits.
QUANTITY_SQL = ("CASE WHEN regexp_full_match(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g'), "
                "'[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g') "
                "AS INTEGER) END")


def _fragment(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in ("weblog_parse", "current_orders"))


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for job ``name``."""
    text = _fragment(name)
    parsed = f"({_fragment('weblog_parse')})"
    for name in ("customer_history", "current_orders", "visitor_sessions"):
        text = text.replace(f"@{name}", f"({_fragment(name)})")
    return (text.replace("@requests", f"(SELECT * FROM {parsed} WHERE reason IS NULL)")
            .replace("@parsed", parsed)
            .replace("@qty", QUANTITY_SQL))
