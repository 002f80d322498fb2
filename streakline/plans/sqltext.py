"""Helpers to compose the DuckDB reference SQL kept beside each job module.

Reference SQL states a job's result declaratively over the raw tables (registered as views
under their table names); tests run it in DuckDB and compare it with the Spark job. Shared
steps are written once as named common table expressions and joined into one statement.
"""

from __future__ import annotations

from streakline.constants import EVENT_KINDS, HIT_KINDS


def sql_list(values: list[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def sql_in(values: list[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


EVENT_LIST = sql_list(EVENT_KINDS)
HIT_IN = sql_in(HIT_KINDS)


def with_ctes(*parts: str) -> str:
    """Join CTE fragments ("name AS (...)" lists) and a final body into one statement.

    The last part is the body: either a SELECT, or further CTEs followed by a SELECT.
    """
    *ctes, body = [p.strip() for p in parts]
    if not ctes:
        return body
    head = "WITH " + ",\n".join(ctes)
    if body.upper().startswith("SELECT"):
        return f"{head}\n{body}"
    return f"{head},\n{body}"
