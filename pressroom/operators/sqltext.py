"""Small helpers for writing the DuckDB reference SQL that tests compare jobs against.

The reference SQL states what a job returns in plain SQL, over the raw tables
registered as views under their own names. Shared steps are written once as
named common table expressions and combined with :func:`with_ctes`.
"""

from __future__ import annotations

from ..functions.text import WHITE_SPACE_CLASS

# DuckDB spellings of the shared expressions in ``pressroom.functions``.
WS = WHITE_SPACE_CLASS


def strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + WS + "+|" + WS + "+$', '', 'g')"


def with_ctes(ctes: list[str], select: str) -> str:
    """``WITH a AS (...), b AS (...) <select>``, keeping each CTE once, in first-seen order."""
    seen: list[str] = []
    for cte in ctes:
        if cte not in seen:
            seen.append(cte)
    if not seen:
        return select
    return "WITH " + ",\n".join(seen) + "\n" + select
