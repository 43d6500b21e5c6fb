"""DuckDB statements that state what a job returns, used to test the Spark jobs.

``round_exact(x, n)`` in the files (rounding judged on the exact binary value, like the
Spark helpers; defined in ``sql/round_exact.sql``) is expanded inline, so every
statement is a single ``WITH ... SELECT``. Each ``sql/<name>.sql`` file is a final SELECT over the shared CTE chain in
``sql/bar_chain.sql`` (landed loads -> raw -> staged -> daily -> indicators -> features)
and over the input tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _split_call(text: str, start: int) -> tuple[list[str], int]:
    """Top-level comma-separated arguments of the call whose "(" is at ``start``."""
    depth, args, cur, i = 0, [], [], start
    quote = False
    while i < len(text):
        ch = text[i]
        if ch == "'":
            quote = not quote
        if not quote:
            if ch == "(":
                depth += 1
                if depth == 1:
                    i += 1
                    continue
            elif ch == ")":
                depth -= 1
                if depth == 0:
                    args.append("".join(cur))
                    return args, i
            elif ch == "," and depth == 1:
                args.append("".join(cur))
                cur = []
                i += 1
                continue
        cur.append(ch)
        i += 1
    raise ValueError("unbalanced parentheses")


def inline_round_exact(sql: str) -> str:
    """Expand ``round_exact(x, n)`` into plain DuckDB expressions (see round_exact.sql)."""
    name = "round_exact("
    while (pos := sql.find(name)) >= 0:
        args, end = _split_call(sql, pos + len(name) - 1)
        x, n = (a.strip() for a in args)
        expr = (
            f"(CASE WHEN ({x}) < 0 THEN -1 ELSE 1 END * "
            f"CAST(round(CAST(printf('%.25f', abs({x})) AS DECIMAL(38, 25)), {n}) AS DOUBLE))"
        )
        sql = sql[:pos] + expr + sql[end + 1:]
    return sql


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def reference_sql(name: str) -> str:
    """Full DuckDB statement for ``name`` with the shared chain as its WITH clause.

    A body whose first line is ``-- indicators over: <fragment>`` inserts the CTEs of
    ``sql/<fragment>.sql`` before the indicator steps and computes indicators and
    features over its last CTE (``hdaily``) instead of the full daily table.
    """
    from tickmart.operators.assistant import ANALYST_PREAMBLE

    raw_body = (SQL_DIR / f"{name}.sql").read_text()
    first = raw_body.lstrip().splitlines()[0] if raw_body.strip() else ""
    extra, source = "", "daily"
    if first.startswith("-- indicators over:"):
        fragment = first.split(":", 1)[1].strip()
        extra = _strip_comments((SQL_DIR / f"{fragment}.sql").read_text()).strip() + "\n"
        source = "hdaily"
    chain = _strip_comments((SQL_DIR / "bar_chain.sql").read_text())
    chain = chain.replace("{extra_ctes}", extra).replace("{indicator_source}", source)
    body = _strip_comments(raw_body).strip().rstrip(";")
    body = body.replace("{ANALYST_PREAMBLE}", _quoted(ANALYST_PREAMBLE))
    if body.upper().startswith("WITH "):
        return inline_round_exact("WITH " + chain.strip() + ",\n" + body[5:])
    return inline_round_exact("WITH " + chain.strip() + "\n" + body)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in ("bar_chain", "round_exact", "hourly_daily"))
