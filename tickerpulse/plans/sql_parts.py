"""DuckDB SQL fragments for the reference SQL of the queries: Python's strip(), the accepted
publication-time forms, and the two identity hashes, written over named columns."""

from __future__ import annotations

# Python's white space for strip(): Unicode separators, \t..\r, U+001C..U+001F and U+0085.
WS = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"

# Accepted publication-time text (see tickerpulse.functions.times).
TIME_RE = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(expr: str) -> str:
    return strip(f"regexp_replace({expr}, '{WS}+', ' ', 'g')")


def parsed_ts(expr: str) -> str:
    """TIMESTAMP (UTC wall time) of raw text, or NULL."""
    s = strip(expr)

    def g(i: int) -> str:
        return f"regexp_extract({s}, '{TIME_RE}', {i})"

    def num(i: int) -> str:
        return f"coalesce(try_cast(nullif({g(i)}, '') AS INTEGER), 0)"

    zone = g(8)
    off = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END"
    )
    frac = f"coalesce(try_cast(nullif(rpad(substr({g(7)}, 1, 6), 6, '0'), '') AS BIGINT), 0)"
    day = f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)}, '%Y-%m-%d')"
    valid = (
        f"regexp_full_match({s}, '{TIME_RE}') AND {num(4)} < 24 AND {num(5)} < 60 AND {num(6)} < 60 "
        f"AND ({zone} IN ('', 'Z') OR (CAST(substr({zone}, 2, 2) AS INTEGER) < 24 "
        f"AND CAST(substr({zone}, 5, 2) AS INTEGER) < 60))"
    )
    micros = f"((CAST({num(4)} AS BIGINT) * 3600 + {num(5)} * 60 + {num(6)}) * 1000000 + {frac} - CAST({off} AS BIGINT) * 60000000)"
    return f"(CASE WHEN {valid} AND {day} IS NOT NULL THEN CAST({day} AS TIMESTAMP) + to_microseconds({micros}) END)"


def news_id(ticker: str, url: str, published: str) -> str:
    return (
        f"sha256(coalesce(upper({ticker}), '') || '|' || coalesce({strip(url)}, '') || '|' "
        f"|| coalesce({strip(published)}, ''))"
    )


def article_key(ticker: str, title: str, published: str) -> str:
    return (
        f"sha256(coalesce({strip(f'upper({ticker})')}, '') || '|' || coalesce(lower({strip(title)}), '') || '|' "
        f"|| coalesce({strip(published)}, ''))"
    )


def clean_score(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def round3_mean(expr: str) -> str:
    """Aggregate: mean of 4-decimal scores rounded half to even to 3 decimals, computed exactly
    on integer ten-thousandths: |S| / (10 n) rounded, with the sign of S."""
    total = f"sum(CAST(round({expr} * 10000) AS HUGEINT))"
    den = f"(10 * count({expr}))"
    q = f"(abs({total}) // {den})"
    r = f"(abs({total}) % {den})"
    up = f"(CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN count({expr}) > 0 THEN sign({total}) * CAST({q} + {up} AS DOUBLE) / 1000 END)"
