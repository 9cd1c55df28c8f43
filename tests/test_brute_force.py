"""Queries without reference SQL, checked against plain-Python versions of their rules on the
odd-rows tables (nulls, repeated rows and keys, dirty text)."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import regex

from tickerpulse.operators import analytics, clusters
from tickerpulse.plans.inputs import Inputs

WS = regex.compile(r"\s+")
EDGE = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")
ALNUM = regex.compile(r"[\p{L}\p{N}]")


def python_score(text, lexicon, modifiers):
    if text == "":
        return None
    toks = [t for t in (EDGE.sub("", t) for t in WS.split(text)) if t]
    lows = [t.lower() for t in toks]
    has_lower = regex.search(r"\p{Ll}", text) is not None
    but = lows.index("but") if "but" in lows else None
    s = Decimal(0)
    for i, tok in enumerate(toks):
        v = lexicon.get(lows[i])
        if v is None:
            continue
        m = abs(v)
        if tok == tok.upper() and tok != tok.lower() and has_lower:
            m += Decimal("0.733")
        kinds = [modifiers.get(lows[i - b]) for b in (1, 2, 3) if i - b >= 0]
        m += Decimal("0.293") * (kinds.count("booster") - kinds.count("dampener"))
        c = (1 if v > 0 else -1 if v < 0 else 0) * m
        if "negator" in kinds:
            c *= Decimal("-0.74")
        if but is not None and i < but:
            c *= Decimal("0.5")
        elif but is not None and i > but:
            c *= Decimal("1.5")
        s += c
    x = float(s)
    if x != 0:
        x += math.copysign(0.292 * min(text.count("!"), 4), x)
    compound = x / math.sqrt(x * x + 15)
    return float(Decimal(repr(compound)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN))


def _occurs(field, alias_norm):
    start = field.find(alias_norm)
    while start >= 0:
        end = start + len(alias_norm)
        before = field[start - 1] if start > 0 else ""
        after = field[end] if end < len(field) else ""
        if not ALNUM.match(before or " ") and not ALNUM.match(after or " "):
            return True
        start = field.find(alias_norm, start + 1)
    return False


def test_story_clusters_are_connected_components(spark, odd):
    store = Inputs(spark, odd).store
    rows = {r["arrival_seq"]: (r["NewsID"], r["ArticleKey"]) for r in store.select("arrival_seq", "NewsID", "ArticleKey").collect()}
    parent = {s: s for s in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for s, (n, a) in rows.items():
        if n is not None:
            by_key[("n", n)].append(s)
        if a is not None:
            by_key[("a", a)].append(s)
    for members in by_key.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for s in rows:
        comp[find(s)].append(s)
    expected = {s: (min(c), len(c)) for c in comp.values() for s in c}
    got = {r["arrival_seq"]: (r["cluster_id"], r["cluster_size"]) for r in clusters.story_clusters(store).collect()}
    assert got == expected


def test_rolling_sentiment_matches_daily_sums(spark, odd):
    store = Inputs(spark, odd).store
    daily = {(r["Ticker"], r["day"]): r for r in analytics.daily_ticker_sentiment(store).collect()}
    rolled = {(r["Ticker"], r["day"]): r for r in analytics.rolling_sentiment_7d(store).collect()}
    import datetime as dt

    spans = defaultdict(list)
    for tk, day in daily:
        spans[tk].append(day)
    expected_keys = set()
    for tk, days in spans.items():
        d = min(days)
        while d <= max(days):
            expected_keys.add((tk, d))
            d += dt.timedelta(days=1)
    assert set(rolled) == expected_keys
    for (tk, day), r in rolled.items():
        window = [daily.get((tk, day - dt.timedelta(days=k))) for k in range(7)]
        window = [w for w in window if w is not None]
        n = sum(w["n"] for w in window)
        k = sum(w["n_scored"] for w in window)
        s = sum(Decimal(str(w["avg_sentiment"])) * w["n_scored"] for w in window if w["n_scored"])
        assert r["n_7d"] == n
        if k == 0:
            assert r["avg_7d"] is None
        else:
            assert abs(r["avg_7d"] - float(s / k)) < 1e-9


def test_approximate_queries_meet_their_bounds(spark, odd):
    t = Inputs(spark, odd)
    store = t.store.collect()
    stories = defaultdict(set)
    scores = defaultdict(list)
    for r in store:
        if r["Ticker"] is None:
            continue
        if r["ArticleKey"] is not None:
            stories[r["Ticker"]].add(r["ArticleKey"])
        s = r["sentiment_score"]
        if s is not None and not math.isnan(s):
            scores[r["Ticker"]].append(s)
    for r in analytics.approx_story_counts(t.store).collect():
        exact = len(stories[r["Ticker"]])
        assert r["est_stories"] == exact if exact < 100 else abs(r["est_stories"] - exact) <= 0.05 * exact
    for r in analytics.approx_sentiment_quantiles(t.store).collect():
        vals = scores[r["Ticker"]]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n
    names = Counter(r["source"]["name"] for r in t.corpus.collect() if r["source"] is not None and r["source"]["name"] is not None)
    total = sum(names.values())
    got = {r["source"]: r["est_count"] for r in analytics.approx_top_sources(t.corpus).collect()}
    for name, c in names.items():
        if c >= 0.01 * total:
            assert name in got
    for name, est in got.items():
        assert names[name] >= 0.005 * total
        assert names[name] - 0.005 * total <= est <= names[name]
