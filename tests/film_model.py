"""A plain pandas model of the film jobs, used as a brute-force check.

Literal cells are read with ``ast.literal_eval``, which never executes code.
"""

import ast
import datetime as dt
import math
from collections import Counter

import pandas as pd


def records(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list) or not all(isinstance(d, dict) for d in value):
        return None
    return value


def sorted_text(text, field):
    recs = records(text)
    if not recs:
        return None
    vals = [d[field] for d in recs if d.get(field) is not None]
    return ",".join(sorted(str(v) for v in vals))


def tokens(text, field="name"):
    joined = sorted_text(text, field)
    return [] if joined is None else joined.split(",")


def parse_date(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


def prepared(base):
    movies = pd.read_parquet(f"{base}/movies.parquet")
    credits = pd.read_parquet(f"{base}/credits.parquet")
    joined = movies.merge(credits, on="id", how="inner")
    kept = joined[~(joined["budget"] == 0)].copy()
    return joined, kept


def impact(row):
    b, r = row["budget"], row["revenue"]
    if pd.isna(b) or pd.isna(r) or b == 0:
        return None
    return (r - b) / b


def genre_share(base):
    _, films = prepared(base)
    c = Counter(t for g in films["genres"] for t in tokens(g))
    total = sum(c.values())
    return [(g, n, math.floor((2000 * n + total) // (2 * total)) / 10) for g, n in sorted(c.items())]


def country_counts(base):
    _, films = prepared(base)
    c = Counter(t for g in films["production_countries"] for t in tokens(g))
    return sorted(c.items())


def top_by_characters(base, k=10):
    _, films = prepared(base)
    per = Counter()
    for title, cast in zip(films["title"], films["cast"]):
        if title is None:
            continue
        per[title] += len(tokens(cast, "character"))
    ranked = sorted(((t, n) for t, n in per.items() if n > 0), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]


def scatter_by_spoken_language(base):
    _, films = prepared(base)
    out = []
    for _, row in films.iterrows():
        recs = records(row["spoken_languages"])
        lang = recs[0].get("name") if recs else None
        if lang is not None:
            out.append((row["id"], lang, row["vote_average"], impact(row)))
    return out


def genre_by_year(base):
    _, films = prepared(base)
    c = Counter()
    for g, d in zip(films["genres"], films["release_date"]):
        day = parse_date(d)
        if day is None:
            continue
        for t in tokens(g):
            c[(t, day.year)] += 1
    return [(g, y, n) for (g, y), n in c.items()]


def literal_audit(base):
    out = []
    for table, cols in (("movies", ["genres", "production_companies", "production_countries", "spoken_languages"]),
                        ("credits", ["cast", "crew"])):
        df = pd.read_parquet(f"{base}/{table}.parquet")
        for c in cols:
            nulls = empties = bad = recs = 0
            for text in df[c]:
                if text is None:
                    nulls += 1
                    continue
                r = records(text)
                if r is None:
                    bad += 1
                elif not r:
                    empties += 1
                else:
                    recs += len(r)
            out.append((f"{table}.{c}", nulls, empties, bad, recs))
    return out


def prepare(base):
    _, films = prepared(base)
    pop = films["popularity"].dropna()
    lo, hi = (pop.min(), pop.max()) if len(pop) else (None, None)
    rows = []
    for _, row in films.iterrows():
        p = row["popularity"]
        if pd.isna(p) or hi == lo:
            scaled = None
        else:
            scaled = int(((p - lo) / (hi - lo)) * 100)
        day = parse_date(row["release_date"])
        rows.append((row["id"], impact(row), scaled, sorted_text(row["cast"], "character"),
                     None if day is None else day.strftime("%d/%m/%Y"), day))
    rows.sort(key=lambda r: (r[5] is None, -(r[5].toordinal()) if r[5] else 0, r[0]))
    return [r[:5] for r in rows]
