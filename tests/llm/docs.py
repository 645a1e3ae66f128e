"""Small invented documents for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source), with a few columns whose names operators use inside."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), 7, "x", 1.5) for r in rows]
    return spark.createDataFrame(full, SCHEMA + ", digest int, row string, score double")


def brute_components(keys, linked):
    """Smallest key reachable from each key, by comparing all pairs."""
    first = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if linked(a, b) and first[b] < first[a]:
                    first[a], changed = first[b], True
    return first
