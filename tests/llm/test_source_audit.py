import random
import re
from collections import Counter

from pitwall.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, count int, term string"


def plain_audit(rows, least, top):
    """The same figures word by word, without tables of counts."""
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for _, text, lang, source in rows]
    out = {}
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = Counter(w for d in own for w in set(d[2]))
        kept = sorted(w for w, n in seen.items() if n >= least)
        groups = {s: Counter(w for d in own if d[1] == s for w in d[2] if seen[w] >= least) for s in {d[1] for d in own}}
        whole = sum(groups.values(), Counter())

        def share(counts, w):
            return 1 + 10**9 * (counts[w] + 2) // (sum(counts.values()) + 2 * len(kept))

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        for s, counts in groups.items():
            pairs = [(-sum(far(share(counts, w), share(c, w)) for w in kept), o.encode()) for o, c in groups.items() if o != s]
            terms = [(-far(share(counts, w), share(whole, w)), w.encode()) for w in kept
                     if counts[w] and share(counts, w) > share(whole, w)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i.decode()): (-v, n) for n, (v, i) in enumerate(found, 1)}
    return out


def audited(spark, rows, least, top=3):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return {tuple(r)[:4]: tuple(r)[4:] for r in source_audit.audit(docs, least, top).collect()}


def test_agrees_with_counting_word_by_word(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 8)
    rnd = random.Random(3)
    words = ["Ångström", "ångström", "a", "B", "b", "été", "c1c", "don't", "zz", "日本", "�"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(rnd.choices(words, range(len(words), 0, -1), k=rnd.randint(0, 40))), rnd.choice(["en", "de", None]),
             rnd.choice(["web", "books", "", None, "é"])) for i in range(80)]
    rows += rows[:3] + [(90, None, "en", "silent"), (91, "", "fr", "web"), (92, "alone", "fr", "b"), (93, "x" * 50, "it", "only")]
    assert audited(spark, rows, 4) == plain_audit(rows, 4, 3)


def test_empty_table(spark):
    assert audited(spark, [], 1) == {}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = ("Été and AND, " * 50 + "x" * 300 + " end").encode()
    whole = [w for part in source_audit.text_terms(text) for w in part]
    monkeypatch.setattr(source_audit, "_PIECE", 16)
    pieces = list(source_audit.text_terms(text))
    assert len(pieces) > 20 and [w for part in pieces for w in part] == whole
