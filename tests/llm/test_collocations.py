"""Collocations against a direct count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from bizlens.llm.collocations import collocations


def _expected(rows, least, best):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            score, _, l, r = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best])]
    return sorted(out)


def test_equals_a_direct_count(spark):
    random.seed(4)
    some = ["a", "b", "C", "é", "ß", "new", "York", "city", "of", "the", "x y", "😀"]
    rows = []
    for i in range(400):
        words = random.choices(some, k=random.randrange(30)) + random.choice([[], ["New", "York", "City", "of", "the", "the", "the"]])
        rows.append((random.choice(["en", "de", None, "und"]), "".join(w + random.choice([" ", " ", "  ", "\t", ", ", "\n", "\r\n", "; "]) for w in words)))
    rows += [("en", None), ("en", ""), (None, " . ,"), ("fr", "only one"), ("en", "y " * 5000)] + [("es", "same text here")] * 12
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for least, best in ((10, None), (3, 25)):
        got = sorted(tuple(r) for r in collocations(docs, least=least, best=best).collect())
        assert got == _expected(rows, least, best)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
