"""Review reports against DuckDB; n-grams, tf-idf and folds against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

from bizlens.operators import text
from bizlens.plans import reviews
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (reviews.align_review_predictions, reviews.ALIGN_REVIEW_PREDICTIONS_SQL),
    (reviews.review_accuracy, reviews.REVIEW_ACCURACY_SQL),
    (reviews.review_class_report, reviews.REVIEW_CLASS_REPORT_SQL),
    (reviews.review_confusion_matrix, reviews.REVIEW_CONFUSION_MATRIX_SQL),
    (reviews.misclassified_reviews, reviews.MISCLASSIFIED_REVIEWS_SQL),
    (reviews.review_quality_report, reviews.REVIEW_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(rows_of(job(spark, root)), duck_rows(duck, sql))


def py_char_terms(t: str) -> list[str]:
    out = []
    for w in regex.split(r"\p{White_Space}+", t.lower()):
        if not w:
            continue
        p = f" {w} "
        for n in range(3, min(5, len(p)) + 1):
            out += [p[i:i + n] for i in range(len(p) - n + 1)]
    return out


def py_word_terms(t: str) -> list[str]:
    toks = regex.findall(r"[\p{L}\p{N}_]{2,}", t.lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


# Made-up review texts for the test: mixed case, ё/е, emoji, hyphens, one-letter words.
TEXTS = [
    (1, "Доставка БЫСТРАЯ, всё ок 👍"),
    (2, "  a b  cd-ef\tЁж ёж ежик "),
    (3, ""),
    (4, "   "),
    (5, None),
    (6, "x"),
    (7, "Доставка быстрая"),
    (8, "цена_99 цена_99 normal"),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(TEXTS, "id bigint, text string")


def test_char_and_word_ngrams_brute_force(docs):
    got_c = {(r.id, r.term): r.tf for r in text.char_ngrams(docs).collect()}
    got_w = {(r.id, r.term): r.tf for r in text.word_ngrams(docs).collect()}
    exp_c, exp_w = {}, {}
    for i, t in TEXTS:
        if t is None:
            continue
        for term, n in Counter(py_char_terms(t)).items():
            exp_c[(i, term)] = n
        for term, n in Counter(py_word_terms(t)).items():
            exp_w[(i, term)] = n
    assert got_c == exp_c
    assert got_w == exp_w
    assert (6, " x ") in got_c and not any(k[0] == 3 for k in got_c)


def test_tfidf_brute_force_and_norms(docs):
    got = {(r.id, r.block, r.term): r.weight for r in text.tfidf(docs).collect()}
    present = [(i, t) for i, t in TEXTS if t is not None]
    n = len(present)
    expected = {}
    for block, fn in (("char", py_char_terms), ("word", py_word_terms)):
        tfs = {i: Counter(fn(t)) for i, t in present}
        df = Counter(term for c in tfs.values() for term in c)
        for i, c in tfs.items():
            raw = {term: k * (math.log((1 + n) / (1 + df[term])) + 1) for term, k in c.items()}
            norm = math.sqrt(sum(v * v for v in raw.values()))
            for term, v in raw.items():
                expected[(i, block, term)] = v / norm
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    sums = defaultdict(float)
    for (i, b, _), w in got.items():
        assert w > 0
        sums[(i, b)] += w * w
    assert all(abs(s - 1) < 1e-9 for s in sums.values())


def test_ngram_jobs_run_on_tables(spark, root):
    c = reviews.char_ngrams(spark, root)
    assert c.columns == ["id", "term", "tf"] and c.count() > 0
    folds = reviews.stratified_folds(spark, root)
    assert folds.columns == ["id", "fold"]


def test_tfidf_never_broadcasts_terms(docs):
    plan = text.tfidf(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
