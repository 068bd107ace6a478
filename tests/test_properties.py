"""Laws the reports must satisfy, and the ordered helpers against brute force."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizlens.operators import evaluation as ev
from bizlens.operators import ordered
from bizlens.plans import credit, reviews, shop, tickets
from tests.conftest import rows_of


def test_last_running_total_is_total(spark, root):
    cum = rows_of(shop.cumulative_revenue(spark, root))
    (total,) = shop.period_totals(spark, root).select("total_revenue").first()
    assert cum[-1][2] == total


def test_cells_bins_and_weeks_sum_to_rows(spark, root):
    aligned = reviews.align_review_predictions(spark, root)
    for target in ("category", "sentiment"):
        used = aligned.where(F.col(f"{target}_true").isNotNull() & F.col(f"{target}_pred").isNotNull()).count()
        cells = reviews.review_confusion_matrix(spark, root).where(F.col("target") == target)
        assert cells.agg(F.sum("n")).first()[0] == used
    scored = credit._labelled_scores(spark, root)
    per_class = dict(((m, lab), n) for m, lab, n in rows_of(scored.groupBy("model", "label").count()))
    bins = dict(((m, lab), n) for m, lab, n in rows_of(
        credit.score_histogram(spark, root).groupBy("model", "label").agg(F.sum("n"))))
    assert bins == per_class
    created = tickets.clean_tickets(spark, root).where("created IS NOT NULL").count()
    assert tickets.tickets_by_week(spark, root).agg(F.sum("tickets")).first()[0] == created


def test_repartitioning_does_not_change_evaluation(spark, root):
    scored = credit._labelled_scores(spark, root)
    base = rows_of(ev.roc_auc(scored))
    again = rows_of(ev.roc_auc(scored.repartition(13, "score")))
    assert base == again
    curve = rows_of(ev.roc_curve(scored))
    assert curve == rows_of(ev.roc_curve(scored.repartition(5)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-50, 50), st.integers(0, 4)), min_size=1, max_size=60),
       st.sampled_from([1, 3, 16]))
def test_prefix_sums_and_median_match_brute_force(spark, rows, buckets):
    df = spark.createDataFrame([(g, v, w, i) for i, (g, v, w) in enumerate(rows)], "g string, v long, w long, i long")
    b = ordered.range_bucket(df, ["g"], "v", buckets)
    got = {r.i: r.cum_w for r in ordered.prefix_sums(b, ["g"], "_bucket", [F.col("v"), F.col("i")], ["w"]).collect()}
    for i, (g, v, _) in enumerate(rows):
        expected = sum(w for j, (g2, v2, w) in enumerate(rows) if g2 == g and (v2, j) <= (v, i))
        assert got[i] == expected
    medians = {r.g: r.median for r in ordered.weighted_median(df.where("w > 0"), "v", "w", ["g"], buckets).collect()}
    for g in {r[0] for r in rows}:
        values = [v for g2, v, w in rows if g2 == g for _ in range(w)]
        if values:
            assert medians[g] == statistics.median(values)
        else:
            assert g not in medians


def test_weighted_median_without_groups(spark):
    df = spark.createDataFrame([(1, 2), (5, 1), (9, 1)], "v long, w long")
    assert ordered.weighted_median(df, "v", "w").first()[0] == 3.0
    empty = df.where("v > 100")
    assert ordered.weighted_median(empty, "v", "w").first()[0] is None
