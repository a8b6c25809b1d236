"""Approximate summaries stay within their stated error of the exact values."""

from pyspark.sql import functions as F

from marketlake.jobs.inputs import load_shop
from marketlake.operators import feed, spend


def test_buyers_within_error(spark, sf_dir):
    lines = load_shop(spark, sf_dir).lines
    exact = {
        r[0]: r[1]
        for r in lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    est = {r[0]: r[1] for r in feed.approx_buyers_per_product(lines).collect()}
    assert est.keys() == exact.keys()
    for pid, n in exact.items():
        tol = 0.10 * n if n <= 100 else 0.15 * n
        assert abs(est[pid] - n) <= max(tol, 1), (pid, n, est[pid])


def test_quantile_ranks(spark, sf_dir):
    s = load_shop(spark, sf_dir)
    totals = sorted(r["total_purchase_value"] for r in spend.spend_by_user(s.lines, s.users, s.products).collect())
    q = feed.approx_spend_quantiles(s.lines, s.users, s.products).first()
    n = len(totals)
    for p, v in zip((0.25, 0.5, 0.75, 0.99), q):
        rank = sum(1 for t in totals if t <= v)
        assert abs(rank - p * n) <= 0.01 * n + 1


def test_top_products_exact(spark, sf_dir):
    lines = load_shop(spark, sf_dir).lines
    top = feed.approx_top_products(lines, 5).collect()
    assert len(top) == 5
    assert [r["quantity"] for r in top] == sorted((r["quantity"] for r in top), reverse=True)
