"""Single-step jobs whose result depends on the seeded split, checked against the split itself."""

from __future__ import annotations

from pyspark.sql import functions as F

from framewright.plans import bills, steps
from framewright.operators.split import split_sizes
from quotas import share_quota


def test_features_target_is_the_train_split(spark, small_dir):
    got = steps.features_target(spark, small_dir)
    assert got.columns == ["bill_id", "total_bill", "party_size", "tip"]
    train = bills.split_random(spark, small_dir).where(F.col("split") == "train").select("bill_id")
    assert got.select("bill_id").exceptAll(train).count() == 0
    assert train.exceptAll(got.select("bill_id")).count() == 0


def test_split_stratified_has_exact_class_quotas(spark, odd_dir):
    out = steps.split_stratified(spark, odd_dir)
    counts = {r["churn"]: r["count"] for r in out.groupBy("churn").count().collect()}
    n = sum(counts.values())
    _train, validate, test = split_sizes(n)
    tests = share_quota(test, counts)
    vals = share_quota(validate, {k: c - tests[k] for k, c in counts.items()})
    got = {(r["churn"], r["split"]): r["count"] for r in out.groupBy("churn", "split").count().collect()}
    for k, c in counts.items():
        assert got.get((k, "test"), 0) == tests[k]
        assert got.get((k, "validate"), 0) == vals[k]
        assert got.get((k, "train"), 0) == c - tests[k] - vals[k]


def test_cleaning_options(spark, odd_dir):
    from framewright.plans import homes, subscribers

    extract = homes.acquire_sold_homes(spark, odd_dir)
    assert "tax_value" not in homes.clean_sold_homes(extract, drop_target=True).columns
    assert "tax_value" in homes.clean_sold_homes(extract).columns
    accounts = subscribers.acquire_subscribers(spark, odd_dir)
    kept = subscribers.clean_accounts(accounts).count()
    deduped = subscribers.clean_accounts(accounts, dedupe=True).count()
    assert deduped == accounts.dropDuplicates().count() and kept == accounts.count()
