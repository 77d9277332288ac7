"""Sources, sinks and the streaming extract: exact round trips on rows the tests build."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from framewright.sources.cache import cached_extract, is_complete
from framewright.sources.files import read_csv, write_csv
from framewright.sources.synthetic import synthetic_table
from framewright.streaming.sold_homes import sold_homes_stream, single_family_register, start_sold_homes
from framewright.plans import subscribers
from framewright.plans.homes import SOLD_MEASURES


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="framewright-test-")


def test_csv_round_trip_keeps_awkward_text(spark):
    rows = [
        (1, "plain", 1.5),
        (2, "comma, inside", None),
        (3, 'quote " inside', 2.0),
        (4, "  padded  ", -0.0),
        (5, "", 3.25),
        (6, None, 4.0),
        (7, "line\nbreak", 5.0),
    ]
    schema = "id long, text string, x double"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(_scratch(), "out")
    write_csv(df, path)
    back = read_csv(spark, path, schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == sorted(rows, key=lambda r: r[0])
    write_csv(df.where("id < 3"), path, mode="overwrite")  # the caller owns this folder
    assert read_csv(spark, path, schema).count() == 2


def test_cached_extract_reuses_only_committed_copies(spark):
    path = os.path.join(_scratch(), "extract")
    calls = []

    def build():
        calls.append(1)
        return spark.range(0, 10)

    assert not is_complete(spark, path)
    assert cached_extract(spark, path, build).count() == 10
    assert cached_extract(spark, path, build).count() == 10
    assert len(calls) == 1
    older = cached_extract(spark, path, build)
    newer = cached_extract(spark, path, lambda: build().where("id < 4"), use_cache=False)
    assert len(calls) == 2
    # A rebuild is a new version: readers of the older one keep their files.
    assert older.count() == 10 and newer.count() == 4
    assert cached_extract(spark, path, build).count() == 4


def test_synthetic_table_is_seeded_and_in_range(spark):
    a = synthetic_table(spark, 2000, seed=406, num_partitions=3)
    b = synthetic_table(spark, 2000, seed=406, num_partitions=7)
    assert a.exceptAll(b).count() == 0 and a.count() == 2000
    stats = a.agg(F.min("open_browser_tabs"), F.max("open_browser_tabs"), F.avg("netflix_consumption")).first()
    assert 2 <= stats[0] and stats[1] <= 89
    assert abs(stats[2] - 10.0) < 0.3
    assert {r[0] for r in a.select("favorite_animal").distinct().collect()} <= {"cat", "dog", "frog", "lemur", "panda"}
    c = synthetic_table(spark, 2000, seed=1)
    assert a.exceptAll(c).count() > 0


def _register(spark):
    cols = ["parcelid", "propertylandusetypeid", *SOLD_MEASURES]
    rows = []
    for pid, use in [(10, 261), (11, 261), (12, 266), (13, 275)]:
        rows.append(tuple([pid, use] + [float(pid)] * len(SOLD_MEASURES)))
    schema = ", ".join(["parcelid long", "propertylandusetypeid long"] + [f"{c} double" for c in SOLD_MEASURES])
    register = spark.createDataFrame(rows, schema).select(*cols)
    land_use = spark.createDataFrame(
        [(261, "Single Family Residential"), (266, "Condominium"), (275, "Inferred Single Family Residential")],
        "propertylandusetypeid long, propertylandusedesc string",
    )
    return register, land_use


def test_sold_homes_stream_appends_each_arrival_once(spark):
    register, land_use = _register(spark)
    root = _scratch()
    log_dir, out_dir, ckpt = (os.path.join(root, d) for d in ("log", "out", "ckpt"))
    schema = "id long, parcelid long, logerror double, transactiondate string"
    batches = [
        [(1, 10, 0.1, "2017-01-02"), (2, 12, 0.2, "2017-01-03"), (3, 99, 0.3, "2017-02-01")],
        # A late sale dated before earlier arrivals, a repeat sale, an exact copy and a 2016 sale.
        [(4, 11, 0.0, "2017-01-01 00:00:00"), (5, 10, 0.5, "2017-06-30"), (5, 10, 0.5, "2017-06-30"),
         (6, 13, 0.1, "2016-12-31")],
    ]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(os.path.join(log_dir, f"b{i}"))
        # Files land in the watched folder one batch at a time.
        for f in os.listdir(os.path.join(log_dir, f"b{i}")):
            if f.endswith(".parquet"):
                os.makedirs(os.path.join(log_dir, "arrived"), exist_ok=True)
                os.rename(os.path.join(log_dir, f"b{i}", f), os.path.join(log_dir, "arrived", f"{i}-{f}"))
        start_sold_homes(spark, os.path.join(log_dir, "arrived"), register, land_use, out_dir, ckpt).awaitTermination()
    got = sorted((r["parcelid"], r["transaction_id"]) for r in spark.read.parquet(out_dir).collect())
    assert got == [(10, 1), (10, 5), (10, 5), (11, 4)]
    # Restarting from the checkpoint with no new files adds nothing.
    start_sold_homes(spark, os.path.join(log_dir, "arrived"), register, land_use, out_dir, ckpt).awaitTermination()
    assert spark.read.parquet(out_dir).count() == 4


def test_stream_and_batch_extracts_agree(spark):
    register, land_use = _register(spark)
    log = spark.createDataFrame([(1, 10, 0.1, "2017-03-01"), (2, 13, 0.1, "2017-04-01")],
                                "id long, parcelid long, logerror double, transactiondate string")
    batch = sold_homes_stream(log, single_family_register(register, land_use))
    assert sorted(r["parcelid"] for r in batch.collect()) == [10, 13]


def test_an_uncommitted_version_is_never_read(spark):
    from framewright.sources.cache import VERSION_PREFIX, latest_version

    path = os.path.join(_scratch(), "extract")
    first = cached_extract(spark, path, lambda: spark.range(0, 3))
    # A newer folder without its success marker, as a stopped job would leave it.
    os.makedirs(os.path.join(path, f"{VERSION_PREFIX}99999999999999999999-stopped"))
    committed = os.path.basename(first.inputFiles()[0].rsplit("/", 1)[0])
    assert os.path.basename(latest_version(spark, path)) == committed
    assert cached_extract(spark, path, lambda: spark.range(0, 5)).count() == 3


def test_acquire_jobs_rebuild_their_extract_on_request(spark, small_dir, tmp_path):
    names = ["customers", "internet_service_types", "contract_types", "payment_types"]
    for name in names:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = subscribers.acquire_subscribers(spark, str(tmp_path)).count()
    spark.read.parquet(f"{small_dir}/customers.parquet").limit(5).write.mode("append").parquet(f"{tmp_path}/customers.parquet")
    assert subscribers.acquire_subscribers(spark, str(tmp_path)).count() == before
    assert subscribers.acquire_subscribers(spark, str(tmp_path), use_cache=False).count() == before + 5
    assert subscribers.acquire_subscribers(spark, str(tmp_path)).count() == before + 5
