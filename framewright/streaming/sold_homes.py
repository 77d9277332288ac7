"""Keep the sold-homes extract current as transactions arrive.

The transaction log is read as a file stream; the register and land-use
lookup are static.  Each micro-batch keeps the year's sales and joins them to
the single-family register rows (a stream-static inner join, so no state is
kept and late sales are never dropped: a sale dated long before earlier
arrivals still meets its parcel).  Results are appended to a Parquet table
whose commit log, together with the query checkpoint, gives exactly-once
output: after a stop the query resumes from its checkpoint without losing or
doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from framewright.functions.columns import col
from framewright.plans.homes import SALE_YEAR, SINGLE_FAMILY, SOLD_MEASURES
from framewright.operators.relational import small_side
from framewright.sources.cache import cached_extract

TRANSACTION_SCHEMA = "id bigint, parcelid bigint, logerror double, transactiondate string"


def single_family_register(register: DataFrame, land_use: DataFrame, land_uses=SINGLE_FAMILY) -> DataFrame:
    """Register rows whose land use is one of ``land_uses``, with the extract's measures."""
    uses = land_use.where(col("propertylandusedesc").isin(list(land_uses))).select("propertylandusetypeid")
    homes = register.join(small_side(uses), "propertylandusetypeid")
    return homes.select("parcelid", *[col(src).alias(dst) for src, dst in SOLD_MEASURES.items()])


def sold_homes_stream(transactions: DataFrame, homes: DataFrame, year: str = SALE_YEAR) -> DataFrame:
    """Streaming extract: each arriving sale of ``year`` joined to its single-family register row."""
    sales = transactions.where(col("transactiondate").startswith(year)).select(
        "parcelid", col("id").alias("transaction_id")
    )
    joined = sales.join(homes, "parcelid")
    return joined.select("parcelid", "transaction_id", *SOLD_MEASURES.values())


def start_sold_homes(
    spark: SparkSession,
    log_dir: str,
    register: DataFrame,
    land_use: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query reading transaction files from ``log_dir`` and appending to ``output_dir``.

    The single-family homes and their measures are saved once beside the output, so a batch
    reads those instead of the whole register, also after a restart.
    """
    homes = cached_extract(spark, f"{output_dir.rstrip('/')}-register", lambda: single_family_register(register, land_use))
    transactions = (
        spark.readStream.schema(TRANSACTION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(log_dir)
    )
    stream = sold_homes_stream(transactions, homes)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)
