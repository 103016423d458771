"""Incremental join of the request line and voucher line feeds.

A stream-stream join would either drop matches that arrive behind the watermark or, without a watermark, keep both
feeds in operator state indefinitely, with each hot key in a single partition. Processed lines are stored in a table
instead. Each micro-batch reads only the rows within the lag window of its drop dates and runs a regular batch join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.dates import days_between
from supplymart.operators.joins import SALT, HotKeys, salt_hot_keys
from supplymart.plans.requests import VOUCHER_KEY_NAMES
from supplymart.plans.vouchers import LINE_KEY
from supplymart.schemas import FEED_ORDER
from supplymart.sources.scratch import write_and_reload
from supplymart.streaming.batches import MicroBatch, StreamingJob, StreamStore

MAX_LAG_DAYS = 62


def pair_requests_with_vouchers(
    requests_df: DataFrame,
    vouchers_df: DataFrame,
    store: StreamStore,
    max_lag_days: int = MAX_LAG_DAYS,
) -> StreamingJob:
    """Append to `pairs` each request-voucher match on the line key with drop dates at most `max_lag_days` apart."""
    pairs_table = store.table("pairs")
    seen_table = store.table("seen")
    request_lines_df = requests_df.withColumnsRenamed(VOUCHER_KEY_NAMES).select(
        *LINE_KEY, *FEED_ORDER
    )
    voucher_lines_df = vouchers_df.select(*LINE_KEY, *FEED_ORDER, "cantidad_despachada")
    lines_df = (
        voucher_lines_df.withColumn("is_request", F.lit(False))
        .unionByName(
            request_lines_df.withColumn("is_request", F.lit(True)),
            allowMissingColumns=True,
        )
        .dropna(subset=list(LINE_KEY))
    )

    def process_batch(batch: MicroBatch) -> None:
        seen_df = (
            _filter_to_lag_window(seen_table.read(), batch.rows, max_lag_days)
            if seen_table.exists()
            else batch.rows.limit(0)
        )
        unseen_df = batch.rows.distinct().join(
            seen_df, ["is_request", "src_seq"], "left_anti"
        )
        new_df = write_and_reload(unseen_df, f"{batch.folder}/new")
        combined_df = seen_df.unionByName(new_df)
        hot_keys = HotKeys(combined_df, LINE_KEY)
        # Each pair is emitted by the batch in which the later of its two rows arrives.
        pairs_df = _join_requests_to_vouchers(
            new_df, combined_df, hot_keys, max_lag_days
        ).union(_join_requests_to_vouchers(seen_df, new_df, hot_keys, max_lag_days))
        batch.append_to(pairs_table, pairs_df)
        batch.append_to(seen_table, new_df)

    return StreamingJob([store.start(lines_df, process_batch)], pairs_table)


def _filter_to_lag_window(
    seen_df: DataFrame, batch_df: DataFrame, max_lag_days: int
) -> DataFrame:
    """Filter to the batch's lag window. Literal bounds enable file skipping based on Parquet statistics."""
    start_date, end_date = batch_df.agg(
        F.date_sub(F.min("drop_date"), max_lag_days),
        F.date_add(F.max("drop_date"), max_lag_days),
    ).first()
    return seen_df.filter(
        F.col("drop_date").between(F.lit(start_date), F.lit(end_date))
    )


def _join_requests_to_vouchers(
    request_source_df: DataFrame,
    voucher_source_df: DataFrame,
    hot_keys: HotKeys,
    max_lag_days: int,
) -> DataFrame:
    """Run a salted join. Hot keys have few rows but high fan-out, so AQE won't split and must not coalesce them."""
    requests_df = request_source_df.filter("is_request").select(
        *LINE_KEY,
        F.col("src_seq").alias("request_seq"),
        F.col("drop_date").alias("requested"),
    )
    vouchers_df = voucher_source_df.filter(~F.col("is_request")).withColumnRenamed(
        "src_seq", "voucher_seq"
    )
    requests_df, vouchers_df = salt_hot_keys(
        requests_df, vouchers_df, LINE_KEY, hot_keys, F.hash("request_seq")
    )
    num_partitions = int(
        requests_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        requests_df.repartition(num_partitions, *LINE_KEY, SALT)
        .join(vouchers_df.hint("merge"), [*LINE_KEY, SALT])
        .withColumn("lag_days", days_between("requested", "drop_date"))
        .filter(F.abs("lag_days") <= max_lag_days)
        .select(
            "request_seq", "voucher_seq", *LINE_KEY, "lag_days", "cantidad_despachada"
        )
    )
