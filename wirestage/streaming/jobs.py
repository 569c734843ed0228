"""Streaming queries over a landing folder of response pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from wirestage.functions.responses import parse_body, response_class
from wirestage.operators.gate import staged_counts, volume_alerts, volume_gate
from wirestage.operators.landing import latest_settings
from wirestage.plans import DEFAULT_LOAD_TS
from wirestage.plans.loading import new_warehouse_table, run_gated_load
from wirestage.plans.staging import new_staging_table, read_staging, run_batches, stage, write_stage
from wirestage.schemas import LANDED_PAGE_SCHEMA, STAGING_SCHEMA, VERDICT_SCHEMA
from wirestage.session import kept, shared_root, temporary_tables
from wirestage.sinks.batches import drop_replaced, read_by_batch, write_by_batch


def read_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a file stream with the declared page schema."""
    reader = spark.readStream.schema(LANDED_PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _of_touched_runs(spark: SparkSession, batch_df: DataFrame, landing_dir: str, requests: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Everything landed so far, and the requests, of runs with new pages.

    None if a micro-batch has no pages.  Only the folders of these runs are
    read, however many lie between them.
    """
    runs = kept(batch_df.select("batch_id").where("batch_id IS NOT NULL").distinct(), "touched-runs")
    if runs.isEmpty():
        return None
    landed = spark.read.schema(LANDED_PAGE_SCHEMA).parquet(landing_dir)
    return tuple(of_runs(df, runs) for df in (landed, requests))


def of_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of the given runs.

    The comparison holds for every run id.  Spark prunes folders by a joined
    table only if that has a condition which may leave rows out.
    """
    return df.join(runs.where("batch_id >= ''"), "batch_id", "left_semi")


def _start(stream: DataFrame, handler, root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream whose micro-batches leave nothing behind but the tables under ``root``.

    What a micro-batch replaced there stays until the next one, for readers
    that have just begun.
    """

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        spark = batch_df.sparkSession
        with temporary_tables(spark):
            handler(batch_df, epoch_id)
        drop_replaced(spark, root)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_staging(
    spark: SparkSession,
    landing_dir: str,
    requests: DataFrame,
    root: str,
    checkpoint: str,
    load_ts=DEFAULT_LOAD_TS,
    staging_table: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, str]:
    """Keep a staging table current as pages land.

    A later landing of a page replaces the rows of the earlier one, and a
    page 1 that lands late releases the request's other pages, because each
    touched run is restaged from all of its landings.  Returns the query and
    the staging table's name.
    """
    staging_table = staging_table or new_staging_table(spark, root)

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        touched = _of_touched_runs(spark, batch_df, landing_dir, requests)
        if touched is None:
            return
        landed, run_requests = touched
        st = stage(landed, run_requests, load_ts, keep=True)
        write_stage(spark, st, root, staging_table)

    stream = read_landing_stream(spark, landing_dir, max_files_per_trigger)
    return _start(stream, handle, root, checkpoint, available_now), staging_table


def incremental_load(
    spark: SparkSession,
    landing_dir: str,
    requests: DataFrame,
    root: str,
    checkpoint: str,
    load_ts=DEFAULT_LOAD_TS,
    warehouse_table: str | None = None,
    staging_table: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, str]:
    """The daily run as a stream: stage, gate and load each touched run.

    The warehouse rows of a run are replaced whenever more of its pages
    arrive, so after the stream drains the warehouse equals the batch job
    over all landings.  Verdicts and alerts are written per processed run.
    Returns the query and the warehouse table's name.
    """
    warehouse_table = warehouse_table or new_warehouse_table(spark, root)
    staging_table = staging_table or new_staging_table(spark, root)

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        touched = _of_touched_runs(spark, batch_df, landing_dir, requests)
        if touched is None:
            return
        landed, run_requests = touched
        run_gated_load(
            spark,
            landed,
            run_requests,
            root,
            load_ts,
            warehouse_table=warehouse_table,
            staging_table=staging_table,
        )

    stream = read_landing_stream(spark, landing_dir, max_files_per_trigger)
    return _start(stream, handle, root, checkpoint, available_now), warehouse_table


def stream_gate_verdicts(
    spark: SparkSession,
    landing_dir: str,
    requests: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, str]:
    """Keep the verdict table current while pages land.

    The verdicts of every touched run are recomputed from all of its
    landings and replace the run's earlier verdicts (a later page can turn a
    failure into a pass, or a replaced landing back).  The current alerts of
    the run are replaced alongside.  Returns the query and the verdict path.
    """
    verdict_path = f"{root}/verdicts"

    def publish(verdicts: DataFrame, runs: DataFrame) -> None:
        write_by_batch(verdicts, verdict_path, runs)
        current = read_verdicts(spark, verdict_path).join(runs.select("batch_id").distinct(), "batch_id", "left_semi")
        write_by_batch(volume_alerts(current), f"{root}/alerts", runs)

    # A run that lands nothing never shows up in the stream, so every run
    # without a verdict starts with one for no rows.
    nothing = staged_counts(spark.createDataFrame([], STAGING_SCHEMA))
    write_by_batch(volume_gate(nothing, latest_settings(requests.limit(0))), verdict_path, requests.limit(0))
    silent = requests.join(read_verdicts(spark, verdict_path).select("batch_id").distinct(), "batch_id", "left_anti")
    shared_root(spark)
    silent = silent.select(*requests.columns).checkpoint()
    publish(volume_gate(nothing, latest_settings(silent)), silent)

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        touched = _of_touched_runs(spark, batch_df, landing_dir, requests)
        if touched is None:
            return
        landed, run_requests = touched
        st = stage(landed, run_requests)
        verdicts = volume_gate(staged_counts(st.rows), st.settings)
        publish(verdicts, run_requests)

    stream = read_landing_stream(spark, landing_dir, max_files_per_trigger)
    return _start(stream, handle, root, checkpoint, available_now), verdict_path


def read_verdicts(spark: SparkSession, verdict_path: str) -> DataFrame:
    return read_by_batch(spark, verdict_path, VERDICT_SCHEMA)


def stream_page_status_windows(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly landed-page counts by response class, kept current.

    Tumbling one-hour windows on ``fetched_at`` with no watermark, so no
    landing is ever dropped as late; the state holds one count per hour and
    class.  Each trigger rewrites the (small) result table in full.
    """
    stream = read_landing_stream(spark, landing_dir, max_files_per_trigger)
    counts = (
        stream.select(F.window("fetched_at", "1 hour").alias("w"), response_class(parse_body("body")).alias("response_class"))
        .groupBy("w", "response_class")
        .agg(F.count(F.lit(1)).alias("n_pages"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "response_class",
            "n_pages",
        )
    )

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def row_digest(df: DataFrame) -> Column:
    """128 bits that tell rows apart; each value's length goes first, so that none runs into the next."""
    values = [F.unix_micros(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema]
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*marked)))


def stream_distinct_articles(
    spark: SparkSession,
    staged_dir: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit each distinct staging row once, the first time it arrives.

    The state store holds a 128-bit digest of every seen row, so its size
    doesn't depend on the length of the texts (use the RocksDB provider for
    very many rows); the Parquet file sink with a checkpoint makes restarts
    emit nothing twice.
    """
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(staged_dir)
    writer = (
        rows.withColumn("_digest", row_digest(rows))
        .dropDuplicates(["_digest"])
        .drop("_digest")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_staging_table(spark: SparkSession, table: str) -> DataFrame:
    return read_staging(spark, table)


__all__ = [
    "incremental_load",
    "read_landing_stream",
    "read_staging_table",
    "read_verdicts",
    "run_batches",
    "stream_distinct_articles",
    "stream_gate_verdicts",
    "stream_page_status_windows",
    "stream_staging",
]


# --- reference SQL (DuckDB) -------------------------------------------------

# Hourly landed-page counts by response class over all landings.
PAGE_STATUS_WINDOWS_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, fetched_at) + INTERVAL 1 HOUR AS window_end,
       CASE WHEN NOT (CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT'
              THEN coalesce(json_type(body, '$.totalResults') IN ('UBIGINT', 'BIGINT'), false) ELSE false END)
              ELSE false END) THEN 'error'
            WHEN CAST(json_extract(body, '$.totalResults') AS BIGINT) = 0 THEN 'empty'
            WHEN CAST(json_extract(body, '$.totalResults') AS BIGINT) <= 100 THEN 'single_page'
            ELSE 'multi_page' END AS response_class,
       count(*) AS n_pages
FROM response_pages GROUP BY ALL"""
