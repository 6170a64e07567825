"""Incremental forms of the ingest, registry, forecast and upsert jobs (Structured Streaming).

Each job reads new parquet files from a source folder as they arrive, processes them in
micro-batches with ``foreachBatch`` and keeps its progress in a checkpoint folder. The
``availableNow`` trigger processes everything present and stops, so a scheduler can run the same
job again later and it resumes where it left off.

Every batch writes idempotently: output that belongs to a batch goes to that batch's own folder
(overwritten if the batch is replayed after a failure), and registry appends skip names already
present. A replayed batch therefore never duplicates rows, and any split of the input into
batches gives the same final tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcast.operators import forecast as fc
from driftcast.operators.relational import stamp_rows
from driftcast.operators.series import filter_since, last_row_struct, with_time
from driftcast.plans.ingest import snapshot_rows
from driftcast.plans.registry import new_registry_rows, stamp_new_rows
from driftcast.session import ensure_utc
from driftcast.sources import sinks

BATCH = "batch_id"
MERGE_EVERY = 16  # batches


def _run(stream: DataFrame, handler, checkpoint: str, max_files: int | None):
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _max_before(spark: SparkSession, path: str, column: str, batch_id: int) -> int:
    """Largest ``column`` in the batch-partitioned table at ``path`` over batches before ``batch_id``."""
    df = sinks.read_if_exists(spark, path)
    if df is None:
        return 0
    value = df.where(F.col(BATCH) < batch_id).agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def run_snapshot_stream(spark: SparkSession, source_dir: str, schema: T.StructType, snapshots_path: str,
                        checkpoint: str, max_files: int | None = 1):
    """Read each arriving page's count and append one snapshot per readable page.

    ``snapshots_path`` is partitioned by batch; a replayed batch overwrites only its own part.
    Ids continue after those of earlier batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        last = _max_before(spark, snapshots_path, "poll_id", batch_id)
        run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = stamp_rows(snapshot_rows(batch), [F.col("page_id").asc()], last, F.lit(run_time),
                          "poll_id", "updated")
        (rows.select("poll_id", "updated", "series_id", "ts", "value", F.lit("poll").alias("origin"), "page_id")
         .transform(sinks.as_snapshots).write.mode("overwrite").parquet(f"{snapshots_path}/{BATCH}={batch_id}"))

    return _run(_source(spark, source_dir, schema, max_files), handle, checkpoint, max_files)


def run_registry_stream(spark: SparkSession, source_dir: str, schema: T.StructType, registry_path: str,
                        checkpoint: str, max_files: int | None = 1):
    """Add each arriving feed's entry names that the registry does not have yet.

    Names never expire: the registry table itself is the state, so no watermark is involved.
    A replayed batch finds its names already stored and appends nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.parquet(registry_path)
        last = sinks.max_id(spark, registry_path, "entry_id")
        run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        fresh = stamp_new_rows(stored, new_registry_rows(stored, batch), last, run_time)
        staged = f"{registry_path.rstrip('/')}-batches/{BATCH}={batch_id}"
        fresh.write.mode("overwrite").parquet(staged)
        sinks.append_table(spark.read.parquet(staged), registry_path)

    return _run(_source(spark, source_dir, schema, max_files), handle, checkpoint, max_files)


def day_partials(rows: DataFrame, start: str = fc.DEFAULT_START) -> DataFrame:
    """Mergeable per-day state from raw rows: value sum and count, row count and last row."""
    since = filter_since(with_time(rows), start)
    return since.groupBy("series_id", F.to_date("ts").alias("day")).agg(
        F.sum("value").alias("value_sum"), F.count("value").alias("value_count"),
        F.count(F.lit(1)).alias("n_rows"), F.max(last_row_struct()).alias("last_row"))


def combine_day_partials(partials: DataFrame) -> DataFrame:
    """One partial state per series and day out of several."""
    return partials.groupBy("series_id", "day").agg(
        F.sum("value_sum").alias("value_sum"), F.sum("value_count").alias("value_count"),
        F.sum("n_rows").alias("n_rows"), F.max("last_row").alias("last_row"))


def merge_day_partials(partials: DataFrame) -> DataFrame:
    """Combine partial day states into ``(series_id, day, mean_value, n_rows, last_row)``."""
    merged = combine_day_partials(partials)
    mean = F.when(F.col("value_count") > 0, F.col("value_sum") / F.col("value_count"))
    return merged.select("series_id", "day", mean.alias("mean_value"), F.col("n_rows").cast("bigint"), "last_row")


def day_states(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    """Partial day states of all batches up to ``batch_id``: the merged states of the batches before the last
    multiple of ``MERGE_EVERY``, and those of the batches since."""
    first = batch_id - batch_id % MERGE_EVERY
    parts = [f"{state_path}/batches/{BATCH}={b}" for b in range(first, batch_id + 1)]
    merged = [f"{state_path}/merged/before={first}"] if first else []
    return spark.read.parquet(*merged, *parts)


def run_forecast_stream(spark: SparkSession, source_dir: str, schema: T.StructType, tracked: DataFrame,
                        state_path: str, predictions_path: str, checkpoint: str, max_files: int | None = 1,
                        start: str = fc.DEFAULT_START, window: int = fc.DEFAULT_WINDOW, days: int = fc.DEFAULT_DAYS,
                        tolerance: float = fc.DEFAULT_TOLERANCE):
    """After each batch of snapshot rows, log a fresh prediction for every series in the batch,
    computed over all of that series' rows received so far (late rows included).

    The state is not the raw history but per-batch, per-day partial aggregates (value sum and
    count, row count, last row): a late row only changes its own day. Each batch overwrites its
    own part of the state, so a replayed batch is not counted twice, and the forecast of the
    touched series is computed from their merged day states, one row per day. Every ``MERGE_EVERY``
    batches the states so far are merged into one table, so a batch reads at most that many parts more.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        day_partials(batch, start).write.mode("overwrite").parquet(f"{state_path}/batches/{BATCH}={batch_id}")
        states = day_states(spark, state_path, batch_id)
        if (batch_id + 1) % MERGE_EVERY == 0:
            combine_day_partials(states).write.mode("overwrite").parquet(f"{state_path}/merged/before={batch_id + 1}")
        touched = batch.select("series_id").distinct()
        history = states.join(touched, "series_id", "left_semi")
        inputs = fc.inputs_from_daily(merge_day_partials(history), window, ["series_id"])
        targets = tracked.join(touched, "series_id", "left_semi")
        pred = fc.predict_target_time(inputs, targets, ["series_id"], "target", days, tolerance)
        pred.write.mode("overwrite").parquet(f"{predictions_path}/{BATCH}={batch_id}")

    return _run(_source(spark, source_dir, schema, max_files), handle, checkpoint, max_files)


def latest_predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    """Each series' prediction from the latest batch that logged one."""
    log = spark.read.parquet(predictions_path)
    cols = [c for c in log.columns if c not in ("series_id", BATCH)]
    latest = log.groupBy("series_id").agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_p"))
    return latest.select("series_id", *[F.col(f"_p.{c}").alias(c) for c in cols])


def merge_upserts(current: DataFrame | None, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of ``current`` and ``batch`` reduced to one per key: the largest in ``order`` wins."""
    rows = batch if current is None else current.unionByName(batch)
    cols = [c for c in rows.columns if c not in keys]
    pick = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*cols).alias("_r")))
    return rows.groupBy(*keys).agg(pick.alias("_w")).select(*keys, *[F.col(f"_w._r.{c}").alias(c) for c in cols])


def run_upsert_stream(spark: SparkSession, source_dir: str, schema: T.StructType, table_path: str, checkpoint: str,
                      keys=("series_id", "ts"), order=("updated", "poll_id"), max_files: int | None = 1):
    """Merge each arriving batch into a table keyed by ``keys``; the row last written wins.

    The table is partitioned by observation month. A batch rewrites only the months it touches:
    the merged months are staged first, then swapped in with a dynamic partition overwrite, so
    the rest of the table is never rewritten. Applying a batch twice gives the same table: if a run
    stopped during the swap, the table may lack months, so the replay swaps in what was staged. That
    lies below ``checkpoint``, since batch numbers mean nothing without it.
    """
    keys, order = list(keys), list(order)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = f"{checkpoint.rstrip('/')}/staged/{BATCH}={batch_id}"
        if not sinks.is_complete(spark, staged):
            incoming = batch.where(F.col("ts").isNotNull()).withColumn("month", F.trunc("ts", "month"))
            months = incoming.select("month").distinct()
            current = sinks.read_if_exists(spark, table_path)
            touched = None if current is None else current.join(months, "month", "left_semi")
            merge_upserts(touched, incoming, keys + ["month"], order).write.mode("overwrite").parquet(staged)
        (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(table_path))

    return _run(_source(spark, source_dir, schema, max_files), handle, checkpoint, max_files)
