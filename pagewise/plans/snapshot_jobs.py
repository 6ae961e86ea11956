"""Snapshot endpoints: complete reads, keyed state, differences between reads, marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators import records as R
from pagewise.operators import scans as S
from pagewise.session import scratch_path, version_stamp
from pagewise.sources import tables


def snapshot_api_ids(endpoints: DataFrame) -> DataFrame:
    return endpoints.where(F.col("offset_mode") == "SNAPSHOT_PAGINATION").select("api_id")


def complete_run_records(pages: DataFrame, endpoints: DataFrame, latest_runs: int | None = 2) -> tuple[DataFrame, DataFrame]:
    """(complete runs ranked newest first per target, records of the latest ones, or of all, keyed by id text).

    An id repeated within a run keeps the record of the largest (page_no, pos);
    records without an id are left out.
    """
    snap_pages = pages.join(snapshot_api_ids(endpoints), "api_id", "left_semi")
    pp = S.page_records(snap_pages, endpoints)
    runs = S.snapshot_runs(pp).where(F.col("complete")).select("target_id", "run_id", "read_at")
    w = Window.partitionBy("target_id").orderBy(F.col("run_id").desc())
    runs = runs.withColumn("rank", F.row_number().over(w))
    data = R.data_value(F.col("doc"), F.col("data_pointer"))
    arr = J.as_array(data)
    items = F.when(arr.isNotNull(), arr).when(J.present(data), F.array(data))
    recs = pp.select("target_id", "run_id", "page_no", F.posexplode(items).alias("pos", "record"))
    recs = recs.withColumn("record_id", J.text(J.field(F.col("record"), "id"))).where(F.col("record_id").isNotNull())
    recs = recs.join(runs.where(F.col("rank") <= latest_runs) if latest_runs else runs, ["target_id", "run_id"])
    latest = F.max_by(F.struct(J.json_text(F.col("record")).alias("record"), "run_id", "rank"),
                      F.struct("page_no", "pos"))
    keyed = (recs.groupBy("target_id", "run_id", "record_id").agg(latest.alias("r"))
             .select("target_id", "record_id", "r.record", "r.run_id", "r.rank"))
    return runs, keyed


def _same(a: str, b: str):
    # Variant JSON text has sorted keys, so equal parsed records have equal text.
    return F.to_json(F.try_parse_json(F.col(a))) == F.to_json(F.try_parse_json(F.col(b)))


def snapshot_changes(pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per (target, record id): the record in the latest and in the previous complete read.

    One conditional aggregation per (target, id) lines the two reads up, so the
    keyed records are computed once (no self-join of the two reads).
    """
    runs, keyed = complete_run_records(pages, endpoints)
    latest, previous = F.col("rank") == 1, F.col("rank") == 2
    both = keyed.groupBy("target_id", "record_id").agg(
        F.max(F.when(latest, F.col("record"))).alias("new"), F.max(F.when(latest, F.col("run_id"))).alias("new_run"),
        F.max(F.when(previous, F.col("record"))).alias("old"), F.max(F.when(previous, F.col("run_id"))).alias("old_run"))
    per_target = runs.groupBy("target_id").agg(
        F.max(F.when(latest, F.col("run_id"))).alias("latest_run"),
        F.max(F.when(previous, F.col("run_id"))).alias("prev_run"))
    return both.join(per_target, "target_id", "left")


def snapshot_upsert(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Merge each snapshot target's latest complete read into a keyed current-state table.

    The merge is a full outer join of the latest and previous complete reads by
    (target_id, record_id); the current state (inserted, updated and unchanged
    records; deletes removed) is written by key as a new version of the state
    table (older versions are kept, never deleted), so a rerun writes the same state.
    The change rows are written too and returned as stored.
    """
    ch = snapshot_changes(tables.pages(spark, folder), tables.endpoints(spark, folder))
    change = (F.when(F.col("new").isNull(), "delete").when(F.col("old").isNull(), "insert")
              .when(_same("new", "old"), "same").otherwise("update"))
    out = ch.select("target_id", "record_id", F.col("new").alias("record"),
                    F.coalesce(F.col("new_run"), F.col("old_run")).alias("run_id"), change.alias("change"))
    state_path = state_path or scratch_path(spark, "snapshot_state")
    version = version_stamp()
    changes_path = f"{state_path}/changes/version={version}"
    out.write.mode("errorifexists").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    (changes.where(F.col("change") != "delete").select("target_id", "record_id", "record", "run_id")
     .repartition("target_id").write.mode("errorifexists").partitionBy("target_id")
     .parquet(f"{state_path}/state/version={version}"))
    return changes


def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest version of a keyed state table written by ``snapshot_upsert``."""
    versions = spark.read.parquet(f"{state_path}/state")
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(newest, "version", "left_semi").drop("version")


def diff_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    ch = snapshot_changes(tables.pages(spark, folder), tables.endpoints(spark, folder))
    ch = ch.where(F.col("prev_run").isNotNull())
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~_same("new", "old"), "modified"))
    return (ch.select("target_id", "record_id", change.alias("change"),
                      F.col("prev_run").alias("old_run"), F.col("latest_run").alias("new_run"))
            .where(F.col("change").isNotNull()))


def _compare_greater(a, b):
    """a > b as 64-bit integers when both parse, else as text."""
    ai, bi = S.integer_text(a), S.integer_text(b)
    return F.when(ai.isNotNull() & bi.isNotNull(), ai > bi).otherwise(a > b)


def _blank(name: str):
    return F.col(name).isNull() | (F.trim(F.col(name)) == "")


def new_since_mark(spark: SparkSession, folder: str) -> DataFrame:
    eps, pages = tables.endpoints(spark, folder), tables.pages(spark, folder)
    snap = snapshot_api_ids(eps)
    recs = R.records_of(pages.join(snap, "api_id", "left_semi"), eps)
    recs = R.with_endpoint(recs, eps, "offset_pointer")
    mark = F.trim(J.text(J.at_pointer(F.col("record"), F.col("offset_pointer"))))
    recs = recs.withColumn("mark", F.when(F.col("offset_pointer").isNotNull(), mark))
    cm = tables.commits(spark, folder).dropDuplicates(["commit_id"]).withColumn("c", F.trim("cursor"))
    cm = cm.where(F.col("c").isNotNull() & (F.col("c") != ""))
    stored = (cm.groupBy("target_id")
              .agg(F.bool_and(S.integer_text(F.col("c")).isNotNull()).alias("_all_int"),
                   F.max_by("c", S.integer_text(F.col("c"))).alias("_max_int"), F.max("c").alias("_max_text"))
              .select("target_id", F.when(F.col("_all_int"), F.col("_max_int")).otherwise(F.col("_max_text"))
                      .alias("stored_mark")))
    df = recs.join(stored, "target_id", "left")
    keep = _blank("mark") | _blank("stored_mark") | F.coalesce(_compare_greater(F.col("mark"), F.col("stored_mark")), F.lit(False))
    return df.where(keep).select("page_id", F.col("pos").cast("int").alias("pos"), "target_id", "mark", "stored_mark")


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every snapshot record, with the time it held.

    A version is an unbroken series of a target's complete runs that return the id with an equal record. It holds from its first
    run until the next complete run after its last one, which changed the record or no longer had it; open versions are current.
    """
    runs, keyed = complete_run_records(tables.pages(spark, folder), tables.endpoints(spark, folder), latest_runs=None)
    in_order = Window.partitionBy("target_id").orderBy("run_id")
    times = runs.select("target_id", "run_id", "read_at", F.lead("read_at").over(in_order).alias("next_at"))
    of_id = Window.partitionBy("target_id", "record_id").orderBy("run_id")
    # ranks count down by one from run to run
    goes_on = (F.lag("rank").over(of_id) == F.col("rank") + 1) & (F.lag("record").over(of_id) == F.col("record"))
    rows = keyed.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    rows = rows.withColumn("version", F.sum("new").over(of_id).cast("int"))
    versions = rows.groupBy("target_id", "record_id", "version").agg(
        F.first("record").alias("record"), F.min("run_id").alias("from_run"), F.max("run_id").alias("to_run"),
        F.max("rank").alias("first_rank"), F.min("rank").alias("last_rank"))
    follows = F.lead("first_rank").over(Window.partitionBy("target_id", "record_id").orderBy("version")) == F.col("last_rank") - 1
    start = times.select("target_id", F.col("run_id").alias("from_run"), F.col("read_at").alias("valid_from"))
    end = times.select("target_id", F.col("run_id").alias("to_run"), F.col("next_at").alias("valid_to"))
    ended = F.when(F.col("last_rank") > 1, F.when(F.coalesce("follows", F.lit(False)), "changed").otherwise("removed"))
    return (versions.withColumn("follows", follows).join(start, ["target_id", "from_run"]).join(end, ["target_id", "to_run"])
            .select("target_id", "record_id", "version", "record", "from_run", "to_run", "valid_from", "valid_to", ended.alias("ended")))
