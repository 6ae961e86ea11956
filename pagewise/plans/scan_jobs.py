"""Pagination jobs: continuations per paging mode, page plans, limits, offsets and cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import urls as U
from pagewise.operators import records as R
from pagewise.operators import scans as S
from pagewise.sources import tables

PAGE_KEY = ["target_id", "run_id", "page_no"]
UNTIL = "2026-12-01 00:00:00"


def _pp(spark: SparkSession, folder: str, where=None) -> DataFrame:
    eps = tables.endpoints(spark, folder)
    pages = tables.pages(spark, folder)
    if where is not None:
        ids = eps.where(where).select("api_id")
        pages = pages.join(ids, "api_id", "left_semi")
    return S.page_records(pages, eps)


def scan_incrementing(spark: SparkSession, folder: str) -> DataFrame:
    pp = _pp(spark, folder, F.col("offset_mode") == "SIMPLE_INCREMENTING")
    out = S.incrementing(pp, tables.targets(spark, folder))
    return out.select(*PAGE_KEY, F.col("n_records").alias("records"), "next_offset", "more")


def scan_keyset(spark: SparkSession, folder: str) -> DataFrame:
    pp = _pp(spark, folder, F.col("offset_mode") == "CHAINING")
    return S.keyset(pp, tables.targets(spark, folder)).select(*PAGE_KEY, "offset_in", "offset_out", "changed")


def scan_cursor(spark: SparkSession, folder: str) -> DataFrame:
    pp = _pp(spark, folder, F.col("offset_mode") == "CURSOR_PAGINATION")
    return S.cursor(pp).select(*PAGE_KEY, "next_cursor", "more")


def scan_odata(spark: SparkSession, folder: str) -> DataFrame:
    pp = _pp(spark, folder, F.col("offset_mode") == "ODATA_PAGINATION")
    return S.odata(pp).select(*PAGE_KEY, "link_kind", "next_url", "offset")


def scan_link_header(spark: SparkSession, folder: str) -> DataFrame:
    pp = _pp(spark, folder, F.col("pagination_type") == "LINK_HEADER")
    return S.link_header(pp).select(*PAGE_KEY, "next_url", "more")


def _winning_records(pp: DataFrame) -> DataFrame:
    data = R.data_value(F.col("doc"), F.col("data_pointer"))
    arr = J.as_array(data)
    items = F.when(arr.isNotNull(), arr).when(J.present(data), F.array(data))
    return pp.select("target_id", "run_id", "page_no", "page_id", "api_id", "offset_pointer", "fetched_at",
                     F.posexplode(items).alias("pos", "record"))


def scan_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    pp = _pp(spark, folder, F.col("offset_mode") == "SNAPSHOT_PAGINATION")
    runs = S.snapshot_runs(pp, _winning_records(pp))
    return runs.select("target_id", "run_id", "pages", "total_pages", "records", "complete", "max_mark")


def scan_offset_limit(spark: SparkSession, folder: str) -> DataFrame:
    return S.offset_limit_plan(_pp(spark, folder, F.col("pagination_type") == "OFFSET_LIMIT"))


def scan_page_number(spark: SparkSession, folder: str) -> DataFrame:
    return S.page_number_plan(_pp(spark, folder, F.col("pagination_type") == "PAGE_SIZE"))


def scan_since(spark: SparkSession, folder: str, until: str = UNTIL, slice_s: int = 86_400,
               overlap_s: int = 300) -> DataFrame:
    """Time slices from each target's last seen update (minus an overlap) up to ``until``."""
    eps, pages, tg = tables.endpoints(spark, folder), tables.pages(spark, folder), tables.targets(spark, folder)
    recs = R.load_records(pages, eps)
    latest = (recs.select("target_id", J.iso_timestamp(J.text(J.field(F.col("record"), "updated_at"))).alias("u"))
              .groupBy("target_id").agg(F.max("u").alias("last_seen")))
    start = F.coalesce(F.col("last_seen"), J.iso_timestamp(F.col("vars")["since"]), F.col("slice_start"))
    t = tg.join(latest, "target_id", "left").withColumn("start", start).where(F.col("start").isNotNull())
    first_us = F.unix_micros(F.col("start")) - F.lit(overlap_s * 1_000_000)
    until_us = F.unix_micros(F.lit(until).cast("timestamp"))
    n = F.ceil((until_us - first_us) / F.lit(slice_s * 1_000_000)).cast("bigint")
    t = t.withColumn("_first", first_us).withColumn("_n", n).where(F.col("_n") > 0)
    out = t.select("target_id", "_first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias("slice_no"))
    frm = F.col("_first") + F.col("slice_no") * F.lit(slice_s * 1_000_000)
    return out.select("target_id", "slice_no", F.timestamp_micros(frm).alias("from_ts"),
                      F.timestamp_micros(frm + F.lit((slice_s + overlap_s) * 1_000_000)).alias("to_ts"))


def dedupe_slices(records: DataFrame, id_col: str = "record_id",
                  order_cols: tuple[str, ...] = ("fetched_at", "page_id", "pos")) -> DataFrame:
    """After the slices come back: one record per id (the latest landed copy)."""
    latest = F.max_by(F.struct(*[F.col(c) for c in records.columns]), F.struct(*[F.col(c) for c in order_cols]))
    return records.groupBy("target_id", id_col).agg(latest.alias("_r")).select("_r.*")


def page_continuations(spark: SparkSession, folder: str) -> DataFrame:
    eps, pages = tables.endpoints(spark, folder), tables.pages(spark, folder)
    readable = R.readable_pages(pages).where(J.kind(F.col("doc")) == "object")
    pp = R.with_endpoint(readable, eps, "page_size")
    return S.continuation_fields(pp)


def odata_links(spark: SparkSession, folder: str) -> DataFrame:
    eps, pages = tables.endpoints(spark, folder), tables.pages(spark, folder)
    od = eps.where(F.col("offset_mode") == "ODATA_PAGINATION").select("api_id")
    parsed = R.distinct_pages(pages.join(od, "api_id", "left_semi")).withColumn("doc", J.parse_body(F.col("body")))
    parsed = parsed.where(F.col("doc").isNotNull())
    links = F.array(*[F.struct(F.lit(f).alias("field"), J.text(J.at_path(F.col("doc"), f'$["{f}"]')).alias("link"))
                      for f in ("@odata.nextLink", "@odata.deltaLink")])
    out = parsed.select("page_id", F.explode(links).alias("l")).select("page_id", "l.field", "l.link")
    out = out.where(F.col("link").isNotNull())
    kind = U.odata_kind(F.col("link"))
    token = (F.when(kind == "NEXTLINK", U.decode(U.query_param(F.col("link"), "$skiptoken")))
             .when(kind == "DELTALINK", U.decode(U.query_param(F.col("link"), "$deltatoken"))))
    return out.select("page_id", "field", kind.alias("kind"), U.path_and_query(F.col("link")).alias("path_query"),
                      token.alias("token"))


def limit_pages(spark: SparkSession, folder: str, default_limit: int = 1000) -> DataFrame:
    eps, pages = tables.endpoints(spark, folder), tables.pages(spark, folder)
    good = R.with_endpoint(R.winning_pages(pages).select("api_id", *PAGE_KEY), eps, "max_pages")
    w = Window.partitionBy("target_id", "run_id").orderBy("page_no")
    ranked = good.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_limit", F.coalesce(F.col("max_pages"), F.lit(default_limit)))
    keep = F.col("_rank") <= F.col("_limit")
    return (ranked.groupBy("target_id", "run_id")
            .agg(F.count_if(keep).alias("kept"), F.count_if(~keep).alias("dropped"),
                 F.max(F.when(keep, F.col("page_no"))).alias("last_page_no")))


def page_offsets(spark: SparkSession, folder: str, pages: DataFrame | None = None) -> DataFrame:
    """Per winning page: mode, start, records before it, and the page-level cursor/link offset.

    ``pages`` may be pages already parsed (with ``doc``), which are then not parsed again.
    """
    eps, tg = tables.endpoints(spark, folder), tables.targets(spark, folder)
    pages = tables.pages(spark, folder) if pages is None else pages
    pp = S.page_records(pages, eps)
    pp = pp.join(tg.select("target_id", F.col("initial_offset").alias("t_initial_offset")), "target_id", "left")
    start = F.coalesce(S.integer_text(S.start_value(F.col("t_initial_offset"), F.col("ep_initial_offset"))), F.lit(0))
    w = Window.partitionBy("target_id", "run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    pp = pp.withColumn("start", start).withColumn("before", F.coalesce(F.sum("n_records").over(w), F.lit(0)))
    pp = S.odata(S.cursor(pp))
    return pp.withColumn("page_offset", F.when(F.col("offset_mode") == "CURSOR_PAGINATION", F.col("next_cursor"))
                         .when(F.col("offset_mode") == "ODATA_PAGINATION", F.col("offset")))


def record_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Attach each record's source offset by its endpoint's offset mode."""
    po = offsets.select(*PAGE_KEY, "offset_mode", "offset_pointer", "start", "before", "page_offset")
    df = records.join(po, PAGE_KEY, "left")
    field_value = J.text(J.at_pointer(F.col("record"), F.col("offset_pointer")))
    off = (F.when(F.col("offset_mode") == "SIMPLE_INCREMENTING",
                  (F.col("start") + F.col("before") + F.col("pos") + 1).cast("string"))
           .when(F.col("offset_mode").isin("CHAINING", "SNAPSHOT_PAGINATION"),
                 F.when(F.col("offset_pointer").isNotNull(), field_value))
           .otherwise(F.col("page_offset")))
    return df.withColumn("offset", off)


def assign_offsets(spark: SparkSession, folder: str) -> DataFrame:
    recs = R.load_records(tables.pages(spark, folder), tables.endpoints(spark, folder))
    out = record_offsets(recs, page_offsets(spark, folder))
    return out.select(*PAGE_KEY, F.col("pos").cast("int").alias("pos"), "offset")


def latest_cursors(spark: SparkSession, folder: str) -> DataFrame:
    eps, tg = tables.endpoints(spark, folder), tables.targets(spark, folder)
    cm = tables.commits(spark, folder).dropDuplicates(["commit_id"])
    cm = cm.join(eps.select("api_id", "offset_mode"), "api_id", "left")
    blank = F.col("cursor").isNull() | (F.trim(F.col("cursor")) == "")
    clearing = F.col("offset_mode").isin("CURSOR_PAGINATION", "ODATA_PAGINATION")
    cm = cm.where(clearing | ~blank)
    order = F.struct("run_id", "page_no", "committed_at", "commit_id")
    win = (cm.groupBy("target_id")
           .agg(F.max_by(F.struct(F.when(~blank, F.col("cursor")).alias("cursor"), "link_kind", "run_id", "page_no"),
                         order).alias("w")))
    t = tg.select("target_id", "api_id", F.col("initial_offset").alias("t_init")).join(
        eps.select("api_id", F.col("initial_offset").alias("e_init")), "api_id", "left").join(win, "target_id", "left")
    has = F.col("w").isNotNull()
    return t.select("target_id",
                    F.when(has, F.col("w.cursor")).otherwise(F.coalesce("t_init", "e_init")).alias("cursor"),
                    F.col("w.link_kind").alias("link_kind"), F.col("w.run_id").alias("run_id"),
                    F.col("w.page_no").alias("page_no"),
                    F.when(has, F.lit("commit")).otherwise(F.lit("initial")).alias("source"))


def pagination_stats(spark: SparkSession, folder: str) -> DataFrame:
    eps, pages, tg = tables.endpoints(spark, folder), tables.pages(spark, folder), tables.targets(spark, folder)
    rows = R.distinct_pages(pages).withColumn("doc", J.parse_body(F.col("body")))
    good = R.http_ok(F.col("status")) & F.col("doc").isNotNull()
    counted = R.page_record_counts(rows, eps).withColumn("good", good)
    n = F.when(F.col("good"), F.col("n_records"))
    ne = F.when(F.col("good") & (F.col("n_records") > 0), F.col("n_records"))
    stats = (counted.groupBy("target_id", "run_id")
             .agg(F.count("*").alias("attempts"),
                  F.count_distinct(F.when(F.col("good"), F.col("page_no"))).alias("pages"),
                  F.count_if(F.col("good") & (F.col("n_records") == 0)).alias("empty_pages"),
                  F.count_if(~F.col("good")).alias("retries"),
                  F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("records"),
                  F.min(ne).cast("int").alias("min_records"), F.max(ne).cast("int").alias("max_records"),
                  F.avg(ne).alias("avg_records"),
                  F.avg(F.when(F.col("good"), F.col("duration_ms"))).alias("avg_ms")))
    done = run_completion(eps, rows, tg)
    return stats.join(done, ["target_id", "run_id"], "left").select(
        "target_id", "run_id", "attempts", "pages", "empty_pages", "retries", "records", "min_records",
        "max_records", "avg_records", "avg_ms", F.coalesce(F.col("complete"), F.lit(False)).alias("complete"))


def run_completion(eps: DataFrame, pages: DataFrame, tg: DataFrame) -> DataFrame:
    """Per (target, run): does the last good page give no next request by its scan rule?

    Link-header endpoints follow the Link rule; the others their offset mode.
    """
    pp = S.page_records(pages, eps)
    changed = S.keyset(pp, tg).select(*PAGE_KEY, "changed")
    snap = S.snapshot_runs(pp).select("target_id", "run_id", F.col("complete").alias("snap_complete"))
    w = Window.partitionBy("target_id", "run_id").orderBy(F.col("page_no").desc())
    last = pp.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    last = S.cursor(last).withColumnRenamed("more", "cursor_more")
    last = S.odata(last).drop("next_url")
    last = S.link_header(last).withColumnRenamed("more", "link_more")
    last = last.join(changed, PAGE_KEY, "left").join(snap, ["target_id", "run_id"], "left")
    size = F.coalesce(F.col("page_size"), F.lit(S.DEFAULT_PAGE_SIZE))
    inc_more = (F.col("n_records") > 0) & (F.col("n_records") >= size)
    mode = F.col("offset_mode")
    done = (F.when(F.col("pagination_type") == "LINK_HEADER", ~F.col("link_more"))
            .when(mode == "SIMPLE_INCREMENTING", ~inc_more)
            .when(mode == "CHAINING", ~F.coalesce(F.col("changed"), F.lit(False)))
            .when(mode == "CURSOR_PAGINATION", ~F.col("cursor_more"))
            .when(mode == "ODATA_PAGINATION", F.col("link_kind") != "NEXTLINK")
            .when(mode == "SNAPSHOT_PAGINATION", F.coalesce(F.col("snap_complete"), F.lit(False))))
    return last.select("target_id", "run_id", F.coalesce(done, F.lit(False)).alias("complete"))
