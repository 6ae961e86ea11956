"""Pagination: what follows each landed page, and planned page requests.

Continuations are read from the landed pages (``records.winning_pages``), so the
stored resume positions and the data cannot disagree. Order-dependent values
(running record counts, keyset offsets) are window functions partitioned by the
target and run, ordered by page number: only page rows are sorted, never records.

Computable page plans (offset/limit and page numbers) are generated with
``sequence`` from the total on a run's first page, one row per page request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import urls as U
from pagewise.operators import records as R

RUN_KEY = ["target_id", "run_id"]
DEFAULT_PAGE_SIZE = 100
# Root fields that may carry a record total, in the order they are tried.
TOTAL_FIELDS = ["total", "totalCount", "total_count", "totalElements", "total_elements"]
# Root fields that may carry the next cursor, in the order they are tried.
CURSOR_FIELDS = ["next_cursor", "nextCursor", "cursor", "next", "continuation_token"]
# Root boolean fields that may say whether more pages follow.
MORE_FIELDS = ["has_more", "hasMore", "more", "has_next", "hasNext"]
# Root arrays whose size may be compared with the page size.
ARRAY_FIELDS = ["data", "items", "results", "records", "content"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def integer_text(c: Column) -> Column:
    """Trimmed text of an optional sign and digits as bigint; NULL otherwise."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def start_value(target_initial: Column, endpoint_initial: Column) -> Column:
    """The target's initial offset trimmed, else the endpoint's; NULL when both are blank."""
    t, e = F.trim(target_initial), F.trim(endpoint_initial)
    return F.when(~_blank(t), t).when(~_blank(e), e)


def root_total(doc: Column) -> Column:
    """First present numeric total field at the body root, as bigint."""
    vals = [F.when(J.kind(J.field(doc, f)) == "number", F.try_variant_get(J.field(doc, f), "$", "double"))
            for f in TOTAL_FIELDS]
    return F.coalesce(*vals).cast("bigint")


def page_records(pages: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Winning pages with their endpoint settings and record count ``n_records``."""
    cols = ["data_pointer", "offset_pointer", "next_page_pointer", "offset_mode", "pagination_type",
            "page_size", "initial_offset", "odata_token_mode", "base_url", "max_pages"]
    ep = endpoints.select("api_id", *[F.col(c).alias(c if c != "initial_offset" else "ep_initial_offset")
                                      for c in cols])
    counted = R.page_record_counts(R.winning_pages(pages), endpoints).drop("data_pointer")
    return counted.join(ep, "api_id", "left")


def incrementing(pp: DataFrame, targets: DataFrame) -> DataFrame:
    """Next offset = start + records on pages 1..this page of the run; more unless short."""
    df = pp.join(targets.select("target_id", F.col("initial_offset").alias("t_initial_offset")),
                 "target_id", "left")
    start = F.coalesce(integer_text(start_value(F.col("t_initial_offset"), F.col("ep_initial_offset"))),
                       F.lit(0))
    w = Window.partitionBy(*RUN_KEY).orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    return (df.withColumn("start", start)
            .withColumn("next_offset", F.col("start") + F.sum("n_records").over(w))
            .withColumn("more", (F.col("n_records") > 0) & (F.col("n_records") >= size)))


def last_record_value(doc: Column, data_pointer: Column, pointer: Column) -> Column:
    """Text (trimmed) at ``pointer`` in the last record of a page; NULL when blank."""
    data = R.data_value(doc, data_pointer)
    arr = J.as_array(data)
    last = F.when(arr.isNotNull(), F.try_element_at(arr, F.lit(-1))).when(J.present(data), data)
    v = F.trim(J.text(J.at_pointer(last, pointer)))
    return F.when(~_blank(v), v)


def keyset(pp: DataFrame, targets: DataFrame) -> DataFrame:
    """Offset before and after each page: the last record's offset field; a blank, or no such field set, keeps the old one."""
    df = pp.join(targets.select("target_id", F.col("initial_offset").alias("t_initial_offset")),
                 "target_id", "left")
    own = F.when(F.col("offset_pointer").isNotNull(),
                 last_record_value(F.col("doc"), F.col("data_pointer"), F.col("offset_pointer")))
    w = Window.partitionBy(*RUN_KEY).orderBy("page_no")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    init = start_value(F.col("t_initial_offset"), F.col("ep_initial_offset"))
    df = df.withColumn("_own", own).withColumn("_init", init)
    return (df.withColumn("offset_out", F.coalesce(F.last("_own", True).over(upto), F.col("_init")))
            .withColumn("offset_in", F.coalesce(F.last("_own", True).over(before), F.col("_init")))
            .withColumn("changed", ~F.col("offset_in").eqNullSafe(F.col("offset_out")))
            .drop("_own", "_init"))


def cursor(pp: DataFrame) -> DataFrame:
    """Next cursor at the endpoint's next-page pointer (strings and numbers only)."""
    v = J.at_pointer(F.col("doc"), F.col("next_page_pointer"))
    k = J.kind(v)
    nxt = F.when(F.col("next_page_pointer").isNotNull() & k.isin("string", "number"), J.text(v))
    return pp.withColumn("next_cursor", nxt).withColumn("more", ~_blank(F.col("next_cursor")))


def odata(pp: DataFrame) -> DataFrame:
    """NEXTLINK, else DELTALINK, else UNKNOWN; the link made absolute; the stored offset."""
    nl = J.text(J.at_path(F.col("doc"), '$["@odata.nextLink"]'))
    dl = J.text(J.at_path(F.col("doc"), '$["@odata.deltaLink"]'))
    kind = F.when(~_blank(nl), "NEXTLINK").when(~_blank(dl), "DELTALINK").otherwise("UNKNOWN")
    link = F.when(~_blank(nl), nl).when(~_blank(dl), dl)
    df = pp.withColumn("link_kind", kind).withColumn(
        "next_url", U.resolve(link, F.col("base_url"), F.col("request_url")))
    token_only = F.coalesce(F.col("odata_token_mode"), F.lit("FULL_URL")) == "TOKEN_ONLY"
    offset = F.when(token_only, U.odata_token(F.col("next_url"))).otherwise(U.path_and_query(F.col("next_url")))
    return df.withColumn("offset", F.when(F.col("next_url").isNotNull(), offset))


def link_header(pp: DataFrame) -> DataFrame:
    nxt = U.next_link(F.col("response_headers"))
    return pp.withColumn("next_url", F.when(nxt != "", nxt)).withColumn("more", F.col("next_url").isNotNull())


def snapshot_runs(pp: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per (target, run): pages, total_pages, records, complete, the first page's time and the largest mark."""
    tp = F.when(J.kind(J.field(F.col("doc"), "total_pages")) == "number",
                F.try_variant_get(J.field(F.col("doc"), "total_pages"), "$", "double").cast("bigint"))
    run = Window.partitionBy(*RUN_KEY)
    rows = pp.select(*RUN_KEY, "api_id", "page_no", "n_records", "fetched_at", tp.alias("_tp"))
    rows = rows.withColumn("_n", F.coalesce(F.max("_tp").over(run), F.max("page_no").over(run)))
    # each page number has one winning page, so as many pages in range as there should be means that none is missing
    out = (rows.groupBy(*RUN_KEY, "api_id")
           .agg(F.count(F.lit(1)).alias("pages"), F.max("_tp").alias("total_pages"), F.sum("n_records").alias("records"),
                F.min("fetched_at").alias("read_at"),
                ((F.count_if(F.col("page_no").between(1, F.col("_n"))) == F.max("_n")) & (F.max("_n") >= 1)).alias("complete")))
    if records is not None:
        marks = (records.groupBy(*RUN_KEY)
                 .agg(F.max(J.text(J.at_pointer(F.col("record"), F.col("offset_pointer")))).alias("max_mark")))
        out = out.join(marks, RUN_KEY, "left")
    return out


def offset_limit_plan(pp: DataFrame) -> DataFrame:
    """Every page request of a run from its first page's total: offset = k * size, limit = size."""
    first = pp.where(F.col("page_no") == 1).withColumn("_total", root_total(F.col("doc")))
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    first = first.where(F.col("_total").isNotNull()).withColumn("size", size)
    n = F.greatest(F.ceil(F.col("_total") / F.col("size")), F.lit(1)).cast("bigint")
    return (first.select(*RUN_KEY, "size", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("page_index"))
            .select(*RUN_KEY, "page_index", (F.col("page_index") * F.col("size")).alias("offset"),
                    F.col("size").cast("int").alias("limit")))


def page_number_plan(pp: DataFrame) -> DataFrame:
    """Page numbers 1..pages of a run, from total_pages or the record total on its first page."""
    first = pp.where(F.col("page_no") == 1)
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    tpv = J.field(F.col("doc"), "total_pages")
    tp_d = F.try_variant_get(tpv, "$", "double")
    tp = F.when((J.kind(tpv) == "number") & (tp_d == F.floor(tp_d)) & (tp_d > 0), tp_d.cast("bigint"))
    total = root_total(F.col("doc"))
    pages = F.coalesce(tp, F.ceil(total / size).cast("bigint"), F.lit(1).cast("bigint"))
    return (first.withColumn("size", size.cast("int")).withColumn("_pages", pages).where(F.col("_pages") >= 1)
            .select(*RUN_KEY, "size", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_pages"))).alias("page"))
            .select(*RUN_KEY, "page", "size"))


def continuation_fields(pp: DataFrame) -> DataFrame:
    """Generic next link, cursor, more flag and total of each page with an object body."""
    doc = F.col("doc")
    nxt = U.next_link(F.col("response_headers"))
    cursors = [F.when(J.present(J.field(doc, f)), J.text(J.field(doc, f))) for f in CURSOR_FIELDS]
    cur = F.coalesce(*cursors)
    flags = [F.when(J.kind(J.field(doc, f)) == "boolean", F.try_variant_get(J.field(doc, f), "$", "boolean"))
             for f in MORE_FIELDS]
    arrays = [F.size(J.as_array(J.field(doc, f))) for f in ARRAY_FIELDS]
    size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    by_size = F.coalesce(*[F.when(a >= 0, a) for a in arrays]) >= size
    more = F.coalesce(*flags, by_size, F.lit(True))
    return pp.select("page_id", F.when(nxt != "", nxt).alias("next_link"),
                     F.when(cur != "", cur).alias("cursor"), more.alias("more"),
                     root_total(doc).alias("total"))
