"""Landed pages to records.

Two page selections are used throughout the library:

* ``readable_pages``: every distinct landed response with a 2xx status, each
  parsed once into a Variant ``doc`` (NULL when the body is not JSON).
* ``winning_pages``: the pages a load keeps. Among the readable, parseable rows of
  one (target_id, run_id, page_no) the latest ``fetched_at`` wins, then the
  largest ``page_id``. One window over the page key does both the de-duplication
  of identical copies and the pick, so the bodies are shuffled once.

``explode_records`` then cuts each page at its endpoint's data pointer.
The endpoint table is configuration (one row per endpoint); it joins by
``api_id`` and Spark broadcasts it by its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J

PAGE_KEY = ["target_id", "run_id", "page_no"]


def http_ok(status: Column) -> Column:
    """A 2xx status (NULL status, a network error, is not OK)."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Landed rows once: rows with equal page_id are copies of one another."""
    return pages.dropDuplicates(["page_id"])


def readable_pages(pages: DataFrame) -> DataFrame:
    """Distinct 2xx pages with ``doc``, the parsed body (NULL if it is not JSON)."""
    return (distinct_pages(pages.where(http_ok(F.col("status"))))
            .withColumn("doc", J.parse_body(F.col("body"))))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Distinct 2xx pages whose body is NULL or not valid JSON."""
    return readable_pages(pages).where(F.col("doc").isNull())


def winning_pages(pages: DataFrame) -> DataFrame:
    """One good page per (target_id, run_id, page_no): 2xx, valid JSON, latest then largest id.

    Pages that already carry a parsed ``doc`` column are not parsed again.
    """
    good = pages.where(http_ok(F.col("status")))
    if "doc" not in good.columns:
        good = good.withColumn("doc", J.parse_body(F.col("body")))
    good = good.where(F.col("doc").isNotNull())
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return good.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def with_endpoint(df: DataFrame, endpoints: DataFrame, *cols: str) -> DataFrame:
    """Attach endpoint settings by api_id (the small configuration side)."""
    wanted = ["api_id", *[c for c in cols if c != "api_id"]]
    return df.join(endpoints.select(*wanted), "api_id", "left")


def data_value(doc: Column, data_pointer: Column) -> Column:
    """The value at the endpoint's data pointer (the root when the pointer is NULL or empty)."""
    return F.when(data_pointer.isNull() | (data_pointer == ""), doc).otherwise(
        J.at_pointer(doc, data_pointer))


def explode_records(parsed: DataFrame, endpoints: DataFrame,
                    keep: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """One row per record of each parsed page.

    An array at the data pointer gives one row per element (``pos`` is its
    0-based index); any other non-null value gives one row with pos 0; JSON null
    or a missing path gives none. ``record`` is the Variant value. ``keep`` names
    page columns to carry along (page_id, target_id, api_id, run_id, page_no and
    fetched_at are always kept).
    """
    base = ["page_id", "target_id", "api_id", "run_id", "page_no", "fetched_at"]
    extra = [c for c in (keep or ()) if c not in base]
    df = with_endpoint(parsed, endpoints, "data_pointer")
    data = data_value(F.col("doc"), F.col("data_pointer"))
    arr = J.as_array(data)
    items = F.when(arr.isNotNull(), arr).when(J.present(data), F.array(data))
    return df.select(*base, *extra, F.posexplode(items).alias("pos", "record"))


def page_record_counts(parsed: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per parsed page, the number of records it holds, without exploding them."""
    df = with_endpoint(parsed, endpoints, "data_pointer")
    data = data_value(F.col("doc"), F.col("data_pointer"))
    arr = J.as_array(data)
    n = F.when(arr.isNotNull(), F.size(arr)).when(J.present(data), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn("n_records", n.cast("int"))


def records_of(pages: DataFrame, endpoints: DataFrame, api_ids: list[str] | None = None,
               keep: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Records by the explode rules (all distinct 2xx pages), optionally for some endpoints."""
    if api_ids:
        pages = pages.where(F.col("api_id").isin(api_ids))
    return explode_records(readable_pages(pages), endpoints, keep)


def copied_records(pages: DataFrame, endpoints: DataFrame, api_ids: list[str] | None = None) -> DataFrame:
    """Records by the explode rules, but once for every landed copy of a page.

    For jobs that keep little of a record: ``once_per_record`` then removes the copies from their narrow
    result, and no page body is shuffled.
    """
    pages = pages.where(http_ok(F.col("status")))
    if api_ids:
        pages = pages.where(F.col("api_id").isin(api_ids))
    return explode_records(pages.withColumn("doc", J.parse_body(F.col("body"))), endpoints)


def once_per_record(result: DataFrame, *more: str) -> DataFrame:
    """One row per (page_id, pos, ``more``): copies of a page give equal rows."""
    return result.dropDuplicates(["page_id", "pos", *more])


def load_records(pages: DataFrame, endpoints: DataFrame, api_ids: list[str] | None = None,
                 keep: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Records by the load rules (one winning page per page key)."""
    if api_ids:
        pages = pages.where(F.col("api_id").isin(api_ids))
    return explode_records(winning_pages(pages), endpoints, keep)
