"""Record-level jobs over landed pages: explode, look up, filter, derive, transform.

Each job takes the Spark session and the folder holding the loader's tables and
returns a DataFrame; nothing is collected. Records come from
``operators.records`` and stay Variant until the final projection.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timezone
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import derive as D
from pagewise.functions import json as J
from pagewise.operators import filters as FL
from pagewise.operators import records as R
from pagewise.operators import transform as T
from pagewise.sources import tables

AS_OF = "2026-12-01 00:00:00"


def _records(spark: SparkSession, folder: str, api_ids: list[str] | None = None) -> DataFrame:
    """Records of all landed copies; a job removes the copies from its own result."""
    return R.copied_records(tables.pages(spark, folder), tables.endpoints(spark, folder), api_ids)


def _each_record_once(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Remove the rows of page copies from what a job returns, after it has filtered and projected."""
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        return R.once_per_record(job(*args, **kwargs))
    return run


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every readable page, cut at the endpoint's data pointer."""
    recs = R.records_of(tables.pages(spark, folder), tables.endpoints(spark, folder))
    return recs.select("page_id", "target_id", "api_id", "run_id", "page_no",
                       F.col("pos").cast("int").alias("pos"), J.json_text(F.col("record")).alias("record"))


def unparsed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with a 2xx status whose body does not parse as JSON (they give no records)."""
    return (R.unreadable_pages(tables.pages(spark, folder))
            .select("page_id", "target_id", "api_id", "run_id", "page_no", "status"))


def extract_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """Pointer lookups on every parsed body: data, next-page pointer and OData links."""
    pages = tables.pages(spark, folder).withColumn("doc", J.parse_body(F.col("body")))
    pages = pages.where(F.col("doc").isNotNull())
    df = R.with_endpoint(pages, tables.endpoints(spark, folder), "data_pointer", "next_page_pointer")
    data = R.data_value(F.col("doc"), F.col("data_pointer"))
    nxt = F.when(F.col("next_page_pointer").isNotNull(), J.at_pointer(F.col("doc"), F.col("next_page_pointer")))
    return df.select(
        "page_id",
        J.json_text(data).alias("data"),
        F.coalesce(J.is_json_null(data), F.lit(False)).alias("data_is_null"),
        J.text(nxt).alias("next_page"),
        J.text(J.at_path(F.col("doc"), '$["@odata.nextLink"]')).alias("next_link"),
        J.text(J.at_path(F.col("doc"), '$["@odata.deltaLink"]')).alias("delta_link"),
    ).dropDuplicates(["page_id"])


@_each_record_once
def extract_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Dotted paths with array indexes out of every orders record."""
    recs = _records(spark, folder, ["orders"])
    paths = {"customer_id": "customer.id", "customer_email": "customer.email",
             "item0_product_id": "items[0].product_id", "item0_price": "items[0].price",
             "item1_quantity": "items[1].quantity"}
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                       *[J.text(J.field(F.col("record"), p)).alias(n) for n, p in paths.items()])


# ---------------------------------------------------------------------------
# filters


@_each_record_once
def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["orders"])
    status = J.field(F.col("record"), "status")
    op = (F.when(FL.equals(status, "F"), F.lit("EQUALS"))
          .when(FL.not_equals(status, "F"), F.lit("NOT_EQUALS")))
    return (recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                        J.text(status).alias("status"), op.alias("op"))
            .where(F.col("op").isNotNull()))


@_each_record_once
def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["tickets", "ticket_comments"])
    body = J.field(F.col("record"), "body")
    op = (F.when(FL.contains(body, "delta"), F.lit("CONTAINS"))
          .when(FL.not_contains(body, "delta"), F.lit("NOT_CONTAINS")))
    return (recs.select("page_id", F.col("pos").cast("int").alias("pos"), op.alias("op"))
            .where(F.col("op").isNotNull()))


def filter_exists(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["accounts", "contacts", "users"])
    fields = ["fax", "email", "ssn"]
    per_field = F.explode(F.array(*[F.struct(
        F.lit(f).alias("field"),
        FL.exists(F.col("record"), f).alias("exists"),
        FL.not_exists(F.col("record"), f).alias("not_exists"),
        F.coalesce(FL.is_not_null(J.field(F.col("record"), f)), F.lit(False)).alias("is_not_null"),
    ) for f in fields]))
    found = (recs.select("page_id", F.col("pos").cast("int").alias("pos"), per_field.alias("t"))
             .select("page_id", "pos", "t.field", "t.exists", "t.not_exists", "t.is_not_null"))
    return R.once_per_record(found, "field")


@_each_record_once
def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["orders"])
    prio = J.field(F.col("record"), "priority")
    items = ["1-URGENT", "2-HIGH"]
    op = F.when(FL.is_in(prio, items), F.lit("IN")).when(FL.not_in(prio, items), F.lit("NOT_IN"))
    return (recs.select("page_id", F.col("pos").cast("int").alias("pos"), op.alias("op"))
            .where(F.col("op").isNotNull()))


@_each_record_once
def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["orders"])
    total = J.field(F.col("record"), "total")
    created = J.field(F.col("record"), "created_at")
    out = recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                      FL.greater_than(total, 100).alias("gt100"),
                      FL.less_equal(total, 20).alias("le20"),
                      FL.between(total, 50, 500).alias("between"),
                      FL.since(created, "2026-11-15 00:00:00").alias("since"))
    return out.where(F.coalesce(F.col("gt100"), F.lit(False)) | F.coalesce(F.col("le20"), F.lit(False))
                     | F.coalesce(F.col("between"), F.lit(False)) | F.coalesce(F.col("since"), F.lit(False)))


@_each_record_once
def filter_regex(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder)
    email = F.coalesce(J.text(J.field(F.col("record"), "email")),
                       J.text(J.field(F.col("record"), "customer.email")))
    pattern = r"[a-z]+[0-9]*@mail[0-9]\.example"
    return (recs.select("page_id", F.col("pos").cast("int").alias("pos"), email.alias("email"))
            .where(F.coalesce(F.col("email").rlike(f"^(?:{pattern})\\z"), F.lit(False))))


@_each_record_once
def filter_chain(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["orders"])
    r = F.col("record")
    keep = FL.chain(FL.equals(J.field(r, "status"), "F"),
                    ("AND", FL.is_in(J.field(r, "priority"), ["1-URGENT", "2-HIGH"])),
                    ("OR", FL.greater_than(J.field(r, "total"), 1000)))
    return recs.where(keep).select("page_id", F.col("pos").cast("int").alias("pos"))


# ---------------------------------------------------------------------------
# derived values


@_each_record_once
def derive_strings(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["users", "employees", "staff"])
    name = J.field(F.col("record"), "name")
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                       D.upper_text(name).alias("upper"), D.lower_text(name).alias("lower"),
                       D.length_text(name).alias("length"))


def derive_dates(spark: SparkSession, folder: str) -> DataFrame:
    req = tables.planned(spark, folder)
    views = D.date_views(F.col("planned_at"))
    compact = D.date_views(F.col("planned_at"), "yyyyMMdd")["yesterday"]
    return req.select("request_id", *[c.alias(n) for n, c in views.items()],
                      compact.alias("yesterday_compact"))


@_each_record_once
def derive_math(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["orders"])
    q = J.number(J.field(F.col("record"), "items[0].quantity"))
    p = J.number(J.field(F.col("record"), "items[0].price"))
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                       D.number_text(D.multiply(q, p)).alias("line_total"),
                       D.number_text(D.divide(p, q)).alias("unit_share"))


@_each_record_once
def derive_conditional(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["users", "orders"])
    r = F.col("record")
    status = J.field(r, "status")
    return recs.select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        F.when(FL.equals(status, "F"), "final").otherwise("open").alias("state"),
        F.when(F.coalesce(J.text(status) != "O", F.lit(True)), "yes").otherwise("no").alias("changed"),
        F.when(D.truthy(J.field(r, "notes")), "with_notes").otherwise("no_notes").alias("has_notes"))


@_each_record_once
def stamp_context(spark: SparkSession, folder: str, env: dict | None = None,
                  started_at: str = "2026-12-01 00:00:00", host: str = "loader-01",
                  seed: int | None = None) -> DataFrame:
    """Per-row UUIDs plus run constants: an environment value, start time, host, one random draw."""
    env = {"REGION": "eu-test"} if env is None else env
    draw = random.Random(seed).random()
    recs = _records(spark, folder)
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                       F.expr("uuid()").alias("uid"),
                       F.lit(env.get("REGION")).cast("string").alias("env_region"),
                       F.lit(started_at).cast("timestamp").alias("started_at"),
                       F.lit(host).alias("host"), F.lit(draw).cast("double").alias("random"))


# ---------------------------------------------------------------------------
# transformations


@_each_record_once
def map_fields(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["users"])
    mappings = [T.FieldMapping("id", "user.id"), T.FieldMapping("name", "user.name"),
                T.FieldMapping("email", "contact.email", default="unknown"),
                T.FieldMapping("ssn", "private.ssn"), T.FieldMapping("notes", "notes")]
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                       J.json_text(T.map_fields(F.col("record"), mappings)).alias("out"))


#: The form orders are stored in.
ORDER_FORM = [
    T.FieldMapping("id", "order_ref", cast="long", template="ORD-${value}", validation=T.Validation(pattern="ORD-[0-9]+")),
    T.FieldMapping("customer.email", "buyer", cast="string", validation=T.Validation(pattern="[^@ ]+@[^@ ]+"), default="unknown"),
    T.FieldMapping("total", "amount", cast="double"),
    T.FieldMapping("priority", "priority", cast="string", validation=T.Validation(max_length=10), default="OTHER"),
]


@_each_record_once
def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order in one fixed form, with the names of the fields whose value failed and took the default."""
    values, failed = {}, {}
    for m in ORDER_FORM:
        value, failed[m.target] = T.checked_value(F.col("record"), m)
        values[m.target] = F.coalesce(value, F.lit(m.default))
    return _records(spark, folder, ["orders"]).select(
        "page_id", F.col("pos").cast("int").alias("pos"), *[v.alias(name) for name, v in values.items()],
        T.sorted_names(failed).alias("violations"))


@_each_record_once
def cast_fields(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["products", "orders"])
    r = F.col("record")

    def first_present(*names: str):
        name = None
        value = None
        for n in reversed(names):
            v = J.field(r, n)
            name = F.when(J.present(v), F.lit(n)) if name is None else F.when(J.present(v), F.lit(n)).otherwise(name)
            value = v if value is None else F.when(J.present(v), v).otherwise(value)
        return name, value

    id_v = J.field(r, "id")
    amount_name, amount_v = first_present("price", "total")
    stock_v = J.field(r, "inStock")
    when_name, when_v = first_present("created_at", "updated_at")
    id_c, amount_c = T.to_long(id_v), T.to_double(amount_v)
    stock_c, when_c = T.to_boolean(stock_v), T.to_timestamp(when_v)
    fails = F.array(
        F.when(T.cast_failed(id_v, id_c), F.lit("id")),
        F.when(T.cast_failed(amount_v, amount_c), amount_name),
        F.when(T.cast_failed(stock_v, stock_c), F.lit("inStock")),
        F.when(T.cast_failed(when_v, when_c), when_name))
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"), id_c.alias("id"),
                       amount_c.alias("amount"), stock_c.alias("in_stock"), when_c.alias("changed_at"),
                       F.array_sort(F.filter(fails, lambda x: x.isNotNull())).alias("violations"))


@_each_record_once
def validate_fields(spark: SparkSession, folder: str) -> DataFrame:
    recs = _records(spark, folder, ["users"])
    r = F.col("record")
    rules = {"email": T.Validation(required=True, pattern="[^@ ]+@[^@ ]+"),
             "ssn": T.Validation(pattern="[0-9]{3}-[0-9]{2}-[0-9]{4}", default="REDACTED"),
             "name": T.Validation(min_length=2, max_length=40)}
    cols, flags = {}, {}
    for name, rule in rules.items():
        cols[name], flags[name] = T.validated(J.text(J.field(r, name)), rule)
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                       *[c.alias(n) for n, c in cols.items()],
                       T.sorted_names(flags).alias("violations"))


@_each_record_once
def enrich(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    recs = _records(spark, folder)
    rid = J.text(J.field(F.col("record"), "id"))
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                       F.lit(as_of).cast("timestamp").alias("loaded_at"),
                       F.expr("uuid()").alias("uid"), F.lit("loader").alias("source"),
                       F.concat(F.coalesce(F.col("api_id"), F.lit("")), F.lit("/"),
                                F.coalesce(rid, F.lit(""))).alias("label"))


def default_rules() -> T.RuleBook:
    """The loader's rule book: one rule per endpoint that needs reshaping."""
    book = T.RuleBook()
    book.add(T.Rule(
        "orders",
        mappings=[T.FieldMapping("id", "order_id"), T.FieldMapping("customer.id", "customer_id"),
                  T.FieldMapping("total", "amount", cast="double"),
                  T.FieldMapping("priority", "priority")],
        keep=lambda rec: FL.equals(J.field(rec, "status"), "F"),
        enrich={"rule": F.lit("orders")}))
    book.add(T.Rule(
        "users",
        mappings=[T.FieldMapping("id", "user_id"), T.FieldMapping("email", "email")],
        keep=lambda rec: FL.exists(rec, "email"),
        enrich={"rule": F.lit("users")}))
    return book


@_each_record_once
def apply_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Each record goes through the rule named by its endpoint: one Filter, one Project."""
    book = default_rules()
    recs = _records(spark, folder)
    r, name = F.col("record"), F.col("api_id")
    return (recs.where(book.keep(r, name))
            .select("page_id", F.col("pos").cast("int").alias("pos"), "api_id",
                    J.json_text(book.output(r, name)).alias("out")))


@_each_record_once
def route_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Route every record to its endpoint's registered rule and report which rule ran."""
    book = default_rules()
    recs = _records(spark, folder)
    r, name = F.col("record"), F.col("api_id")
    rule = F.when(name.isin(book.names()), name)
    return (recs.where(book.keep(r, name))
            .select("page_id", F.col("pos").cast("int").alias("pos"), "api_id", rule.alias("rule"),
                    J.json_text(book.output(r, name)).alias("out")))


@_each_record_once
def rename_fields(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    recs = _records(spark, folder, ["accounts"])
    renames = {"accountid": "id", "name": "account_name", "modifiedon": "modified_on"}
    millis = int(datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc).timestamp() * 1000)
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"),
                       J.json_text(T.rename_fields(F.col("record"), renames)).alias("out"),
                       F.lit(millis).cast("bigint").alias("processed_timestamp"),
                       F.expr("uuid()").alias("processed_id"))


ORDER_PRODUCT_SCHEMA = {"id": "bigint", "name": "string", "price": "double", "total": "double",
                        "status": "string", "inStock": "boolean", "created_at": "timestamp",
                        "updated_at": "timestamp"}


@_each_record_once
def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    recs = R.with_endpoint(_records(spark, folder, ["orders", "products"]),
                           tables.endpoints(spark, folder), "schema_enforce")
    bad = T.schema_violations(F.col("record"), ORDER_PRODUCT_SCHEMA)
    return (recs.select("page_id", F.col("pos").cast("int").alias("pos"), "api_id",
                        bad.alias("bad_fields"), "schema_enforce")
            .withColumn("fits", F.size("bad_fields") == 0)
            .withColumn("accepted", F.col("fits") | (F.coalesce(F.col("schema_enforce"), F.lit("")) != "STRICT"))
            .select("page_id", "pos", "api_id", "fits", "bad_fields", "accepted"))
