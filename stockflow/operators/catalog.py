"""Catalog: new products with their opening lots, full-overwrite edits, version
history, and duplicate or near-duplicate names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import canon, in_domain, reasons
from stockflow.functions.text import normal_name
from stockflow.operators.ids import assign_ids
from stockflow.operators.near_sets import near_pairs
from stockflow.operators.sequence import in_key_order
from stockflow.sources.warehouse import ensure_checkpoint_dir
from stockflow.schemas import MAX_TEXT, STATUSES


def _edit_rules():
    return [
        (F.col("name").isNull(), "name:null"),
        (F.char_length("name") > MAX_TEXT, "name:length"),
        (F.col("price").isNull(), "price:null"),
        (F.col("status").isNotNull() & ~in_domain("status", STATUSES), "status:domain"),
    ]


def request_reasons(requests: DataFrame) -> DataFrame:
    """New-product requests with the reasons they are rejected (empty if valid)."""
    return requests.withColumn("reasons", reasons(
        (F.col("name").isNull(), "name:null"),
        (F.char_length("name") > MAX_TEXT, "name:length"),
        (F.col("status").isNotNull() & ~in_domain("status", STATUSES), "status:domain"),
    ))


def assign_product_ids(requests: DataFrame, start_after: int) -> DataFrame:
    """Every request, valid or not, gets the next product id in
    ``(requested_at, request_id)`` order."""
    return assign_ids(requests.select("request_id", "requested_at"), "product_id",
                      ["requested_at", "request_id"], start_after).select("request_id", "product_id")


def add_products(requests: DataFrame, max_product_id: int, max_stock_id: int) -> tuple[DataFrame, DataFrame]:
    """Accepted requests become a product and one opening lot with the same
    status, numbered consecutively after the given largest ids. Returns the new
    rows (one per accepted request) and the rejected requests with reasons."""
    checked = request_reasons(requests)
    ok = checked.filter(F.size("reasons") == 0).drop("reasons")
    numbered = assign_ids(ok, "_k", ["requested_at", "request_id"], 0)
    added = numbered.select(
        "request_id", (F.col("_k") + max_product_id).alias("product_id"),
        (F.col("_k") + max_stock_id).alias("stock_id"), "name", "description", "price", "quantity",
        canon("status").alias("status"), F.col("requested_at").alias("registered_at"))
    return added, checked.filter(F.size("reasons") > 0)


def new_catalog_rows(added: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The product and lot rows of added requests."""
    products = added.select("product_id", "name", "description", "price", "status", "registered_at")
    lots = added.select("stock_id", "product_id", "quantity", F.col("registered_at").alias("updated_at"), "status")
    return products, lots


def edit_reasons(edits: DataFrame, products: DataFrame) -> DataFrame:
    """Edits with the reasons they are skipped; an unknown product is a reason too."""
    known = products.select(F.col("product_id").alias("_known")).distinct()
    return (edits.join(known, F.col("product_id") == F.col("_known"), "left")
            .withColumn("reasons", reasons(*_edit_rules(), (F.col("_known").isNull(), "product_id:unknown")))
            .drop("_known"))


def apply_product_edits(products: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Last valid edit per product by ``(edited_at, edit_id)`` overwrites name,
    description, price and status, NULLs included; status is written lower case.
    Returns the new catalog and the skipped edits with reasons."""
    checked = edit_reasons(edits, products)
    valid = checked.filter(F.size("reasons") == 0)
    last = valid.groupBy("product_id").agg(F.max_by(
        F.struct("name", "description", "price", "status"), F.struct("edited_at", "edit_id")).alias("_e"))
    joined = products.join(last, "product_id", "left")
    hit = F.col("_e").isNotNull()
    new = joined.select(
        "product_id",
        F.when(hit, F.col("_e.name")).otherwise(F.col("name")).alias("name"),
        F.when(hit, F.col("_e.description")).otherwise(F.col("description")).alias("description"),
        F.when(hit, F.col("_e.price")).otherwise(F.col("price")).alias("price"),
        F.when(hit, canon(F.col("_e.status"))).otherwise(F.col("status")).alias("status"),
        "registered_at")
    return new, checked.filter(F.size("reasons") > 0).drop("_known")


def _versions(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Version 0 from ``base`` (with ``valid_from``), then each valid edit of its
    products as the next version from its ``edited_at``."""
    ordered = in_key_order(edits, "product_id", ["edited_at", "edit_id"], "edited_at", position="version",
                           following={"valid_to": "edited_at"})
    edited = ordered.select("product_id", F.col("version").cast("int"), "name", "description", "price", "status",
                            F.col("edited_at").alias("valid_from"), "valid_to", "edit_id")
    first_edit = edits.groupBy("product_id").agg(F.min("edited_at").alias("valid_to"))
    start = base.join(first_edit, "product_id", "left").select(
        "product_id", F.lit(0).alias("version"), "name", "description", "price", "status", "valid_from", "valid_to",
        F.lit(None).cast("long").alias("edit_id"))
    return start.unionByName(edited)


def product_versions(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Version 0 is the catalog row; each valid edit of a known product is the
    next version from its ``edited_at``. ``valid_to`` is the next version's start."""
    checked = edit_reasons(edits, products).filter(F.size("reasons") == 0)
    return _versions(products.withColumnRenamed("registered_at", "valid_from"), checked).drop("edit_id")


def changed_versions(products: DataFrame, edits: DataFrame, history: DataFrame) -> DataFrame:
    """All versions of the products that ``edits`` or the catalog add something to.

    ``history`` holds the versions so far with the ``edit_id`` of each. Edits that it
    has already are left out; a late one takes its place in time, which renumbers
    the versions after it. Version 0 stays as first stored.
    """
    valid = edit_reasons(edits, products).filter(F.size("reasons") == 0)
    fresh = valid.join(history.select("edit_id"), "edit_id", "left_anti")
    new = products.join(history.select("product_id"), "product_id", "left_anti").withColumnRenamed("registered_at", "valid_from")
    changed = fresh.select("product_id").union(new.select("product_id")).distinct()
    known = history.join(changed, "product_id", "left_semi")
    columns = ["product_id", "name", "description", "price", "status"]
    earlier = known.filter(F.col("version") > 0).select(*columns, "edit_id", F.col("valid_from").alias("edited_at"))
    base = known.filter(F.col("version") == 0).select(*columns, "valid_from").unionByName(new.select(*columns, "valid_from"))
    return _versions(base, earlier.unionByName(fresh.select(earlier.columns)))


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Normal forms shared by two or more products, with their sorted ids."""
    named = products.filter(F.col("name").isNotNull()).select("product_id", normal_name("name").alias("normal_name"))
    return (named.groupBy("normal_name")
            .agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2))


def _grams(form: F.Column) -> F.Column:
    """The different 3-grams, each as one number: a code point takes 21 bits."""
    def gram(i):
        a, b, c = (F.ascii(F.substring(form, i + k, F.lit(1))).cast("long") for k in range(3))
        return F.shiftleft(a, 42).bitwiseOR(F.shiftleft(b, 21)).bitwiseOR(c)
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(form) - 2), gram))


def similar_product_names(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of products whose normal names have a 3-gram Jaccard index of at
    least ``threshold``, with the exact index.

    An exact set-similarity join over the distinct normal forms: forms with few different
    grams meet by keys over parts of their gram sets (``operators.near_sets``), and
    the exact index then verifies each such pair. Products with the same normal form
    pair up at similarity 1.
    """
    ensure_checkpoint_dir(products.sparkSession)
    named = products.filter(F.col("name").isNotNull()).select(
        "product_id", normal_name("name").alias("form")).filter(F.char_length("form") >= 3).checkpoint(eager=True)
    n_parts = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = (named.select("form").distinct().repartition(n_parts, "form")
             .select(F.monotonically_increasing_id().alias("id"), "form").checkpoint(eager=True))
    sets = forms.select("id", _grams(F.col("form")).alias("elements"))
    t = float(threshold)
    scored = (near_pairs(sets, t)
              .join(sets.select(F.col("id").alias("id_a"), F.col("elements").alias("ga")).hint("merge"), "id_a")
              .join(sets.select(F.col("id").alias("id_b"), F.col("elements").alias("gb")).hint("merge"), "id_b")
              .withColumn("_both", F.size(F.array_intersect("ga", "gb")))
              .withColumn("similarity", F.col("_both").cast("double") / (F.size("ga") + F.size("gb") - F.col("_both")).cast("double"))
              .filter(F.col("similarity") >= t).select("id_a", "id_b", "similarity"))
    members = named.join(forms, "form").select("product_id", "id")
    pa, pb = members.alias("pa"), members.alias("pb")
    cross_form = (scored.join(pa, F.col("pa.id") == F.col("id_a")).join(pb, F.col("pb.id") == F.col("id_b"))
                  .select(F.least("pa.product_id", "pb.product_id").alias("product_id_a"),
                          F.greatest("pa.product_id", "pb.product_id").alias("product_id_b"), "similarity"))
    same_form = (pa.join(pb, (F.col("pa.id") == F.col("pb.id")) & (F.col("pa.product_id") < F.col("pb.product_id")))
                 .select(F.col("pa.product_id").alias("product_id_a"), F.col("pb.product_id").alias("product_id_b"),
                         F.lit(1.0).alias("similarity")))
    return cross_form.unionByName(same_form)


def price_changes(versions: DataFrame) -> DataFrame:
    """Every version whose price differs from the previous version's, with both
    prices and the relative change; ``versions`` is ``product_versions`` output.
    A change from or to a NULL price counts as a change."""
    ordered = in_key_order(versions, "product_id", ["version"], "version", previous={"old_price": "price"})
    changed = ordered.filter((F.col("version") > 0) & ~F.col("price").eqNullSafe(F.col("old_price")))
    return changed.select(
        "product_id", "version", F.col("valid_from").alias("changed_at"), "old_price",
        F.col("price").alias("new_price"),
        F.when(F.col("old_price") != 0, ((F.col("price") - F.col("old_price")) / F.col("old_price")).cast("double"))
        .alias("relative_change"))
