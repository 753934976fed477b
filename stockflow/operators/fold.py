"""The ordered stock fold shared by sales, orders and their streaming forms.

A sale draws from its product's latest active lot only when the lot still holds
its quantity; one that does not fit changes nothing, so a later, smaller sale may
still fit. That is a fold over each product's events in order, not a running sum.

Plan: the per-product header rows (catalog membership and lot facts, catalog-sized)
are unioned with the event rows, the union is hash-partitioned once on
``(product_id, chunk)`` and sorted within partitions by ``(product_id, chunk,
header first, order columns)``. A ``mapInArrow`` pass then walks each partition's
Arrow batches, carrying one group's balance across batch boundaries, so memory
stays bounded by the batch size. Copies of an event are identical and sort next
to each other, so they are dropped here without another shuffle. Pass-through
columns are copied with ``take`` on the Arrow batch; the Python loop touches only
keys, quantities and the state.

Hot products. A product with more than ``chunk_rows`` events is split into time
chunks of about that many events, and every chunk is folded on its own. What a
chunk opens with is guessed first: the product's opening less all earlier
quantities, and at least zero. That is right where nothing was refused; where stock
ran out, the closing balance soon no longer depends on the opening. Then the
chunks are followed in order, each from the closing balance of the one before.
A chunk folded from another opening is folded again, unless its closing balance is
known anyway: it holds a stock setting, or it refused nothing and opens higher
now. Each turn settles one more chunk at least, mostly all of them. Products with
few events take one chunk and no extra turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stockflow.functions.columns import is_active
from stockflow.operators.lots import latest_active_lot
from stockflow.operators.sequence import time_chunks
from stockflow.sources.tables import write_snapshot
from stockflow.sources.warehouse import new_run_dir

SALE, ORDER, ORDER_LITERAL, MIXED = "sale", "order", "order_literal", "mixed"
# Kinds of events in mode ``MIXED``, in their order at equal times.
SET_EVENT, SALE_EVENT, ORDER_EVENT = 0, 1, 2

ACCEPTED = "accepted"
INSUFFICIENT = "insufficient_stock"
NOT_FOUND = "product_not_found"
AMBIGUOUS = "ambiguous_stock"

_HEAD_FIELDS = [
    ("_found", T.BooleanType()), ("_stock", T.LongType()), ("_open", T.IntegerType()),
    ("_lots", T.LongType()), ("_lot_active", T.BooleanType()),
]


CHUNK_ROWS_CONF = "stockflow.fold.chunkRows"
DEFAULT_CHUNK_ROWS = 2_000_000


_CODES = np.array([ACCEPTED, INSUFFICIENT, NOT_FOUND, AMBIGUOUS], dtype=object)
_ACC, _INS, _NF, _AMB = 0, 1, 2, 3


def _fold_run(mode: str, b: int, qs: list, lot_active: bool):
    """Fold one group's quantities from balance ``b``: per row whether it fitted
    (or was accepted), whether a literal order was deducted twice, and the
    balance after; plus the closing balance."""
    ok, second, bal = [], [], []
    if mode == ORDER_LITERAL:
        for q in qs:
            if b < q:
                ok.append(False)
                second.append(False)
            else:
                b -= q
                twice = lot_active and b >= q
                if twice:
                    b -= q
                ok.append(True)
                second.append(twice)
            bal.append(b)
        return b, ok, second, bal
    for q in qs:
        if b >= q:
            b -= q
            ok.append(True)
        else:
            ok.append(False)
        bal.append(b)
    return b, ok, None, bal


def _mixed_run(b: int | None, qs: np.ndarray, events: np.ndarray, found: bool):
    """As ``_fold_run`` for settings, which replace the balance, and sales and
    orders, which draw on it if the product is ``found``. Without a lot nothing
    is drawn; a sale of zero or less then still counts as fitting."""
    if b is None:
        return None, found & (events == SALE_EVENT) & (qs <= 0), np.zeros(len(qs), dtype=np.int64)
    ok, bal = [], []
    for q, event in zip(qs.tolist(), events.tolist()):
        if event == SET_EVENT:
            b = q
            ok.append(True)
        elif found and b >= q:
            b -= q
            ok.append(True)
        else:
            ok.append(False)
        bal.append(b)
    return b, np.array(ok, dtype=bool), np.array(bal, dtype=np.int64)


def _segment(mode: str, require_found: bool, q: np.ndarray, state: list, events: np.ndarray | None = None):
    """Results for one group's event rows given ``state`` = [found, sid, b, nlots,
    lot_active]; returns (keep mask or None, code or fulfilled array, second,
    balance array, balance valid mask) and updates ``state[2]``."""
    found, _sid, b, nlots, lot_active = state
    n = len(q)
    none = np.zeros(n, dtype=bool)
    if mode == MIXED:
        state[2], ok, bal = _mixed_run(b, q, events, found)
        return None, ok, none, bal, np.ones(n, dtype=bool)
    if mode == SALE:
        if require_found and not found:
            return np.zeros(n, dtype=bool), None, None, None, None
        if b is None:
            return None, q <= 0, none, np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        b, ok, _, bal = _fold_run(mode, b, q.tolist(), lot_active)
        state[2] = b
        return None, np.array(ok, dtype=bool), none, np.array(bal, dtype=np.int64), np.ones(n, dtype=bool)
    if not found:
        return None, np.full(n, _NF), none, np.zeros(n, dtype=np.int64), none
    if mode == ORDER:
        if b is None:
            return None, np.full(n, _INS), none, np.zeros(n, dtype=np.int64), none
        b, ok, _, bal = _fold_run(mode, b, q.tolist(), lot_active)
        state[2] = b
        return None, np.where(np.array(ok, dtype=bool), _ACC, _INS), none, np.array(bal, dtype=np.int64), \
            np.ones(n, dtype=bool)
    if nlots >= 2:
        return None, np.full(n, _AMB), none, np.zeros(n, dtype=np.int64), none
    if nlots == 0:
        return None, np.full(n, _ACC), none, np.zeros(n, dtype=np.int64), none
    b, ok, second, bal = _fold_run(mode, b, q.tolist(), lot_active)
    state[2] = b
    return None, np.where(np.array(ok, dtype=bool), _ACC, _INS), np.array(second, dtype=bool), \
        np.array(bal, dtype=np.int64), np.ones(n, dtype=bool)


def _step_batches(batches, mode: str, require_found: bool, out_fields: list[str], out_schema: pa.Schema):
    """Fold sorted rows, one ``(product_id, chunk)`` group after another.

    A group opens from its header row. Group boundaries, copy removal and groups
    that carry no balance are handled with array operations; only a group with a
    balance is walked row by row.
    """
    cur_pid, cur_chunk, prev_key = None, None, None
    state = [False, None, None, 0, False]
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        names = batch.schema.names
        pid = batch.column("product_id").to_numpy(zero_copy_only=False)
        chunk = (batch.column("_chunk").to_numpy(zero_copy_only=False) if "_chunk" in names
                 else np.zeros(n, dtype=np.int64))
        kind = batch.column("_kind").to_numpy(zero_copy_only=False)
        key = pc.fill_null(batch.column("_key"), -1).to_numpy(zero_copy_only=False)
        q = pc.fill_null(batch.column("quantity"), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        events = batch.column("event").to_numpy(zero_copy_only=False) if mode == MIXED else None
        change = np.empty(n, dtype=bool)
        change[1:] = (pid[1:] != pid[:-1]) | (chunk[1:] != chunk[:-1])
        change[0] = cur_pid is None or pid[0] != cur_pid or chunk[0] != cur_chunk
        starts = np.flatnonzero(change | (kind == 0))
        bounds = np.append(starts, n)
        if len(starts) == 0 or starts[0] != 0:
            bounds = np.insert(bounds, 0, 0)
        heads = np.flatnonzero(kind == 0)
        head_vals = {}
        if len(heads):
            take = pa.array(heads, pa.int64())
            cols = [batch.column(c).take(take).to_pylist() for c in ("_found", "_stock", "_open", "_lots", "_lot_active")]
            head_vals = {int(i): v for i, v in zip(heads, zip(*cols))}
        keep_idx, res_parts, sec_parts, bal_parts, valid_parts, sid_parts = [], [], [], [], [], []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if lo == hi:
                continue
            if change[lo]:
                cur_pid, cur_chunk, prev_key = pid[lo], chunk[lo], None
                state = [False, None, None, 0, False]
            if kind[lo] == 0:
                f, sid, op, nl, act = head_vals[int(lo)]
                state = [bool(f), sid, op, nl or 0, bool(act)]
                lo += 1
                if lo == hi:
                    continue
            seg_keys = key[lo:hi]
            fresh = np.empty(hi - lo, dtype=bool)
            fresh[1:] = seg_keys[1:] != seg_keys[:-1]
            fresh[0] = prev_key is None or seg_keys[0] != prev_key
            prev_key = seg_keys[-1]
            idx = np.flatnonzero(fresh) + lo
            if len(idx) == 0:
                continue
            keep, res, second, bal, valid = _segment(
                mode, require_found, q[idx], state, None if events is None else events[idx])
            if keep is not None:
                continue
            keep_idx.append(idx)
            res_parts.append(res)
            sec_parts.append(second)
            bal_parts.append(bal)
            valid_parts.append(valid)
            sid_parts.append((len(idx), state[1]))
        if not keep_idx:
            yield pa.RecordBatch.from_arrays([pa.array([], t.type) for t in out_schema], schema=out_schema)
            continue
        idx = np.concatenate(keep_idx)
        taken = batch.take(pa.array(idx, type=pa.int64()))
        arrays = [taken.column(f) for f in out_fields]
        sids = np.concatenate([np.full(k, -1 if s is None else s, dtype=np.int64) for k, s in sid_parts])
        sid_null = np.concatenate([np.full(k, s is None) for k, s in sid_parts])
        arrays.append(pa.array(sids, pa.int64(), mask=sid_null))
        bal = np.concatenate(bal_parts)
        valid = np.concatenate(valid_parts)
        arrays.append(pa.array(np.where(valid, bal, 0), pa.int64(), mask=~valid).cast(pa.int32()))
        res = np.concatenate(res_parts)
        if mode in (SALE, MIXED):
            arrays.append(pa.array(res.astype(bool), pa.bool_()))
        else:
            arrays.append(pa.array(_CODES[res.astype(np.int64)], pa.string()))
            arrays.append(pa.array(np.concatenate(sec_parts), pa.bool_()))
        yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


_FACTS = ["product_id", "_chunk", *[n for n, _ in _HEAD_FIELDS]]
_CHUNKS = ("product_id long, _chunk long, _found boolean, _stock long, _open int, _lots long, _lot_active boolean, "
           "units long, from_open int, closing int, refused long, settings long, settled boolean")


def _closings(batches, mode: str, require_found: bool) -> Iterator[pa.RecordBatch]:
    """What folding does to each chunk of sorted rows: the balance so far, the events
    that were refused (or, taken twice, not taken the second time), and the settings.
    A chunk that spans batches gives a row for each, numbered by ``part``."""
    fields = ["product_id", "_chunk"] + (["event"] if mode == MIXED else [])
    schema = pa.schema([("product_id", pa.int64()), ("_chunk", pa.int64())]
                       + ([("event", pa.int32())] if mode == MIXED else [])
                       + [("stock_id", pa.int64()), ("balance_after", pa.int32())]
                       + ([("fulfilled", pa.bool_())] if mode in (SALE, MIXED)
                          else [("outcome", pa.string()), ("second_deduction", pa.bool_())]))
    for part, out in enumerate(_step_batches(batches, mode, require_found, fields, schema)):
        if not out.num_rows:
            continue
        pid, chunk = (out[c].to_numpy() for c in ("product_id", "_chunk"))
        starts = np.flatnonzero((np.diff(pid, prepend=pid[0] - 1) != 0) | (np.diff(chunk, prepend=chunk[0]) != 0))
        fitted = out["fulfilled"] if mode in (SALE, MIXED) else (
            out["second_deduction"] if mode == ORDER_LITERAL else pc.equal(out["outcome"], ACCEPTED))
        refused = np.add.reduceat(~fitted.to_numpy(zero_copy_only=False), starts, dtype=np.int64)
        is_set = out["event"].to_numpy() == SET_EVENT if mode == MIXED else np.zeros(len(pid), dtype=bool)
        last = pa.array(np.append(starts[1:], len(pid)) - 1)
        yield pa.RecordBatch.from_arrays(
            [out["product_id"].take(last), out["_chunk"].take(last), pa.array(np.full(len(last), part)),
             out["balance_after"].take(last), pa.array(refused), pa.array(np.add.reduceat(is_set, starts, dtype=np.int64))],
            ["product_id", "_chunk", "part", "closing", "refused", "settings"])


def _follow(chunks: pa.Table) -> pa.Table:
    """Openings of one product's chunks, each from the closing balance before it. A
    chunk is ``settled`` when its closing balance is known for that opening."""
    rows = chunks.sort_by("_chunk").to_pylist()
    balance = rows[0]["_open"]
    for r in rows:
        r["_open"] = balance
        if balance is None:
            r["settled"] = True
        elif r["closing"] is None:
            r["settled"] = False
            balance = max(balance - r["units"], 0)
        else:
            free = not r["refused"] and balance >= r["from_open"]
            r["settled"] = bool(balance == r["from_open"] or r["settings"] or free)
            shifted = free and not r["settings"]
            balance = r["closing"] + (balance - r["from_open"] if shifted else 0)
        balance = None if balance is None else min(balance, (1 << 31) - 1)
    return pa.Table.from_pylist(rows, schema=chunks.schema)


def _chunk_heads(ev: DataFrame, heads: DataFrame, hot: DataFrame, arrange, mode: str, require_found: bool) -> DataFrame:
    """Header rows for every chunk of the hot products, with its exact opening."""
    run = new_run_dir(ev.sparkSession, "stock_fold")
    rows = write_snapshot(ev.join(hot, "product_id", "left_semi"), f"{run}/hot_events")
    sums = rows.groupBy("product_id", "_chunk").agg(F.sum("quantity").alias("units"))
    first = hot.select("product_id", F.lit(0).cast("long").alias("_chunk")).join(sums, ["product_id", "_chunk"], "full")
    facts = heads.join(hot, "product_id", "left_semi").drop("_chunk")
    unknown = {"from_open": "int", "closing": "int", "refused": "long", "settings": "long", "settled": "boolean"}
    chunks = first.join(facts, "product_id", "left").select(
        *_FACTS, F.coalesce("units", F.lit(0)).alias("units"), *[F.lit(None).cast(t).alias(c) for c, t in unknown.items()])
    turn = 0
    while True:
        chunks = write_snapshot(chunks.groupBy("product_id").applyInArrow(_follow, _CHUNKS), f"{run}/openings_{turn}")
        open_chunks = chunks.filter(~F.col("settled"))
        if open_chunks.isEmpty():
            return chunks.select(*_FACTS)
        again = rows.join(open_chunks.select("product_id", "_chunk"), ["product_id", "_chunk"], "left_semi")
        folded = arrange(again, open_chunks).mapInArrow(
            lambda it: _closings(it, mode, require_found),
            "product_id long, _chunk long, part long, closing int, refused long, settings long")
        folded = folded.groupBy("product_id", "_chunk").agg(
            F.max_by("closing", "part").alias("new_closing"), F.sum("refused").alias("new_refused"),
            F.sum("settings").alias("new_settings"))
        now = ~F.col("settled")
        chunks = chunks.join(folded, ["product_id", "_chunk"], "left").select(
            *_FACTS, "units", F.when(now, F.col("_open")).otherwise(F.col("from_open")).alias("from_open"),
            F.when(now, F.coalesce("new_closing", "_open")).otherwise(F.col("closing")).alias("closing"),
            *[F.when(now, F.coalesce(f"new_{c}", F.lit(0))).otherwise(F.col(c)).alias(c) for c in ("refused", "settings")],
            "settled")
        turn += 1


def _run(events: DataFrame, heads: DataFrame, key: str, order_cols: list[str], mode: str,
         require_found: bool = False, chunk_rows: int | None = None) -> DataFrame:
    spark = events.sparkSession
    chunk_rows = chunk_rows or int(spark.conf.get(CHUNK_ROWS_CONF, str(DEFAULT_CHUNK_ROWS)))
    pass_fields = [f for f in events.schema.fields]
    pass_names = [f.name for f in pass_fields]
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def arrange(ev: DataFrame, hd: DataFrame) -> DataFrame:
        """Events and header rows together, sorted within (product, chunk)."""
        ev = ev.select(*pass_names, "_chunk", F.lit(1).alias("_kind"), F.col(key).alias("_key"),
                       *[F.lit(None).cast(t).alias(n) for n, t in _HEAD_FIELDS])
        hd = hd.select(
            *[(F.col("product_id") if f.name == "product_id" else F.lit(None).cast(f.dataType)).alias(f.name)
              for f in pass_fields],
            "_chunk", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_key"),
            *[F.col(n).cast(t).alias(n) for n, t in _HEAD_FIELDS])
        return (ev.unionByName(hd).repartition(n_parts, "product_id", "_chunk")
                .sortWithinPartitions("product_id", "_chunk", "_kind", *order_cols, "_key"))

    ev = events.filter(F.col("product_id").isNotNull())
    heads = heads.withColumn("_chunk", F.lit(0).cast("long"))
    ev, hot = time_chunks(ev, "product_id", order_cols[0], chunk_rows)
    if hot is not None:
        chunk_heads = _chunk_heads(ev, heads, hot, arrange, mode, require_found)
        heads = heads.join(hot, "product_id", "left_anti").select(*_FACTS).unionByName(chunk_heads)
    out_fields = pass_fields + [T.StructField("stock_id", T.LongType()),
                                T.StructField("balance_after", T.IntegerType())]
    if mode in (SALE, MIXED):
        out_fields.append(T.StructField("fulfilled", T.BooleanType()))
    else:
        out_fields += [T.StructField("outcome", T.StringType()),
                       T.StructField("second_deduction", T.BooleanType())]
    spark_schema = T.StructType(out_fields)
    arrow_schema = to_arrow_schema(spark_schema)

    def kernel(batches):
        return _step_batches(batches, mode, require_found, pass_names, arrow_schema)

    return arrange(ev, heads).mapInArrow(kernel, spark_schema)


def _lot_heads(lots: DataFrame) -> DataFrame:
    latest = latest_active_lot(lots)
    return latest.select("product_id", F.lit(True).alias("_found"),
                         F.col("stock_id").alias("_stock"), F.col("quantity").alias("_open"),
                         F.lit(None).cast("long").alias("_lots"),
                         F.lit(None).cast("boolean").alias("_lot_active"))


def _catalog_heads(products: DataFrame, lots: DataFrame, literal: bool) -> DataFrame:
    keys = products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    if literal:
        info = lots.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("_lots"), F.max("stock_id").alias("_stock"),
            F.max("quantity").alias("_open"), F.max(is_active("status")).alias("_lot_active"))
        info = info.select(
            "product_id", "_lots",
            F.when(F.col("_lots") == 1, F.col("_stock")).alias("_stock"),
            F.when(F.col("_lots") == 1, F.col("_open")).alias("_open"),
            F.when(F.col("_lots") == 1, F.col("_lot_active")).alias("_lot_active"))
    else:
        info = latest_active_lot(lots).select(
            "product_id", F.col("stock_id").alias("_stock"), F.col("quantity").alias("_open"),
            F.lit(None).cast("long").alias("_lots"), F.lit(None).cast("boolean").alias("_lot_active"))
    return keys.join(info, "product_id", "left").withColumn("_found", F.lit(True))


def fold_sales(sales: DataFrame, lots: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Each sale, in ``(received_at, sale_id)`` order per product, against the
    product's latest active lot. Adds ``stock_id``, ``balance_after`` and
    ``fulfilled``. With ``products``, sales of products outside the catalog are
    left out. Copies of a ``sale_id`` count once."""
    heads = _lot_heads(lots) if products is None else _catalog_heads(products, lots, False)
    return _run(sales, heads, "sale_id", ["received_at"], SALE, require_found=products is not None)


def fold_orders(orders: DataFrame, products: DataFrame, lots: DataFrame,
                literal: bool = False) -> DataFrame:
    """Each order, in ``(ordered_at, order_id)`` order per product, decided against
    a running balance. Adds ``stock_id``, ``balance_after``, ``outcome`` and
    ``second_deduction`` (literal mode: deducted again when its sale is recorded)."""
    heads = _catalog_heads(products, lots, literal)
    return _run(orders, heads, "order_id", ["ordered_at"], ORDER_LITERAL if literal else ORDER)


def fold_stock_events(events: DataFrame, products: DataFrame, lots: DataFrame) -> DataFrame:
    """Settings, sales and orders (``event``, ``event_id``, product_id, quantity,
    ``happened_at``) on each product's latest active lot, in order of time, kind
    and id. A setting replaces the lot's quantity; a sale or order is taken from it
    if it fits and its product is in the catalog. Adds ``stock_id``,
    ``balance_after`` and ``fulfilled``."""
    known = products.select("product_id", F.lit(True).alias("_known")).distinct()
    heads = _lot_heads(lots).join(known, "product_id", "full").withColumn("_found", F.coalesce("_known", F.lit(False)))
    keyed = events.withColumn("event_key", F.col("event_id") * 3 + F.col("event"))
    return _run(keyed, heads.drop("_known"), "event_key", ["happened_at", "event"], MIXED).drop("event_key")
