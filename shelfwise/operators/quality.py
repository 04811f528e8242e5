"""Data quality: dedupe, cleaning, audits, fault injection and declared-rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.columns import count_true, ratio, uniform01
from shelfwise.functions.ordering import first_by_order

SALES_KEY = ["date", "store_id", "product_id", "transaction_id"]
STOCK_KEY = ["date", "store_id", "product_id"]
PAIR = ["store_id", "product_id"]
PRODUCT_DAY = ["product_id", "date"]
TASK_ROWS = 500_000  # for each core, from which on a table counts as long


def first_copy_order(df: DataFrame) -> list:
    """The order that picks a sales row's first copy: earliest arrival, then the
    lowest price (NULL first), quantity and discount (NULL first)."""
    order = [F.col("loaded_at").asc_nulls_last()] if "loaded_at" in df.columns else []
    if "copy_no" in df.columns:
        order = [F.col("copy_no").asc()] + order
    return order + [
        F.col("selling_price").asc_nulls_first(),
        F.col("quantity").asc_nulls_first(),
        F.col("discount_pct").asc_nulls_first(),
    ]


def dedupe_sales(sales: DataFrame, order_by: list | None = None) -> DataFrame:
    """One row per sales key (date, store, product, transaction): the first copy.

    Copies can differ, since faults hit them independently; the kept row is the
    first in ``order_by`` (default: arrival order), bad values included. The
    shuffle is on the sales key, which is near-unique, so it cannot skew; it comes
    first, so that only the rows of one partition are sorted at a time. They are
    sorted by transaction first, where few rows are equal.
    """
    return first_by_order(spread(sales, SALES_KEY), SALES_KEY[::-1], order_by or first_copy_order(sales))


def clean_sales(sales: DataFrame, order_by: list | None = None) -> DataFrame:
    """Dedupe first, then drop non-positive or NULL prices and negative
    quantities, and read a NULL discount as 0. Other columns pass unchanged."""
    kept = dedupe_sales(sales, order_by)
    return (kept
            .filter(F.col("selling_price").isNotNull() & (F.col("selling_price") > 0))
            .filter(F.col("quantity").isNull() | (F.col("quantity") >= 0))
            .withColumn("discount_pct", F.coalesce(F.col("discount_pct"), F.lit(0).cast(schemas.FRACTION))))


def analysis_sales(raw_sales: DataFrame) -> DataFrame:
    """Clean sales as the reports read them: an empty promotion id is NULL."""
    return clean_sales(raw_sales).withColumn("promotion_id", F.nullif(F.col("promotion_id"), F.lit("")))


def spread(rows: DataFrame, keys: list[str], sized_by: DataFrame | None = None) -> DataFrame:
    """``rows`` hash-partitioned by ``keys``, into a fixed number of partitions if the table is long.

    Adaptive execution merges partitions until there is about one for each core, so
    that a task of a long table would take a large share of it. The number is the
    largest for which Spark writes rows straight to the partitions' files; beyond it,
    writing tasks keep their rows in memory. ``sized_by`` is counted instead of
    ``rows`` if given.
    """
    context = rows.sparkSession.sparkContext
    if (rows if sized_by is None else sized_by).count() <= TASK_ROWS * context.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")), *keys)


def stock_snapshots(inventory: DataFrame, by: list[str] = PAIR) -> DataFrame:
    """Stock snapshots with repeated rows once.

    Rows sharing (date, store, product) are copies of one snapshot. The table
    is hash-partitioned by (store, product) before the dedupe, so later
    per-pair aggregates and windows (ledgers, latest stock) reuse the same
    shuffle; a pair holds at most one row per day, so no partition can skew.
    ``by`` names other key columns for steps that group or join by those.
    """
    return spread(inventory, by).dropDuplicates(STOCK_KEY)


def snapshots_with_sales(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per snapshot key with the snapshot's values and its sales:
    ``_sales_rows`` (clean sales rows with that key) and ``_units`` (their units,
    NULL when none).

    Instead of a join on (date, store, product), which would shuffle the stock
    table a second time, snapshots and sales rows are unioned, hash-partitioned
    by (store, product) and grouped by key; later per-pair windows reuse that
    partitioning. A group holds all sales of a day, so the number of snapshots
    tells whether the table is long.
    """
    snap_cols = [c for c in inventory.columns if c not in STOCK_KEY]
    snaps = inventory.select(*STOCK_KEY, *snap_cols, F.lit(True).alias("_snap"),
                             F.lit(None).cast("long").alias("_q"), F.lit(0).alias("_s"))
    sold = sales.select(*STOCK_KEY, *[F.lit(None).cast(inventory.schema[c].dataType).alias(c) for c in snap_cols],
                        F.lit(None).cast("boolean").alias("_snap"), F.col("quantity").cast("long").alias("_q"),
                        F.lit(1).alias("_s"))
    grouped = spread(snaps.unionByName(sold), PAIR, sized_by=inventory).groupBy(*STOCK_KEY).agg(
        F.max("_snap").alias("_snap"),
        *[F.first(c, ignorenulls=True).alias(c) for c in snap_cols],
        F.sum("_s").alias("_sales_rows"), F.sum("_q").alias("_units"))
    return grouped.filter(F.col("_snap")).drop("_snap")


def quality_report(sales: DataFrame, orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """One (check, count) row per audit check over raw rows, copies included.

    'usable_estimate' subtracts overlapping faults twice, as a quick audit does;
    'usable_exact' is the number of rows cleaning really keeps.
    """
    s = sales.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.struct(*SALES_KEY)).alias("_distinct"),
        count_true(F.col("selling_price") <= 0).alias("invalid_price"),
        count_true(F.col("quantity") < 0).alias("negative_quantity"),
        count_true(F.col("discount_pct").isNull()).alias("missing_discount"),
    )
    o = orders.agg(count_true(F.col("supplier_id").isNull()).alias("v"))
    i = inventory.agg(count_true(F.col("closing_stock") < 0).alias("v"))
    usable = clean_sales(sales).agg(F.count(F.lit(1)).alias("v"))
    wide = (s.withColumn("duplicate_rows", F.col("raw_rows") - F.col("_distinct"))
            .withColumn("orders_without_supplier", o.select("v").scalar())
            .withColumn("negative_closing_stock", i.select("v").scalar())
            .withColumn("usable_estimate", F.col("raw_rows") - F.col("duplicate_rows")
                        - F.col("invalid_price") - F.col("negative_quantity"))
            .withColumn("usable_exact", usable.select("v").scalar()))
    checks = ["raw_rows", "duplicate_rows", "invalid_price", "negative_quantity", "missing_discount",
              "orders_without_supplier", "negative_closing_stock", "usable_estimate", "usable_exact"]
    return (wide.select(*[F.col(c).cast("long") for c in checks])
            .unpivot([], checks, "check", "count"))


def _draw_limits(rows: DataFrame, draws: dict[str, tuple[float, F.Column]], steps: int = 64) -> dict[str, float]:
    """For each (rate, draw) the multiple of rate / ``steps`` under which the number of draws comes closest to its share of the rows."""
    places = [F.struct(F.lit(name).alias("name"), F.floor(draw * steps / rate).alias("place")) for name, (rate, draw) in draws.items() if rate]
    every = F.struct(F.lit("").alias("name"), F.lit(0).cast("long").alias("place"))
    counted = rows.select(F.inline(F.array(every, *places))).where(F.col("place") < steps * steps).groupBy("name", "place").count()
    counts = {(r["name"], r["place"]): r["count"] for r in counted.collect()}
    limits = dict.fromkeys(draws, 0.0)
    for name, (rate, _) in draws.items():
        below, wanted, nearest = 0, rate * counts.get(("", 0), 0), rate * counts.get(("", 0), 0)
        for place in range(steps * steps if rate else 0):
            below += counts.get((name, place), 0)
            if abs(below - wanted) < nearest:
                nearest, limits[name] = abs(below - wanted), (place + 1) * rate / steps
    return limits


def inject_faults(sales: DataFrame, seed: int = 7, duplicate_rate: float = 0.004, price_rate: float = 0.0015,
                  quantity_rate: float = 0.001, discount_rate: float = 0.003) -> DataFrame:
    """A dirty copy of clean sales for testing audits.

    Every row appears once with copy_no 0, and about ``duplicate_rate`` of the rows
    a second time (copy_no 1). In the enlarged table about the given shares of rows
    get a price of 0 or -1, a negated quantity and a NULL discount (only rows
    without a discount, so that cleaning the output returns input rows only).
    Which rows are hit depends only on the seed and the rows themselves: those whose
    hash lies under a threshold, which comes from exact counts of small hashes.
    Revenue, cost and profit are left as they were.
    """
    rowkey = [*SALES_KEY, "copy_no"]
    never = F.lit(2.0)  # above every hash
    draws = {
        "copy": (duplicate_rate, uniform01(seed, "copy", *SALES_KEY)),
        "price": (price_rate, uniform01(seed, "price", *rowkey)),
        "quantity": (quantity_rate, F.when(F.col("quantity") > 0, uniform01(seed, "quantity", *rowkey)).otherwise(never)),
        "discount": (discount_rate, F.when(F.coalesce(F.col("discount_pct"), F.lit(0)) == 0,
                                           uniform01(seed, "discount", *rowkey)).otherwise(never)),
    }
    limits = _draw_limits(sales.withColumn("copy_no", F.lit(0)), draws)
    hit = {name: draw < F.lit(limits[name]) for name, (_, draw) in draws.items()}
    copies = F.when(hit["copy"], F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    bad_price = F.when(uniform01(seed, "price_value", *rowkey) < 0.5, F.lit(0)).otherwise(F.lit(-1)).cast(schemas.MONEY)
    changed = sales.withColumn("copy_no", F.explode(copies)).withColumns({
        "selling_price": F.when(hit["price"], bad_price).otherwise(F.col("selling_price")),
        "quantity": F.when(hit["quantity"], -F.col("quantity")).otherwise(F.col("quantity")),
        "discount_pct": F.when(~hit["discount"], F.col("discount_pct"))})
    return changed.select(*[f.name for f in schemas.FACT_SALES.fields], "copy_no")


def sanity_metrics(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Mean units with and without a promotion, and the overall stockout rate.

    ``sales`` are analysis sales (NULL promotion id when none).
    """
    promo = F.col("promotion_id").isNotNull()
    snaps = stock_snapshots(inventory)
    rate = snaps.agg(ratio(count_true(F.col("stockout_flag")), F.count(F.lit(1))).alias("r"))
    return sales.agg(
        F.avg(F.when(promo, F.col("quantity"))).cast("double").alias("avg_qty_promo"),
        F.avg(F.when(~promo, F.col("quantity"))).cast("double").alias("avg_qty_no_promo"),
    ).withColumn("stockout_rate", rate.select("r").scalar())


def check_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared NOT NULL, length and CHECK rule.

    One aggregate pass per table counts all of its rules; a NULL passes length
    and CHECK rules, as in SQL. Lengths are counted in characters.
    """
    rules_by_table: dict[str, list[tuple[str, str, object]]] = {}
    for t, c in schemas.NOT_NULL_RULES:
        rules_by_table.setdefault(t, []).append((c, "not_null", F.col(c).isNull()))
    for t, c, n in schemas.MAX_LENGTH_RULES:
        rules_by_table.setdefault(t, []).append((c, "max_length", F.char_length(F.col(c)) > n))
    for t, c, pred in schemas.CHECK_RULES:
        rules_by_table.setdefault(t, []).append((c, "check", ~F.expr(pred)))
    parts = []
    for table, rules in rules_by_table.items():
        agg = tables[table].agg(*[count_true(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        rows = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                         F.col(f"r{i}").cast("long").alias("violations"))
                for i, (c, r, _) in enumerate(rules)]
        parts.append(agg.select(F.lit(table).alias("table_name"), F.explode(F.array(*rows)).alias("v"))
                     .select("table_name", "v.column_name", "v.rule", "v.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_table(df: DataFrame, key: list[str] | None = None, references: dict[str, tuple[DataFrame, str]] | None = None,
                not_null: list[str] | None = None, checks: dict[str, str] | None = None) -> DataFrame:
    """Violations of the caller's own rules for any table, one row per rule.

    ``references`` maps a column to its parent table and column, ``checks`` a
    column to a SQL condition. For the key, distinct values that repeat or have a
    NULL part are counted; for the rest, rows. NULL passes references and checks.
    """
    def counted(name: str, columns: str, rows: DataFrame, count: F.Column) -> DataFrame:
        return rows.agg(F.coalesce(count, F.lit(0)).cast("long").alias("violations")).select(
            F.lit(name).alias("check_name"), F.lit(columns).alias("column_names"), "violations")

    parts = []
    if key:
        missing = F.exists(F.array(*[F.col(c).isNull() for c in key]), lambda null: null)
        repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > 1) | missing)
        parts.append(counted("key", ",".join(key), repeated, F.count(F.lit(1))))
    for column, (parent, parent_column) in (references or {}).items():
        values = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = parent.select(F.col(parent_column).alias("value")).distinct()
        parts.append(counted("reference", column, values.join(known, "value", "left_anti"), F.sum("n")))
    rules = [("not_null", c, F.col(c).isNull()) for c in not_null or []] + [
        ("check", c, ~F.expr(condition)) for c, condition in (checks or {}).items()]
    if rules:
        counts = df.agg(*[count_true(broken).alias(f"r{i}") for i, (_, _, broken) in enumerate(rules)])
        rows = F.array(*[F.struct(F.lit(name).alias("check_name"), F.lit(column).alias("column_names"),
                                  F.col(f"r{i}").cast("long").alias("violations")) for i, (name, column, _) in enumerate(rules)])
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values that are NULL in any part or occur in more than one row."""
    parts = []
    for table in schemas.STAR_TABLES:
        keys = schemas.PRIMARY_KEYS[table]
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
        counted = (tables[table].groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .filter((F.col("rows") > 1) | any_null))
        parts.append(counted.select(F.lit(table).alias("table_name"), _key_text(keys).alias("key_value"),
                                    F.col("rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # a NULL part and an empty text part print alike; merge such values
    return out.groupBy("table_name", "key_value").agg(F.sum("rows").cast("long").alias("rows"))


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (and distinct values) whose non-NULL reference has no parent row.

    Children are first reduced to (value, rows) with partial aggregation, so the
    anti-join sees one row per distinct value, not one per fact row.
    """
    parts = []
    for child, ccol, parent, pcol in schemas.FOREIGN_KEYS:
        value = F.col(ccol)
        if child == "fact_sales" and ccol == "promotion_id":
            value = F.nullif(value, F.lit(""))
        values = (tables[child].select(value.alias("_v")).filter(F.col("_v").isNotNull())
                  .groupBy("_v").agg(F.count(F.lit(1)).alias("_n")))
        parents = tables[parent].select(F.col(pcol).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
        orphans = values.join(parents, "_v", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                                 F.count(F.lit(1)).cast("long").alias("orphan_values"))
                     .select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
