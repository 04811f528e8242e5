"""The queries written once more as plain SQL over the source tables.

Each constant states in standard SQL (DuckDB dialect) what one query returns,
over tables registered under their own names. They serve as a second,
independent statement of the rules for cross-checking results in another engine.
"""

# Shared definitions: first copy per sales key, clean rows, analysis rows
# (empty promotion id as NULL) and stock snapshots with copies once.
_WITH = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, store_id, product_id, transaction_id
    ORDER BY loaded_at, selling_price NULLS FIRST, quantity NULLS FIRST, discount_pct NULLS FIRST) AS rn
  FROM fact_sales),
deduped AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
clean AS (
  SELECT transaction_id, date, store_id, product_id, quantity, selling_price,
         coalesce(discount_pct, 0)::DECIMAL(5,4) AS discount_pct, revenue, cost, profit, promotion_id, loaded_at
  FROM deduped WHERE selling_price > 0 AND (quantity IS NULL OR quantity >= 0)),
s AS (SELECT * REPLACE (nullif(promotion_id, '') AS promotion_id) FROM clean),
snap AS (SELECT DISTINCT * FROM fact_inventory)
"""

DEDUPE_SALES_SQL = _WITH + "SELECT * FROM deduped"

CLEAN_SALES_SQL = _WITH + "SELECT * FROM clean"

QUALITY_REPORT_SQL = _WITH + """
, c AS (
  SELECT count(*) AS raw_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, store_id, product_id, transaction_id FROM fact_sales)) AS duplicate_rows,
         count(*) FILTER (WHERE selling_price <= 0) AS invalid_price,
         count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
         count(*) FILTER (WHERE discount_pct IS NULL) AS missing_discount
  FROM fact_sales)
SELECT 'raw_rows' AS "check", raw_rows AS "count" FROM c
UNION ALL SELECT 'duplicate_rows', duplicate_rows FROM c
UNION ALL SELECT 'invalid_price', invalid_price FROM c
UNION ALL SELECT 'negative_quantity', negative_quantity FROM c
UNION ALL SELECT 'missing_discount', missing_discount FROM c
UNION ALL SELECT 'orders_without_supplier', count(*) FILTER (WHERE supplier_id IS NULL) FROM fact_orders
UNION ALL SELECT 'negative_closing_stock', count(*) FILTER (WHERE closing_stock < 0) FROM fact_inventory
UNION ALL SELECT 'usable_estimate', raw_rows - duplicate_rows - invalid_price - negative_quantity FROM c
UNION ALL SELECT 'usable_exact', count(*) FROM clean
"""

SANITY_METRICS_SQL = _WITH + """
SELECT (SELECT avg(quantity) FROM s WHERE promotion_id IS NOT NULL) AS avg_qty_promo,
       (SELECT avg(quantity) FROM s WHERE promotion_id IS NULL) AS avg_qty_no_promo,
       (SELECT count(*) FILTER (WHERE stockout_flag) / count(*) FROM snap) AS stockout_rate
"""

HIGH_REVENUE_LOW_MARGIN_SQL = _WITH + """
, p AS (SELECT product_id, sum(revenue) AS total_revenue, sum(profit) AS total_profit FROM s GROUP BY product_id)
SELECT product_id, total_revenue, total_profit,
       round(CASE WHEN total_revenue <> 0 THEN total_profit / total_revenue END, 4) AS margin_pct
FROM p WHERE total_revenue > (SELECT avg(total_revenue) FROM p)
ORDER BY margin_pct ASC NULLS LAST, product_id LIMIT 15
"""

STORE_STOCKOUT_RATES_SQL = _WITH + """
SELECT store_id, round(count(*) FILTER (WHERE stockout_flag) / count(*), 4) AS stockout_rate
FROM snap GROUP BY store_id ORDER BY stockout_rate DESC, store_id
"""

OVERSTOCKED_PRODUCTS_SQL = _WITH + """
, j AS (SELECT i.product_id, i.closing_stock, x.quantity
        FROM snap i LEFT JOIN s x ON i.product_id = x.product_id AND i.date = x.date AND i.store_id = x.store_id)
SELECT product_id, round(avg(closing_stock), 1) AS avg_inventory, sum(quantity) AS units_sold,
       round(CASE WHEN sum(quantity) <> 0 THEN avg(closing_stock) / sum(quantity) END, 3) AS inventory_to_sales_ratio
FROM j GROUP BY product_id
ORDER BY inventory_to_sales_ratio DESC NULLS FIRST, product_id LIMIT 15
"""

CATEGORY_GROWTH_SQL = _WITH + """
, c AS (SELECT p.category,
               coalesce(sum(CASE WHEN x.date < DATE '2024-07-01' THEN x.revenue END), 0) AS h1_revenue,
               coalesce(sum(CASE WHEN x.date >= DATE '2024-07-01' THEN x.revenue END), 0) AS h2_revenue
        FROM s x JOIN dim_product p ON x.product_id = p.product_id GROUP BY p.category)
SELECT category, h1_revenue, h2_revenue,
       round(CASE WHEN h1_revenue <> 0 THEN (h2_revenue - h1_revenue) / h1_revenue END, 4) AS growth_pct
FROM c ORDER BY growth_pct DESC NULLS FIRST, category NULLS LAST
"""

PROMOTION_ROI_SQL = _WITH + """
, a AS (SELECT promotion_id, sum(profit) AS promo_period_profit FROM s WHERE promotion_id IS NOT NULL GROUP BY promotion_id)
SELECT p.promotion_id, p.product_id, p.marketing_cost, a.promo_period_profit,
       round(CASE WHEN p.marketing_cost <> 0 THEN (a.promo_period_profit - p.marketing_cost) / p.marketing_cost END, 3) AS roi
FROM a JOIN fact_promotions p ON a.promotion_id = p.promotion_id
ORDER BY roi DESC NULLS FIRST, p.promotion_id LIMIT 15
"""

SUPPLIER_PERFORMANCE_SQL = """
SELECT d.supplier_id, s.supplier_name, count(*) AS total_deliveries,
       round(count(*) FILTER (WHERE d.actual_date <= d.promised_date) / count(*), 4) AS on_time_delivery_pct,
       round(CASE WHEN sum(d.quantity_ordered) <> 0 THEN sum(d.quantity_received) / sum(d.quantity_ordered) END, 4) AS fill_rate,
       round(stddev_samp(d.actual_date - d.promised_date), 2) AS lead_time_variability_days,
       round(CASE WHEN sum(d.quantity_received) <> 0 THEN sum(d.defect_units) / sum(d.quantity_received) END, 4) AS defect_rate
FROM fact_supplier_deliveries d JOIN dim_supplier s ON d.supplier_id = s.supplier_id
GROUP BY d.supplier_id, s.supplier_name
"""

SUPPLIER_RANKING_SQL = ("SELECT * FROM (" + SUPPLIER_PERFORMANCE_SQL
                        + ") ORDER BY on_time_delivery_pct ASC NULLS LAST, supplier_id")

RISING_DEMAND_SQL = _WITH + """
, d AS (SELECT product_id,
               coalesce(sum(quantity) FILTER (WHERE date >= DATE '2024-10-01'), 0) AS recent_demand,
               coalesce(sum(quantity) FILTER (WHERE date < DATE '2024-10-01'), 0) AS prior_demand
        FROM s GROUP BY product_id),
st AS (SELECT product_id, avg(closing_stock) AS recent_avg_stock FROM snap
       WHERE date >= DATE '2024-10-01' GROUP BY product_id)
SELECT d.product_id, d.recent_demand, d.prior_demand, st.recent_avg_stock
FROM d LEFT JOIN st ON d.product_id = st.product_id
WHERE d.recent_demand > d.prior_demand
ORDER BY d.recent_demand DESC, d.product_id LIMIT 15
"""

HIGH_INVENTORY_LOW_SALES_SQL = _WITH + """
, i AS (SELECT store_id, round(avg(closing_stock), 1) AS avg_inventory FROM snap GROUP BY store_id),
r AS (SELECT store_id, sum(revenue) AS revenue FROM s GROUP BY store_id)
SELECT i.store_id, i.avg_inventory, r.revenue FROM i LEFT JOIN r ON i.store_id = r.store_id
ORDER BY i.avg_inventory DESC, r.revenue ASC NULLS LAST, i.store_id
"""

INVENTORY_KPIS_SQL = _WITH + """
SELECT store_id, product_id, round(avg(closing_stock), 1) AS avg_inventory, sum(sold) AS total_units_sold,
       round(count(*) FILTER (WHERE stockout_flag) / count(*), 4) AS stockout_rate
FROM snap GROUP BY store_id, product_id
"""

SUPPLIER_COST_RELIABILITY_SQL = """
WITH perf AS (""" + SUPPLIER_PERFORMANCE_SQL + """),
cost AS (SELECT p.primary_supplier_id AS supplier_id, avg(p.cost_price::DOUBLE) AS cost_price
         FROM dim_product p WHERE p.primary_supplier_id IN (SELECT supplier_id FROM dim_supplier)
         GROUP BY p.primary_supplier_id)
SELECT perf.supplier_id, perf.on_time_delivery_pct, cost.cost_price
FROM perf JOIN cost ON perf.supplier_id = cost.supplier_id
ORDER BY perf.on_time_delivery_pct DESC NULLS LAST, perf.supplier_id
"""

DAILY_DEMAND_SQL = _WITH + "SELECT date, sum(quantity) AS units FROM s GROUP BY date ORDER BY date"

ROLLING_DEMAND_SQL = _WITH + """
, d AS (SELECT date, sum(quantity) AS units FROM s GROUP BY date)
SELECT date, units,
       CASE WHEN count(*) OVER w = 30 THEN avg(units) OVER w END AS rolling_mean
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

PRODUCT_DAILY_DEMAND_SQL = _WITH + """
SELECT product_id, date, sum(quantity) AS quantity FROM s GROUP BY product_id, date
"""

_DAILY = _WITH + """
, daily AS (SELECT product_id, date, sum(quantity) AS quantity FROM s GROUP BY product_id, date),
feat AS (
  SELECT date, product_id, quantity,
         lag(quantity, 1) OVER w AS lag_1, lag(quantity, 7) OVER w AS lag_7,
         lag(quantity, 14) OVER w AS lag_14, lag(quantity, 28) OVER w AS lag_28,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
              THEN avg(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_mean_7,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14
              THEN avg(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS roll_mean_14,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
              THEN avg(quantity) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS roll_mean_30,
         isodow(date) - 1 AS day_of_week, month(date) AS month
  FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY date)),
ft AS (SELECT * FROM feat WHERE lag_28 IS NOT NULL AND roll_mean_30 IS NOT NULL AND lag_1 IS NOT NULL
       AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND roll_mean_7 IS NOT NULL AND roll_mean_14 IS NOT NULL),
split AS (SELECT *, CASE WHEN date <= (SELECT max(date) FROM ft) - INTERVAL 60 DAY THEN 'train' ELSE 'test' END AS split
          FROM ft),
ma AS (SELECT date, product_id, quantity AS actual_demand, roll_mean_30 AS forecast_demand FROM split WHERE split = 'test'),
tr AS (SELECT product_id, quantity,
              row_number() OVER (PARTITION BY product_id ORDER BY date DESC) - 1 AS age,
              count(*) OVER (PARTITION BY product_id) AS n
       FROM split WHERE split = 'train'),
lvl AS (SELECT product_id,
               sum(CASE WHEN age = n - 1 THEN pow(0.7, age) ELSE 0.3 * pow(0.7, age) END * quantity) AS level
        FROM tr GROUP BY product_id),
sm AS (SELECT t.date, t.product_id, t.quantity AS actual_demand, l.level AS forecast_demand
       FROM split t LEFT JOIN lvl l ON t.product_id = l.product_id WHERE t.split = 'test')
"""

LAG_FEATURES_SQL = _WITH + """
, daily AS (SELECT product_id, date, sum(quantity) AS quantity FROM s GROUP BY product_id, date)
SELECT product_id, date, quantity,
       lag(quantity, 1) OVER w AS lag_1, lag(quantity, 7) OVER w AS lag_7,
       lag(quantity, 14) OVER w AS lag_14, lag(quantity, 28) OVER w AS lag_28
FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY date)
"""

ROLLING_FEATURES_SQL = _DAILY + """
SELECT product_id, date, quantity,
       CASE WHEN count(*) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
            THEN avg(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_mean_7,
       CASE WHEN count(*) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14
            THEN avg(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS roll_mean_14,
       CASE WHEN count(*) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
            THEN avg(quantity) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS roll_mean_30
FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY date)
"""

FEATURE_TABLE_SQL = _DAILY + "SELECT * FROM ft"

HOLDOUT_SPLIT_SQL = _DAILY + "SELECT product_id, date, quantity, split FROM split"

MOVING_AVERAGE_FORECAST_SQL = _DAILY + "SELECT * FROM ma"

SMOOTHING_FORECAST_SQL = _DAILY + "SELECT * FROM sm"

_METRICS = """
SELECT count(forecast_demand) AS n, count(*) - count(forecast_demand) AS excluded,
       avg(abs(forecast_demand - actual_demand)) AS mae,
       sqrt(avg((forecast_demand - actual_demand) * (forecast_demand - actual_demand))) AS rmse,
       sum(abs(forecast_demand - actual_demand))
         / nullif(sum(CASE WHEN forecast_demand IS NOT NULL THEN abs(actual_demand) END), 0) AS wape
FROM {src}
"""

FORECAST_METRICS_SQL = _DAILY + _METRICS.format(src="sm")

COMPARE_MODELS_SQL = _DAILY + """
, m AS (
  SELECT 'moving_average' AS model, n, mae, rmse, wape FROM (""" + _METRICS.format(src="ma") + """)
  UNION ALL
  SELECT 'smoothing', n, mae, rmse, wape FROM (""" + _METRICS.format(src="sm") + """))
SELECT model, n, mae, rmse, wape,
       (SELECT CASE WHEN wape <> 0 THEN ((SELECT wape FROM m WHERE model = 'moving_average') - m.wape) / wape END
        FROM m b WHERE b.model = 'moving_average') AS wape_gain
FROM m
"""

DEMAND_STATS_SQL = _WITH + """
SELECT store_id, product_id, avg(quantity) AS D_avg, stddev_samp(quantity) AS sigma_D FROM s GROUP BY store_id, product_id
"""

_POLICY = _WITH + """
, st AS (SELECT store_id, product_id, avg(quantity) AS D_avg, stddev_samp(quantity) AS sigma_D
         FROM s GROUP BY store_id, product_id),
ss AS (SELECT st.store_id, st.product_id, st.D_avg, st.sigma_D, p.primary_supplier_id, p.cost_price, sp.supplier_id,
              sp.base_lead_time_days, 1.6448536269514722 * st.sigma_D * sqrt(sp.base_lead_time_days) AS safety_stock
       FROM st JOIN dim_product p ON st.product_id = p.product_id
       JOIN dim_supplier sp ON p.primary_supplier_id = sp.supplier_id),
rp AS (SELECT *, D_avg * base_lead_time_days + safety_stock AS reorder_point FROM ss),
eoq AS (SELECT *, 365 * D_avg AS annual_demand, 0.15 * cost_price::DOUBLE AS holding_cost,
               CASE WHEN cost_price <> 0 THEN sqrt(2 * 365 * D_avg * 500 / (0.15 * cost_price::DOUBLE)) END AS EOQ
        FROM rp)
"""

SAFETY_STOCK_SQL = _POLICY + "SELECT * FROM ss"

REORDER_POINT_SQL = _POLICY + """
SELECT store_id, product_id, D_avg, sigma_D, base_lead_time_days, safety_stock, reorder_point FROM rp
"""

ECONOMIC_ORDER_QTY_SQL = _POLICY + "SELECT * FROM eoq"

LATEST_STOCK_SQL = """
SELECT store_id, product_id, date, closing_stock FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) AS rn FROM fact_inventory)
WHERE rn = 1
"""

EXECUTIVE_KPIS_SQL = _WITH + """
SELECT sum(revenue) AS revenue, sum(profit) AS profit,
       CASE WHEN sum(revenue) <> 0 THEN sum(profit) / sum(revenue) END AS margin, sum(quantity) AS units,
       (SELECT avg(closing_stock) FROM snap) AS avg_stock,
       (SELECT count(*) FILTER (WHERE stockout_flag) / count(*) FROM snap) AS stockout_rate
FROM s
"""

SALES_BREAKDOWN_SQL = _WITH + """
, b AS (SELECT x.*, p.category, strftime(x.date, '%Y-%m') AS month FROM s x LEFT JOIN dim_product p ON x.product_id = p.product_id)
SELECT 'product' AS dimension, product_id AS value, sum(quantity) AS units, sum(revenue) AS revenue, sum(profit) AS profit,
       CASE WHEN sum(revenue) <> 0 THEN sum(profit) / sum(revenue) END AS margin FROM b GROUP BY product_id
UNION ALL SELECT 'store', store_id, sum(quantity), sum(revenue), sum(profit),
       CASE WHEN sum(revenue) <> 0 THEN sum(profit) / sum(revenue) END FROM b GROUP BY store_id
UNION ALL SELECT 'category', category, sum(quantity), sum(revenue), sum(profit),
       CASE WHEN sum(revenue) <> 0 THEN sum(profit) / sum(revenue) END FROM b GROUP BY category
UNION ALL SELECT 'month', month, sum(quantity), sum(revenue), sum(profit),
       CASE WHEN sum(revenue) <> 0 THEN sum(profit) / sum(revenue) END FROM b GROUP BY month
"""

DISCOUNT_PERFORMANCE_SQL = _WITH + """
, lv AS (SELECT discount_pct, count(*) AS rows, sum(quantity) AS units, sum(revenue) AS revenue, sum(profit) AS profit,
                count(DISTINCT promotion_id) AS promotions
         FROM s GROUP BY discount_pct),
pc AS (SELECT DISTINCT x.discount_pct, x.promotion_id FROM s x WHERE x.promotion_id IS NOT NULL),
mc AS (SELECT pc.discount_pct, coalesce(sum(p.marketing_cost), 0) AS marketing_cost
       FROM pc LEFT JOIN fact_promotions p ON pc.promotion_id = p.promotion_id GROUP BY pc.discount_pct)
SELECT lv.*, coalesce(mc.marketing_cost, 0) AS marketing_cost FROM lv LEFT JOIN mc ON lv.discount_pct = mc.discount_pct
"""

SUPPLIER_COVERAGE_SQL = """
SELECT primary_supplier_id, category, count(*) AS products FROM dim_product GROUP BY primary_supplier_id, category
"""

ATTACH_PROMOTIONS_SQL = """
WITH rows AS (SELECT DISTINCT date, store_id, product_id FROM fact_inventory),
win AS (
  SELECT r.date, r.store_id, r.product_id, max(p.promotion_id) AS promotion_id,
         arg_max_null(p.discount_pct, p.promotion_id) AS discount_pct
  FROM rows r JOIN fact_promotions p ON p.product_id = r.product_id AND r.date BETWEEN p.start_date AND p.end_date
  WHERE p.end_date >= p.start_date
  GROUP BY r.date, r.store_id, r.product_id)
SELECT r.date, r.store_id, r.product_id, w.promotion_id, (CASE WHEN w.promotion_id IS NULL THEN 0 ELSE w.discount_pct END)::DECIMAL(5,4) AS discount_pct
FROM rows r LEFT JOIN win w ON r.date = w.date AND r.store_id = w.store_id AND r.product_id = w.product_id
"""

PRICE_SALES_SQL = """
WITH mv AS (SELECT DISTINCT date, store_id, product_id, sold AS quantity FROM fact_inventory
       WHERE sold IS DISTINCT FROM 0),
win AS (
  SELECT m.date, m.store_id, m.product_id, max(p.promotion_id) AS promotion_id,
         arg_max_null(p.discount_pct, p.promotion_id) AS discount_pct
  FROM mv m JOIN fact_promotions p ON p.product_id = m.product_id AND m.date BETWEEN p.start_date AND p.end_date
  WHERE p.end_date >= p.start_date
  GROUP BY m.date, m.store_id, m.product_id),
pr AS (
  SELECT m.date, m.store_id, m.product_id, m.quantity, w.promotion_id,
         (CASE WHEN w.promotion_id IS NULL THEN 0 ELSE w.discount_pct END)::DECIMAL(5,4) AS discount_pct, d.selling_price AS list, d.cost_price
  FROM mv m LEFT JOIN win w ON m.date = w.date AND m.store_id = w.store_id AND m.product_id = w.product_id
  JOIN dim_product d ON m.product_id = d.product_id),
px AS (SELECT *, round(list * (1 - discount_pct), 2)::DECIMAL(12,2) AS selling_price FROM pr)
SELECT date, store_id, product_id, quantity, selling_price, discount_pct,
       (selling_price * quantity)::DECIMAL(14,2) AS revenue, (cost_price * quantity)::DECIMAL(14,2) AS cost,
       ((selling_price * quantity)::DECIMAL(14,2) - (cost_price * quantity)::DECIMAL(14,2))::DECIMAL(14,2) AS profit,
       promotion_id
FROM px
"""

REORDER_SIGNALS_SQL = _WITH + """
, b AS (SELECT store_id, product_id, avg(quantity) AS base_demand FROM s GROUP BY store_id, product_id)
SELECT i.date, i.store_id, i.product_id, i.closing_stock, b.base_demand, floor(12 * b.base_demand)::BIGINT AS suggested_qty
FROM snap i JOIN b ON i.store_id = b.store_id AND i.product_id = b.product_id
WHERE i.closing_stock < 4 * b.base_demand
"""

ORDERS_FROM_RECEIPTS_SQL = """
WITH r AS (SELECT DISTINCT date, store_id, product_id, received FROM fact_inventory WHERE received > 0),
k AS (SELECT r.*, p.primary_supplier_id, s.base_lead_time_days
      FROM r JOIN dim_product p ON r.product_id = p.product_id
      JOIN dim_supplier s ON p.primary_supplier_id = s.supplier_id WHERE s.base_lead_time_days IS NOT NULL),
n AS (SELECT *, row_number() OVER (ORDER BY date, store_id, product_id) AS pos FROM k)
SELECT 'O' || CASE WHEN length(pos::VARCHAR) < 6 THEN lpad(pos::VARCHAR, 6, '0') ELSE pos::VARCHAR END AS order_id,
       primary_supplier_id AS supplier_id, store_id, product_id,
       date - base_lead_time_days::INTEGER AS order_date, received AS quantity_ordered, date AS expected_delivery
FROM n
"""

STOCK_LEDGER_SQL = _WITH + """
, mv AS (
  SELECT i.date, i.store_id, i.product_id, i.received, coalesce(d.demand, 0) AS demand,
         first(i.opening_stock ORDER BY i.date) OVER (PARTITION BY i.store_id, i.product_id) AS initial_stock
  FROM (SELECT DISTINCT date, store_id, product_id, opening_stock, received FROM fact_inventory) i
  LEFT JOIN (SELECT date, store_id, product_id, sum(quantity) AS demand FROM s GROUP BY ALL) d
    ON i.date = d.date AND i.store_id = d.store_id AND i.product_id = d.product_id),
w1 AS (SELECT *, initial_stock + sum(coalesce(received, 0) - demand) OVER r - coalesce(received, 0) AS walk
       FROM mv WINDOW r AS (PARTITION BY store_id, product_id ORDER BY date ROWS UNBOUNDED PRECEDING)),
w2 AS (SELECT *, walk - least(0, min(walk) OVER r) + coalesce(received, 0) AS closing_stock
       FROM w1 WINDOW r AS (PARTITION BY store_id, product_id ORDER BY date ROWS UNBOUNDED PRECEDING)),
w3 AS (SELECT *, coalesce(lag(closing_stock) OVER (PARTITION BY store_id, product_id ORDER BY date), initial_stock)
                 AS opening_stock FROM w2)
SELECT date, store_id, product_id, opening_stock, received, CASE WHEN opening_stock IS NOT NULL THEN least(demand, opening_stock) END AS sold,
       closing_stock,
       demand > opening_stock AS stockout_flag
FROM w3
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'dim_supplier' AS table_name, coalesce(supplier_id, '') AS key_value, count(*) AS rows FROM dim_supplier
  GROUP BY supplier_id HAVING count(*) > 1 OR supplier_id IS NULL
UNION ALL SELECT 'dim_product', coalesce(product_id, ''), count(*) FROM dim_product
  GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'dim_store', coalesce(store_id, ''), count(*) FROM dim_store
  GROUP BY store_id HAVING count(*) > 1 OR store_id IS NULL
UNION ALL SELECT 'fact_promotions', coalesce(promotion_id, ''), count(*) FROM fact_promotions
  GROUP BY promotion_id HAVING count(*) > 1 OR promotion_id IS NULL
UNION ALL SELECT 'fact_sales', coalesce(transaction_id::VARCHAR, ''), count(*) FROM fact_sales
  GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL SELECT 'fact_inventory', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(store_id, '') || '|'
  || coalesce(product_id, ''), count(*) FROM fact_inventory
  GROUP BY date, store_id, product_id HAVING count(*) > 1 OR date IS NULL OR store_id IS NULL OR product_id IS NULL
UNION ALL SELECT 'fact_orders', coalesce(order_id, ''), count(*) FROM fact_orders
  GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'fact_supplier_deliveries', coalesce(order_id, ''), count(*) FROM fact_supplier_deliveries
  GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
"""

_FK = """SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT v) AS orphan_values
FROM (SELECT {expr} AS v FROM {c}) x WHERE v IS NOT NULL AND v NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    _FK.format(c=c, cc=cc, p=p, pc=pc, expr=("nullif(promotion_id, '')" if (c, cc) == ("fact_sales", "promotion_id")
                                              else cc))
    for c, cc, p, pc in [
        ("dim_product", "primary_supplier_id", "dim_supplier", "supplier_id"),
        ("fact_promotions", "product_id", "dim_product", "product_id"),
        ("fact_sales", "store_id", "dim_store", "store_id"),
        ("fact_sales", "product_id", "dim_product", "product_id"),
        ("fact_sales", "promotion_id", "fact_promotions", "promotion_id"),
        ("fact_inventory", "store_id", "dim_store", "store_id"),
        ("fact_inventory", "product_id", "dim_product", "product_id"),
        ("fact_orders", "supplier_id", "dim_supplier", "supplier_id"),
        ("fact_orders", "store_id", "dim_store", "store_id"),
        ("fact_orders", "product_id", "dim_product", "product_id"),
        ("fact_supplier_deliveries", "order_id", "fact_orders", "order_id"),
        ("fact_supplier_deliveries", "supplier_id", "dim_supplier", "supplier_id"),
    ])

_LEN = "SELECT '{t}' AS table_name, '{c}' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
_CHK = "SELECT '{t}', '{c}', 'check', count(*) FILTER (WHERE NOT ({pred})) FROM {t}"
_NN = "SELECT '{t}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {t}"

CHECK_RULES_SQL = "\nUNION ALL\n".join(
    [_LEN.format(t=t, c=c, n=n) for t, c, n in [
        ("dim_supplier", "supplier_id", 10), ("dim_supplier", "supplier_name", 100), ("dim_supplier", "category", 50),
        ("dim_product", "product_id", 10), ("dim_product", "product_name", 150), ("dim_product", "category", 50),
        ("dim_product", "subcategory", 50), ("dim_product", "brand", 50), ("dim_store", "store_id", 10),
        ("dim_store", "city", 50), ("dim_store", "region", 20), ("dim_store", "store_type", 20),
        ("fact_promotions", "promotion_id", 10), ("fact_promotions", "campaign_type", 50),
        ("fact_promotions", "channel", 50), ("fact_orders", "order_id", 15)]]
    + [_CHK.format(t=t, c=c, pred=pred) for t, c, pred in [
        ("dim_supplier", "base_lead_time_days", "base_lead_time_days >= 0"),
        ("dim_product", "cost_price", "cost_price >= 0"), ("dim_product", "selling_price", "selling_price >= 0"),
        ("fact_sales", "quantity", "quantity >= 0"), ("fact_orders", "quantity_ordered", "quantity_ordered > 0"),
        ("fact_promotions", "end_date", "end_date >= start_date")]]
    + [_NN.format(t=t, c=c) for t, c in [("dim_supplier", "supplier_name"), ("dim_product", "product_name")]])

DESCRIBE_SQL = _WITH + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count({m}) AS count, avg({m}::DOUBLE) AS mean, stddev_samp({m}::DOUBLE) AS std,
       min({m})::DOUBLE AS min, quantile_cont({m}::DOUBLE, 0.25) AS q25, quantile_cont({m}::DOUBLE, 0.5) AS q50,
       quantile_cont({m}::DOUBLE, 0.75) AS q75, max({m})::DOUBLE AS max FROM s"""
    for m in ("quantity", "selling_price", "discount_pct", "revenue", "profit"))

HISTOGRAM_SQL = _WITH + """
, mm AS (SELECT min(quantity)::DOUBLE AS lo, max(quantity)::DOUBLE AS hi FROM s),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((quantity - lo) / ((hi - lo) / 50))::INTEGER + 1, 50) END AS bin
      FROM s, mm WHERE quantity IS NOT NULL),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * (hi - lo) / 50 END AS lower,
       CASE WHEN hi = lo THEN lo WHEN g.bin = 50 THEN hi ELSE lo + g.bin * (hi - lo) / 50 END AS upper,
       coalesce(c.count, 0) AS count
FROM range(1, 51) g(bin) CROSS JOIN mm LEFT JOIN c ON c.bin = g.bin ORDER BY g.bin
"""

CORRELATION_MATRIX_SQL = _WITH + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a}::DOUBLE END) > 0
             AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b}::DOUBLE END) > 0
            THEN {'1.0' if a == b else f'greatest(-1.0, least(1.0, corr({a}::DOUBLE, {b}::DOUBLE)))'} END AS r
FROM s"""
    for a in ("quantity", "selling_price", "discount_pct", "revenue", "profit")
    for b in ("quantity", "selling_price", "discount_pct", "revenue", "profit"))

APPROX_ASSORTMENT_BREADTH_SQL = _WITH + """
SELECT store_id, date_trunc('month', date)::DATE AS month, count(DISTINCT product_id) AS products, count(*) AS rows
FROM s GROUP BY ALL
"""

_DEMAND = """
dem AS (SELECT DISTINCT d.date, d.store_id, d.product_id, d.demand FROM fact_demand d LEFT JOIN dim_product p USING (product_id)
        WHERE d.demand IS NOT NULL AND (p.launch_date IS NULL OR d.date >= p.launch_date))
"""

STOCK_RECONCILIATION_SQL = _WITH + """
, sold AS (SELECT date, store_id, product_id, coalesce(sum(quantity), 0) AS units FROM clean GROUP BY ALL),
got AS (SELECT d.actual_date AS date, o.store_id, o.product_id, coalesce(sum(d.quantity_received), 0) AS units
        FROM fact_supplier_deliveries d JOIN fact_orders o USING (order_id) WHERE d.actual_date IS NOT NULL GROUP BY ALL),
figures AS (
  SELECT n.date, n.store_id, n.product_id, 'balance' AS check_name, n.closing_stock AS recorded,
         n.opening_stock - n.sold + n.received AS expected FROM snap n
  UNION ALL SELECT n.date, n.store_id, n.product_id, 'continuity', n.opening_stock, b.closing_stock
  FROM snap n JOIN snap b ON b.store_id = n.store_id AND b.product_id = n.product_id AND b.date = n.date - 1
  UNION ALL SELECT n.date, n.store_id, n.product_id, 'sales', n.sold, coalesce(x.units, 0)
  FROM snap n LEFT JOIN sold x USING (date, store_id, product_id)
  UNION ALL SELECT n.date, n.store_id, n.product_id, 'receipts', n.received, coalesce(x.units, 0)
  FROM snap n LEFT JOIN got x USING (date, store_id, product_id))
SELECT date, store_id, product_id, check_name, recorded::BIGINT AS recorded, expected::BIGINT AS expected FROM figures WHERE recorded <> expected
UNION ALL SELECT date, store_id, product_id, 'sales', NULL, units FROM sold ANTI JOIN snap USING (date, store_id, product_id) WHERE units <> 0
UNION ALL SELECT date, store_id, product_id, 'receipts', NULL, units FROM got ANTI JOIN snap USING (date, store_id, product_id) WHERE units <> 0
"""

STOCKOUT_EPISODES_SQL = _WITH + """
, flagged AS (
  SELECT *, coalesce(stockout_flag, false) AS was_out, row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) AS n,
         max(date) OVER (PARTITION BY store_id, product_id) AS latest FROM snap),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) AS run FROM flagged WHERE was_out)
SELECT store_id, product_id, min(date) AS first_day, max(date) AS last_day, count(*) AS stockout_days, max(date) = any_value(latest) AS ongoing
FROM runs GROUP BY store_id, product_id, run
"""

STOCK_AT_ORDER_TIME_SQL = _WITH + """
, placed AS (SELECT o.order_id, o.store_id, o.product_id, o.order_date, d.actual_date FROM fact_orders o LEFT JOIN fact_supplier_deliveries d USING (order_id)),
held AS (SELECT p.order_id, max(n.date) AS stock_date FROM placed p JOIN snap n ON n.store_id = p.store_id AND n.product_id = p.product_id AND n.date <= p.order_date GROUP BY 1),
missed AS (SELECT p.order_id, count(*) AS days FROM placed p JOIN snap n ON n.store_id = p.store_id AND n.product_id = p.product_id
           AND n.date > p.order_date AND n.date <= p.actual_date AND n.stockout_flag GROUP BY 1)
SELECT p.order_id, p.store_id, p.product_id, p.order_date, h.stock_date, n.closing_stock,
       CASE WHEN p.actual_date IS NOT NULL THEN coalesce(m.days, 0) END AS stockout_days
FROM placed p LEFT JOIN held h USING (order_id) LEFT JOIN missed m USING (order_id)
LEFT JOIN snap n ON n.store_id = p.store_id AND n.product_id = p.product_id AND n.date = h.stock_date
"""

SUPPLIER_LEAD_TIME_SURVIVAL_SQL = """
WITH today AS (SELECT greatest((SELECT max(order_date) FROM fact_orders), (SELECT max(actual_date) FROM fact_supplier_deliveries)) AS day),
lasted AS (
  SELECT coalesce(d.supplier_id, o.supplier_id) AS supplier_id, d.actual_date IS NOT NULL AS here,
         coalesce(d.actual_date, today.day) - o.order_date AS days
  FROM fact_orders o LEFT JOIN fact_supplier_deliveries d USING (order_id), today WHERE d.actual_date IS NOT NULL OR d.quantity_received IS NULL),
known AS (SELECT * FROM lasted WHERE supplier_id IS NOT NULL AND days >= 0),
steps AS (SELECT DISTINCT supplier_id, days FROM known WHERE here),
counts AS (SELECT t.supplier_id, t.days, count(*) AS at_risk, count(*) FILTER (WHERE k.here AND k.days = t.days) AS arrived
           FROM steps t JOIN known k ON k.supplier_id = t.supplier_id AND k.days >= t.days GROUP BY 1, 2),
curve AS (SELECT a.supplier_id, a.days, a.at_risk, a.arrived, product(1 - b.arrived / b.at_risk) AS open_share
          FROM counts a JOIN counts b ON b.supplier_id = a.supplier_id AND b.days <= a.days GROUP BY ALL)
SELECT *, min(days) FILTER (WHERE open_share <= 0.5 + 1e-9) OVER (PARTITION BY supplier_id) AS median_days FROM curve
"""

ORDER_SCHEDULE_RUN_SQL = "WITH " + _DEMAND + """
, rates AS (SELECT store_id, product_id, avg(demand) AS d, stddev_samp(demand) AS s FROM dem GROUP BY ALL),
stock AS (SELECT store_id, product_id, arg_max_null(closing_stock, date) AS on_hand FROM fact_inventory GROUP BY ALL),
due AS (SELECT o.store_id, o.product_id, sum(o.quantity_ordered) AS units FROM fact_orders o LEFT JOIN fact_supplier_deliveries v USING (order_id)
        WHERE v.quantity_received IS NULL GROUP BY ALL),
known AS (
  SELECT r.store_id, r.product_id, k.on_hand, coalesce(due.units, 0)::BIGINT AS on_order, r.d,
         r.d * u.base_lead_time_days + 1.6448536269514722 * r.s * sqrt(u.base_lead_time_days) AS reorder_point,
         sqrt(2 * 365 * r.d * 500 / nullif(0.15 * p.cost_price::DOUBLE, 0)) AS order_qty
  FROM rates r JOIN stock k USING (store_id, product_id) JOIN dim_product p USING (product_id)
  JOIN dim_supplier u ON u.supplier_id = p.primary_supplier_id LEFT JOIN due USING (store_id, product_id))
SELECT store_id, product_id, on_hand, on_order, reorder_point, order_qty,
       CASE WHEN (on_hand + on_order - reorder_point) / nullif(d, 0) < 0 THEN 0 ELSE (on_hand + on_order - reorder_point) / nullif(d, 0) END AS days_until_order
FROM known
"""

STORE_TRANSFERS_SQL = _POLICY + """
, now AS (SELECT store_id, product_id, max(date) AS date, arg_max_null(closing_stock, date) AS closing_stock FROM fact_inventory GROUP BY ALL),
gap AS (SELECT n.store_id, n.product_id, n.closing_stock, e.reorder_point, (SELECT max(date) FROM fact_inventory) - n.date > 7 AS stale
        FROM now n JOIN eoq e USING (store_id, product_id) WHERE e.reorder_point IS NOT NULL AND n.closing_stock IS NOT NULL),
amounts AS (SELECT store_id, product_id, greatest(CASE WHEN stale THEN closing_stock ELSE floor(closing_stock - reorder_point) END, 0)::BIGINT AS spare,
                   greatest(CASE WHEN stale THEN 0 ELSE ceil(reorder_point - closing_stock) END, 0)::BIGINT AS missing FROM gap),
givers AS (SELECT *, sum(spare) OVER (PARTITION BY product_id ORDER BY spare DESC, store_id) AS upto FROM amounts WHERE spare > 0),
takers AS (SELECT *, sum(missing) OVER (PARTITION BY product_id ORDER BY missing DESC, store_id) AS upto FROM amounts WHERE missing > 0)
SELECT g.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       (least(g.upto, t.upto) - greatest(g.upto - g.spare, t.upto - t.missing))::BIGINT AS units
FROM givers g JOIN takers t ON g.product_id = t.product_id AND least(g.upto, t.upto) > greatest(g.upto - g.spare, t.upto - t.missing)
"""

SALES_MART_REFRESH_SQL = _WITH + """
SELECT c.date, c.store_id, p.category, coalesce(sum(c.quantity), 0)::BIGINT AS units, coalesce(sum(c.revenue), 0)::DECIMAL(24,2) AS revenue,
       coalesce(sum(c.profit), 0)::DECIMAL(24,2) AS profit, count(DISTINCT c.loaded_at::DATE) AS arrival_days, max(c.loaded_at::DATE) AS last_arrival
FROM clean c LEFT JOIN dim_product p USING (product_id) GROUP BY ALL
"""
