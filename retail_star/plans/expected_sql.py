"""DuckDB SQL stating what the warehouse queries return.

Each constant is a complete query over the landed tables registered as views
under their own names (``landing_files``, ``customer_feed``, ``product_feed``,
``store_feed``, ``order_feed``, ``order_line_feed``).  The SQL spells the
semantics out the direct way (global windows, correlated logic) and is used by
the tests to check the Spark jobs, which compute the same results without
single-partition steps.
"""

from __future__ import annotations

from retail_star.specs import CUSTOMERS, DIMENSIONS, FEEDS, PRODUCTS, STORES


def _stats_sql(spec) -> str:
    required = [c for c in spec.columns if c not in spec.nullable]
    null_col = " ".join(f"WHEN count(*) - count({c}) > 0 THEN '{c}'" for c in required)
    null_n = " ".join(f"WHEN count(*) - count({c}) > 0 THEN count(*) - count({c})"
                      for c in required)
    return f"""
  SELECT source_file AS file_path, '{spec.feed}' AS feed, count(*) AS row_count,
         CASE {null_col} END AS null_col, CASE {null_n} END AS null_n,
         (SELECT count(*) FROM (SELECT 1 FROM {spec.table} d
             WHERE d.source_file = f.source_file AND d.{spec.key} IS NOT NULL
             GROUP BY d.{spec.key} HAVING count(*) > 1)) AS repeated
  FROM {spec.table} f GROUP BY source_file"""


_FILES = """
files AS (
  SELECT file_path, arrived_at,
         CASE WHEN strpos(file_path, '/') > 0
              THEN regexp_extract(file_path, '([^/]*)/[^/]*$', 1) END AS feed,
         row_number() OVER (ORDER BY arrived_at, file_path) AS file_seq,
         CAST(arrived_at AS DATE) AS effective_date
  FROM landing_files
)"""

_STATS = "stats AS (" + " UNION ALL ".join(_stats_sql(s) for s in FEEDS) + "\n)"

_CATALOG = """
catalog AS (
  SELECT f.file_path, f.arrived_at, f.feed,
         coalesce(f.feed IN ('Customers', 'Products', 'Stores', 'Orders', 'OrderDetails'), false) AS known,
         f.file_seq, f.effective_date,
         coalesce(s.row_count, 0) AS row_count,
         CASE WHEN f.feed = 'OrderDetails' THEN NULL
              WHEN coalesce(s.row_count, 0) = 0 THEN 'non_empty'
              WHEN s.null_col IS NOT NULL THEN 'not_null'
              WHEN s.repeated > 0 THEN 'unique_key' END AS rule,
         s.null_col, s.null_n, s.repeated
  FROM files f LEFT JOIN stats s ON s.file_path = f.file_path AND s.feed = f.feed
),
gate AS (
  SELECT file_path, arrived_at, feed, known, file_seq, effective_date, row_count,
         known AND rule IS NULL AS passed, rule,
         CASE rule WHEN 'not_null' THEN null_col
                   WHEN 'unique_key' THEN CASE feed WHEN 'Customers' THEN 'customerid'
                        WHEN 'Products' THEN 'productid' WHEN 'Stores' THEN 'storeid'
                        WHEN 'Orders' THEN 'orderid' END END AS column_name,
         CASE rule WHEN 'non_empty' THEN 0 WHEN 'not_null' THEN null_n
                   WHEN 'unique_key' THEN repeated END AS violations
  FROM catalog
)"""


def _history_sql(spec, changed_only: bool) -> str:
    name = spec.dimension + ("_chg" if changed_only else "")
    staged = ", ".join(f"r.{c}" for c in spec.staged)
    rows = f"""
{name}_rows AS (
  SELECT {staged}, g.effective_date AS start_date, g.file_seq
  FROM {spec.table} r JOIN gate g ON r.source_file = g.file_path
  WHERE g.feed = '{spec.feed}' AND g.passed
)"""
    source = f"{name}_rows"
    if changed_only:
        same = " AND ".join(
            f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in spec.attributes)
        rows += f""",
{name}_cmp AS (
  SELECT *, lag(file_seq) OVER w IS NULL OR NOT ({same}) AS changed
  FROM {name}_rows WINDOW w AS (PARTITION BY {spec.key} ORDER BY file_seq)
),
{name}_kept AS (SELECT * EXCLUDE (changed) FROM {name}_cmp WHERE changed)"""
        source = f"{name}_kept"
    cols = ", ".join(spec.staged)
    return rows + f""",
{name} AS (
  SELECT row_number() OVER (ORDER BY file_seq, {spec.key}) AS {spec.skey}, {cols},
         coalesce(lead(start_date) OVER (PARTITION BY {spec.key} ORDER BY file_seq),
                  DATE '9999-01-01') = DATE '9999-01-01' AS active,
         start_date,
         coalesce(lead(start_date) OVER (PARTITION BY {spec.key} ORDER BY file_seq),
                  DATE '9999-01-01') AS end_date,
         file_seq
  FROM {source}
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


BASE = [_FILES, _STATS, _CATALOG]
HISTORIES = [_history_sql(s, False) for s in DIMENSIONS]
HISTORIES_CHANGED = [_history_sql(s, True) for s in DIMENSIONS]

_LOADED_FACT = """
od_files AS (
  SELECT file_path, file_seq, staged_seq FROM (
    SELECT file_path, file_seq, feed,
           max(CASE WHEN feed = 'Orders' THEN file_seq END)
               OVER (ORDER BY file_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS staged_seq
    FROM gate WHERE feed = 'OrderDetails' OR (feed = 'Orders' AND passed))
  WHERE feed = 'OrderDetails'
),
staged AS (
  SELECT g.file_seq AS staged_seq, o.* FROM order_feed o JOIN gate g ON o.source_file = g.file_path
  WHERE g.feed = 'Orders' AND g.passed
),
loaded AS (
  SELECT DISTINCT l.source_file AS batch, l.orderid, p.product_skey, c.customer_skey, s.store_skey,
         strftime(o.orderdate, '%Y%m%d') AS date_key, l.quantity, l.price,
         CAST(l.quantity * l.price AS DECIMAL(18,2)) AS total, o.totalprice AS grand_total,
         o.orderdate, p.productname, p.category, s.storename, s.city AS store_city,
         s.state AS store_state
  FROM order_line_feed l
  JOIN od_files od ON l.source_file = od.file_path
  JOIN staged o ON o.staged_seq = od.staged_seq AND o.orderid = l.orderid
  JOIN product_history p ON p.productid = l.productid AND p.file_seq < od.file_seq
  JOIN customer_history c ON c.customerid = o.customerid AND c.file_seq < od.file_seq
  JOIN store_history s ON s.storeid = o.storeid AND s.file_seq < od.file_seq
)"""


_PIT_FACT = """
headers AS (
  SELECT o.orderid, arg_max(o.customerid, g.file_seq) AS customerid,
         arg_max(o.storeid, g.file_seq) AS storeid, arg_max(o.orderdate, g.file_seq) AS orderdate,
         arg_max(o.totalprice, g.file_seq) AS totalprice
  FROM order_feed o JOIN gate g ON o.source_file = g.file_path
  WHERE g.feed = 'Orders' AND g.passed GROUP BY o.orderid
),
lines AS (SELECT DISTINCT orderid, productid, quantity, price FROM order_line_feed),
line_headers AS (SELECT l.*, h.customerid, h.storeid, h.orderdate, h.totalprice
                 FROM lines l JOIN headers h ON h.orderid = l.orderid),
pv AS (SELECT lh.orderid, lh.productid, lh.quantity, lh.price, lh.orderdate,
              coalesce(max(CASE WHEN h.start_date <= lh.orderdate
                                THEN struct_pack(sd := h.start_date, sk := h.product_skey) END).sk,
                       min(struct_pack(sd := h.start_date, sk := h.product_skey)).sk) AS product_skey
       FROM line_headers lh JOIN product_history h ON h.productid = lh.productid
       GROUP BY ALL),
cv AS (SELECT lh.orderid, lh.productid, lh.quantity, lh.price,
              coalesce(max(CASE WHEN h.start_date <= lh.orderdate
                                THEN struct_pack(sd := h.start_date, sk := h.customer_skey) END).sk,
                       min(struct_pack(sd := h.start_date, sk := h.customer_skey)).sk) AS customer_skey
       FROM line_headers lh JOIN customer_history h ON h.customerid = lh.customerid
       GROUP BY ALL),
sv AS (SELECT lh.orderid, lh.productid, lh.quantity, lh.price,
              coalesce(max(CASE WHEN h.start_date <= lh.orderdate
                                THEN struct_pack(sd := h.start_date, sk := h.store_skey) END).sk,
                       min(struct_pack(sd := h.start_date, sk := h.store_skey)).sk) AS store_skey
       FROM line_headers lh JOIN store_history h ON h.storeid = lh.storeid
       GROUP BY ALL),
pit AS (
  SELECT lh.orderid, pv.product_skey, cv.customer_skey, sv.store_skey,
         strftime(lh.orderdate, '%Y%m%d') AS date_key, lh.quantity, lh.price,
         CAST(lh.quantity * lh.price AS DECIMAL(18,2)) AS total, lh.totalprice AS grand_total,
         lh.orderdate, lh.productid, lh.customerid, lh.storeid
  FROM line_headers lh
  JOIN pv ON pv.orderid = lh.orderid AND pv.productid IS NOT DISTINCT FROM lh.productid
         AND pv.quantity IS NOT DISTINCT FROM lh.quantity AND pv.price IS NOT DISTINCT FROM lh.price
  JOIN cv ON cv.orderid = lh.orderid AND cv.productid IS NOT DISTINCT FROM lh.productid
         AND cv.quantity IS NOT DISTINCT FROM lh.quantity AND cv.price IS NOT DISTINCT FROM lh.price
  JOIN sv ON sv.orderid = lh.orderid AND sv.productid IS NOT DISTINCT FROM lh.productid
         AND sv.quantity IS NOT DISTINCT FROM lh.quantity AND sv.price IS NOT DISTINCT FROM lh.price
),
star AS (
  SELECT f.*, p.productname, p.category, p.price AS list_price, c.state AS customer_state,
         s.storename, s.city AS store_city, s.state AS store_state,
         year(f.orderdate) AS year, month(f.orderdate) AS month_num,
         strftime(f.orderdate, '%B') AS month_name, 'Q' || quarter(f.orderdate) AS quarter,
         strftime(f.orderdate, '%A') AS day_name
  FROM pit f JOIN product_history p ON p.product_skey = f.product_skey
  JOIN customer_history c ON c.customer_skey = f.customer_skey
  JOIN store_history s ON s.store_skey = f.store_skey
)"""

_LOADED_STAR = """
lstar AS (
  SELECT *, year(orderdate) AS year, month(orderdate) AS month_num,
         strftime(orderdate, '%B') AS month_name, 'Q' || quarter(orderdate) AS quarter
  FROM loaded
)"""

_GATE = _with(*BASE)
_HIST = _with(*BASE, *HISTORIES)
_HIST_CHG = _with(*BASE, *HISTORIES_CHANGED)
_LOADED = _with(*BASE, *HISTORIES, _LOADED_FACT, _LOADED_STAR)
_PIT = _with(*BASE, *HISTORIES, _PIT_FACT)


def _hist_select(spec, name) -> str:
    return f"SELECT {spec.skey}, {', '.join(spec.staged)}, active, start_date, end_date FROM {name}"


#: Validation outcome of every file in a known feed folder.
FEED_VALIDATION_GATE = _GATE + """
SELECT file_path, feed, row_count, passed, rule, column_name, violations FROM gate WHERE known"""

CUSTOMER_HISTORY = _HIST + "\n" + _hist_select(CUSTOMERS, "customer_history")
PRODUCT_HISTORY = _HIST + "\n" + _hist_select(PRODUCTS, "product_history")
STORE_HISTORY = _HIST + "\n" + _hist_select(STORES, "store_history")
CUSTOMER_HISTORY_CHANGED_ONLY = _HIST_CHG + "\n" + _hist_select(CUSTOMERS, "customer_history_chg")
PRODUCT_HISTORY_CHANGED_ONLY = _HIST_CHG + "\n" + _hist_select(PRODUCTS, "product_history_chg")
STORE_HISTORY_CHANGED_ONLY = _HIST_CHG + "\n" + _hist_select(STORES, "store_history_chg")

#: Fact rows appended by applying every landed file in arrival order.
LOADED_FACT = _LOADED + """
SELECT batch, orderid, product_skey, customer_skey, store_skey, date_key, quantity, price, total,
       grand_total FROM loaded"""

TOP_PRODUCTS = _LOADED + """
SELECT productname, category, CAST(sum(quantity) AS BIGINT) AS qty_sold FROM lstar
GROUP BY productname, category ORDER BY qty_sold DESC, productname, category LIMIT 10"""

MONTHLY_SALES = _LOADED + """
SELECT month_num, month_name, sum(grand_total) AS monthly_sale FROM lstar WHERE year = 2023
GROUP BY ALL ORDER BY month_num"""

STORE_SALES = _LOADED + """
SELECT storename, sum(grand_total) AS sales_revenue FROM lstar GROUP BY storename"""

QUARTERLY_SALES = _LOADED + """
SELECT quarter, sum(grand_total) AS sales_revenue FROM lstar GROUP BY quarter ORDER BY quarter"""

AVG_GRAND_TOTAL = _LOADED + """
SELECT CAST(sum(grand_total) AS DOUBLE) / count(grand_total) AS avg_sales_revenue FROM lstar"""

AVG_LINE_TOTAL = _LOADED + """
SELECT CAST(sum(total) AS DOUBLE) / nullif(count(orderid), 0) AS avg_sales_revenue FROM lstar"""

STORE_LOCATION_SALES = _LOADED + """
SELECT storename, store_city AS city, store_state AS state, sum(total) AS sales_revenue
FROM lstar GROUP BY ALL ORDER BY sales_revenue DESC"""

STORED_STAR_REPORTS = _LOADED + "\nUNION ALL\n".join(
    f"""
SELECT '{report}' AS report, {name} AS name, {category} AS category, {city} AS city, {state} AS state,
       CAST({value} AS DOUBLE) AS value FROM ({sql[len(_LOADED):]})"""
    for report, sql, name, category, city, state, value in (
        ("top_products", TOP_PRODUCTS, "productname", "category", "NULL", "NULL", "qty_sold"),
        ("monthly_sales", MONTHLY_SALES, "month_name", "NULL", "NULL", "NULL", "monthly_sale"),
        ("store_sales", STORE_SALES, "storename", "NULL", "NULL", "NULL", "sales_revenue"),
        ("quarterly_sales", QUARTERLY_SALES, "quarter", "NULL", "NULL", "NULL", "sales_revenue"),
        ("avg_grand_total", AVG_GRAND_TOTAL, "NULL", "NULL", "NULL", "NULL", "avg_sales_revenue"),
        ("avg_line_total", AVG_LINE_TOTAL, "NULL", "NULL", "NULL", "NULL", "avg_sales_revenue"),
        ("store_location_sales", STORE_LOCATION_SALES, "storename", "NULL", "city", "state", "sales_revenue")))

#: One row per distinct line bound to the versions valid on its order date.
POINT_IN_TIME_FACT = _PIT + """
SELECT orderid, product_skey, customer_skey, store_skey, date_key, quantity, price, total,
       grand_total FROM pit"""

ORDER_LINE_AUDIT = _HIST + """,
ordered AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.orderid, l.productid, l.quantity, l.price
                                 ORDER BY f.arrived_at, f.file_path) AS nth
  FROM order_line_feed l JOIN landing_files f ON f.file_path = l.source_file
),
all_orders AS (
  SELECT o.orderid, bool_or(g.passed) AS passed,
         arg_max(o.customerid, g.file_seq) FILTER (WHERE g.passed) AS customerid,
         arg_max(o.storeid, g.file_seq) FILTER (WHERE g.passed) AS storeid
  FROM order_feed o JOIN gate g ON o.source_file = g.file_path
  WHERE o.orderid IS NOT NULL GROUP BY o.orderid
),
judged AS (
  SELECT l.source_file, l.quantity * l.price AS amount,
         CASE WHEN l.nth > 1 THEN 'repeated'
              WHEN o.orderid IS NULL THEN 'no_order'
              WHEN NOT o.passed THEN 'order_rejected'
              WHEN NOT EXISTS (SELECT 1 FROM product_history h WHERE h.productid = l.productid) THEN 'unknown_product'
              WHEN NOT EXISTS (SELECT 1 FROM customer_history h WHERE h.customerid = o.customerid) THEN 'unknown_customer'
              WHEN NOT EXISTS (SELECT 1 FROM store_history h WHERE h.storeid = o.storeid) THEN 'unknown_store'
              ELSE 'loaded' END AS outcome
  FROM ordered l LEFT JOIN all_orders o ON o.orderid = l.orderid
)
SELECT source_file, outcome, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM judged GROUP BY source_file, outcome"""


def _sound_sql(spec) -> str:
    filled = " AND ".join(f"{c} IS NOT NULL" for c in spec.columns if c not in spec.nullable)
    return f"""
sound_{spec.table} AS (
  SELECT * FROM (SELECT DISTINCT * FROM {spec.table} WHERE {filled})
  QUALIFY count(*) OVER (PARTITION BY source_file, {spec.key}) = 1
)"""


def _on_sound_rows(query: str) -> str:
    """``query`` with every validated feed replaced by its sound rows."""
    validated = [s for s in FEEDS if s.validated]
    for spec in validated:
        query = query.replace(spec.table, f"sound_{spec.table}")
    return _with(*[_sound_sql(s) for s in validated]) + "," + query.removeprefix("WITH ")


SALVAGED_FACT = _on_sound_rows(POINT_IN_TIME_FACT)


def _release_sql(year: int, quarter: int) -> str:
    """Monthly sales in the point-in-time fact of the files that arrived by the end of a quarter."""
    query = _PIT + f"""
SELECT '{year}-Q{quarter}' AS release, strftime(orderdate, '%Y-%m') AS year_month, count(DISTINCT orderid) AS orders,
       count(*) AS lines, CAST(sum(total) AS DECIMAL(28,2)) AS revenue
FROM pit WHERE EXISTS (SELECT 1 FROM landing_files WHERE year(arrived_at) = {year} AND quarter(arrived_at) = {quarter})
GROUP BY ALL"""
    known = f"known_files AS (SELECT * FROM landing_files WHERE (year(arrived_at), quarter(arrived_at)) <= ({year}, {quarter}))"
    feeds = []
    for spec in FEEDS:
        query = query.replace(spec.table, f"known_{spec.table}")
        feeds.append(f"known_{spec.table} AS (SELECT * FROM {spec.table} WHERE source_file IN (SELECT file_path FROM known_files))")
    query = query.replace("landing_files", "known_files")
    return "(" + _with(known, *feeds) + "," + query.removeprefix("WITH ") + ")"


#: Monthly sales as known at the end of each quarter from 2021 to the middle of 2025.
STAR_RELEASES = "\nUNION ALL\n".join(
    _release_sql(year, quarter) for year in range(2021, 2026) for quarter in range(1, 5) if (year, quarter) <= (2025, 2))

MONTHLY_REVENUE = _PIT + """
SELECT month_num, month_name, sum(total) AS revenue FROM star WHERE year = 2023
GROUP BY ALL ORDER BY month_num"""

STORE_RANKING = _PIT + """
SELECT storename, revenue, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT storename, sum(total) AS revenue FROM star GROUP BY storename)"""

BEST_QUARTER = _PIT + """
SELECT quarter, revenue, coalesce(revenue = max(revenue) OVER (), false) AS is_best
FROM (SELECT quarter, sum(total) AS revenue FROM star WHERE year = 2023 GROUP BY quarter)"""

AVERAGE_ORDER_VALUE = _PIT + """
SELECT sum(total) AS revenue, count(DISTINCT orderid) AS orders,
       CAST(sum(total) AS DOUBLE) / nullif(count(DISTINCT orderid), 0) AS aov FROM star"""

AOV_TREND = _PIT + """
SELECT year, month_num, revenue, orders, aov,
       (aov - lag(aov) OVER w) / lag(aov) OVER w AS pct_change,
       coalesce(abs((aov - lag(aov) OVER w) / lag(aov) OVER w) >= 0.1, false) AS significant
FROM (SELECT year, month_num, sum(total) AS revenue, count(DISTINCT orderid) AS orders,
             CAST(sum(total) AS DOUBLE) / count(DISTINCT orderid) AS aov
      FROM star GROUP BY year, month_num)
WINDOW w AS (ORDER BY year, month_num)"""

LOCATION_REVENUE = _PIT + """
SELECT 'state' AS level, store_state AS state, NULL AS city, sum(total) AS revenue
FROM star GROUP BY store_state
UNION ALL
SELECT 'city', store_state, store_city, sum(total) FROM star GROUP BY store_state, store_city"""

CATEGORY_MONTHLY_REVENUE = _PIT + """
SELECT year, month_num, category, sum(total) AS revenue FROM star GROUP BY ALL"""

CUSTOMER_STATE_REVENUE = _PIT + """
SELECT customer_state AS state, sum(total) AS revenue, count(DISTINCT customerid) AS customers
FROM star GROUP BY customer_state"""

TOP_CUSTOMERS = _PIT + """
SELECT customerid, sum(total) AS revenue, count(DISTINCT orderid) AS orders FROM star
GROUP BY customerid ORDER BY revenue DESC NULLS LAST, customerid LIMIT 100"""

STORE_MONTH_OVER_MONTH = _PIT + """,
per AS (SELECT storeid, year, month_num, sum(total) AS revenue, year * 12 + month_num - 1 AS m
        FROM star GROUP BY storeid, year, month_num)
SELECT a.storeid, a.year, a.month_num, a.revenue, b.revenue AS prev_revenue,
       a.revenue - b.revenue AS change
FROM per a LEFT JOIN per b ON a.storeid = b.storeid AND b.m = a.m - 1"""

WEEKDAY_REVENUE = _PIT + """
SELECT day_name, sum(total) AS revenue, count(*) AS lines FROM star GROUP BY day_name"""

REVENUE_YTD_RUNNING = _PIT + """
SELECT year, month_num, revenue,
       sum(revenue) OVER (PARTITION BY year ORDER BY month_num) AS ytd_revenue
FROM (SELECT year, month_num, sum(total) AS revenue FROM star GROUP BY year, month_num)"""

REPEAT_PURCHASE_RATE = _PIT + """
SELECT year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rate
FROM (SELECT year, customerid, count(DISTINCT orderid) AS n FROM star GROUP BY year, customerid)
GROUP BY year"""

STORE_CATEGORY_MIX = _PIT + """
SELECT storeid, category, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY storeid) AS DOUBLE), 0) AS share
FROM (SELECT storeid, category, sum(total) AS revenue FROM star GROUP BY storeid, category)"""

LINE_PRICE_DEVIATION = _PIT + """
SELECT DISTINCT orderid, productid, price AS line_price, list_price,
       price - list_price AS deviation
FROM star WHERE price IS NOT NULL AND list_price IS NOT NULL AND price <> list_price"""

CUSTOMER_COHORTS = _PIT + """,
act AS (SELECT DISTINCT customerid, date_trunc('month', orderdate) AS m FROM star),
first AS (SELECT customerid, min(m) AS c FROM act GROUP BY customerid)
SELECT strftime(f.c, '%Y-%m') AS cohort,
       CAST((year(a.m) * 12 + month(a.m)) - (year(f.c) * 12 + month(f.c)) AS INTEGER) AS month_offset,
       count(*) AS active_customers,
       (SELECT count(*) FROM first f2 WHERE f2.c = f.c) AS cohort_size
FROM act a JOIN first f USING (customerid) GROUP BY f.c, a.m"""

UNSOLD_PRODUCTS = _PIT + """
SELECT productid, product_skey, productname, category, price FROM product_history
WHERE active AND productid NOT IN (SELECT productid FROM star WHERE productid IS NOT NULL)"""

CURRENT_PRODUCTS = _HIST + """
SELECT productid, product_skey, productname, category, description, price, start_date
FROM product_history WHERE active"""

DATE_DIMENSION = """
SELECT strftime(d, '%Y%m%d') AS date_key, strftime(d, '%Y-%m-%d') AS full_date,
       strftime(d, '%A') AS day_name, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week_of_month, strftime(d, '%B') AS month_name,
       CAST(month(d) AS INTEGER) AS month_num, 'Q' || quarter(d) AS quarter,
       CAST(year(d) AS INTEGER) AS year
FROM (SELECT CAST(unnest(generate_series(min(orderdate), max(orderdate), INTERVAL 1 DAY)) AS DATE) AS d
      FROM order_feed)"""

LANDING_FILE_ROUTING = _with(_FILES) + """
SELECT file_path, arrived_at, feed,
       coalesce(feed IN ('Customers', 'Products', 'Stores', 'Orders', 'OrderDetails'), false) AS known
FROM files"""

STAGE_ORDERS = """
SELECT DISTINCT orderid, orderdate, strftime(orderdate, '%Y%m%d') AS date_key
FROM order_feed WHERE orderid IS NOT NULL"""

STAGE_ORDER_LINES = """
SELECT l.orderid, l.productid, o.customerid, o.storeid, l.quantity, l.price,
       CAST(l.quantity * l.price AS DECIMAL(18,2)) AS total, o.totalprice AS grand_total
FROM order_line_feed l JOIN order_feed o ON o.orderid = l.orderid"""

LATEST_FILE_LANDING = _GATE + """
SELECT o.orderid, o.customerid, o.storeid, o.orderdate, o.totalprice, o.lastmodified, o.source_file
FROM order_feed o
WHERE o.source_file = (SELECT file_path FROM gate WHERE feed = 'Orders' AND passed
                       ORDER BY file_seq DESC LIMIT 1)"""

DQ_NON_EMPTY = _GATE + """
SELECT file_path, feed, row_count, row_count = 0 AS empty FROM gate WHERE known"""

QUARANTINE_REJECTED_ROWS = _GATE + """
SELECT file_path, feed, rule, row_count AS quarantined_rows FROM gate
WHERE known AND NOT passed AND row_count > 0"""

ORDER_ARRIVAL_LAG = _GATE + """
SELECT CAST(lag_days AS INTEGER) AS lag_days, count(*) AS orders FROM (
  SELECT o.orderid, arg_min(date_diff('day', o.orderdate, g.effective_date), g.file_seq) AS lag_days
  FROM order_feed o JOIN gate g ON o.source_file = g.file_path
  WHERE g.feed = 'Orders' AND g.passed GROUP BY o.orderid)
GROUP BY lag_days"""

HEADER_LINE_MISMATCH = _PIT + """,
lt AS (SELECT orderid, sum(CAST(quantity * price AS DECIMAL(18,2))) AS lines_total
       FROM lines GROUP BY orderid)
SELECT h.orderid, h.totalprice, lt.lines_total, h.totalprice - lt.lines_total AS difference
FROM headers h JOIN lt ON lt.orderid = h.orderid
WHERE lt.lines_total IS NULL OR h.totalprice <> lt.lines_total"""

LINES_BEFORE_ORDER = _GATE + """,
first_header AS (
  SELECT o.orderid, min(g.arrived_at) AS first_header_at
  FROM order_feed o JOIN gate g ON o.source_file = g.file_path
  WHERE g.feed = 'Orders' AND g.passed GROUP BY o.orderid)
SELECT DISTINCT g.file_path, l.orderid, g.arrived_at AS line_arrived_at, fh.first_header_at
FROM order_line_feed l JOIN gate g ON l.source_file = g.file_path AND g.feed = 'OrderDetails'
LEFT JOIN first_header fh ON fh.orderid = l.orderid
WHERE l.orderid IS NOT NULL AND (fh.first_header_at IS NULL OR fh.first_header_at > g.arrived_at)"""

CUSTOMER_SNAPSHOT_AS_OF = _HIST + """
SELECT customerid, customer_skey, firstname, lastname, email, address, city, state, zipcode
FROM customer_history WHERE start_date <= DATE '2023-01-01'
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY start_date DESC, customer_skey DESC) = 1"""

PRODUCT_PRICE_CHANGES = _HIST + """
SELECT productid, product_skey, start_date, old_price, price AS new_price FROM (
  SELECT *, lag(price) OVER w AS old_price, lag(product_skey) OVER w AS prev_skey
  FROM product_history WINDOW w AS (PARTITION BY productid ORDER BY product_skey))
WHERE prev_skey IS NOT NULL AND old_price IS DISTINCT FROM price"""

MONTHLY_NEW_CUSTOMERS = _HIST + """
SELECT strftime(first_start, '%Y-%m') AS year_month, count(*) AS new_customers
FROM (SELECT customerid, min(start_date) AS first_start FROM customer_history GROUP BY customerid)
GROUP BY ALL"""

DQ_FOREIGN_KEYS = _GATE + """,
pf AS (SELECT file_path, feed FROM gate WHERE passed),
ok_orders AS (SELECT DISTINCT orderid FROM order_feed o JOIN pf ON o.source_file = pf.file_path AND pf.feed = 'Orders'),
ok_products AS (SELECT DISTINCT productid FROM product_feed p JOIN pf ON p.source_file = pf.file_path AND pf.feed = 'Products'),
ok_customers AS (SELECT DISTINCT customerid FROM customer_feed c JOIN pf ON c.source_file = pf.file_path AND pf.feed = 'Customers'),
ok_stores AS (SELECT DISTINCT storeid FROM store_feed s JOIN pf ON s.source_file = pf.file_path AND pf.feed = 'Stores'),
po AS (SELECT o.* FROM order_feed o JOIN pf ON o.source_file = pf.file_path AND pf.feed = 'Orders')
SELECT DISTINCT 'line_order' AS check_name, orderid, orderid AS missing_id FROM order_line_feed
WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM ok_orders)
UNION
SELECT DISTINCT 'line_product', orderid, productid FROM order_line_feed
WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM ok_products)
UNION
SELECT DISTINCT 'order_customer', orderid, customerid FROM po
WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM ok_customers)
UNION
SELECT DISTINCT 'order_store', orderid, storeid FROM po
WHERE storeid IS NOT NULL AND storeid NOT IN (SELECT storeid FROM ok_stores)"""

DQ_COMPOSITE_KEY = """
SELECT source_file, orderid, productid, count(*) AS occurrences, count(DISTINCT quantity) AS quantities
FROM order_line_feed WHERE orderid IS NOT NULL AND productid IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

EXACT_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{s.feed}' AS feed, source_file, sum(n - 1) AS surplus_rows FROM (
  SELECT source_file, count(*) AS n FROM {s.table} GROUP BY source_file, {', '.join(s.columns)})
GROUP BY source_file HAVING sum(n - 1) > 0""" for s in FEEDS)

DQ_UNIQUE_KEY = _GATE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT g.file_path, g.feed, d.{s.key} AS key_value, count(*) AS occurrences
FROM {s.table} d JOIN gate g ON g.file_path = d.source_file AND g.feed = '{s.feed}'
WHERE d.{s.key} IS NOT NULL GROUP BY ALL HAVING count(*) > 1""" for s in FEEDS if s.validated)

DQ_NOT_NULL = _GATE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT g.file_path, g.feed, '{c}' AS column_name, count(*) - count(d.{c}) AS null_count,
       {'true' if c in s.nullable else 'false'} AS allowed
FROM {s.table} d JOIN gate g ON g.file_path = d.source_file AND g.feed = '{s.feed}'
GROUP BY g.file_path, g.feed HAVING count(*) - count(d.{c}) > 0""" for s in FEEDS for c in s.columns)

DQ_TYPE_LENGTH = "\nUNION ALL\n".join(
    f"""SELECT '{s.feed}' AS feed, source_file, {s.key} AS key_value, '{c}' AS column_name,
       CAST(length({c}) AS INTEGER) AS value_length FROM {s.table} WHERE length({c}) > {n}"""
    for s in FEEDS for c, n in s.lengths.items())

APPROX_DISTINCT_CUSTOMERS_EXACT = _GATE + """
SELECT o.storeid, strftime(o.orderdate, '%Y-%m') AS year_month,
       CAST(count(DISTINCT o.customerid) AS DOUBLE) AS customers_est
FROM order_feed o JOIN gate g ON o.source_file = g.file_path
WHERE g.feed = 'Orders' AND g.passed GROUP BY ALL"""

BASKET_PAIRS = _PIT + """,
op AS (SELECT DISTINCT orderid, productid FROM star)
SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS orders
FROM op a JOIN op b ON a.orderid = b.orderid AND a.productid < b.productid
GROUP BY ALL ORDER BY orders DESC, product_a, product_b LIMIT 100"""

LATE_REVENUE_SHARE = _PIT + """,
arrivals AS (
  SELECT l.orderid, l.productid, l.quantity, l.price, min(g.arrived_at) AS arrived_at
  FROM order_line_feed l JOIN gate g ON l.source_file = g.file_path AND g.feed = 'OrderDetails'
  GROUP BY ALL)
SELECT year, month_num, sum(total) AS revenue,
       coalesce(sum(total) FILTER (WHERE CAST(a.arrived_at AS DATE) > last_day(s.orderdate)), 0) AS late_revenue,
       CAST(coalesce(sum(total) FILTER (WHERE CAST(a.arrived_at AS DATE) > last_day(s.orderdate)), 0) AS DOUBLE)
         / nullif(CAST(sum(total) AS DOUBLE), 0) AS late_share
FROM star s LEFT JOIN arrivals a ON a.orderid = s.orderid
  AND a.productid IS NOT DISTINCT FROM s.productid AND a.quantity IS NOT DISTINCT FROM s.quantity
  AND a.price IS NOT DISTINCT FROM s.price
GROUP BY year, month_num"""

STREAM_STORE_DAILY_REVENUE = _PIT + """
SELECT h.storeid, h.orderdate, sum(CAST(l.quantity * l.price AS DECIMAL(18,2))) AS revenue,
       count(*) AS lines
FROM lines l JOIN headers h ON h.orderid = l.orderid GROUP BY ALL"""

FILE_ARRIVAL_MONITOR = _with(_FILES) + """
SELECT feed, date_trunc('hour', arrived_at) AS window_start, count(*) AS files
FROM files GROUP BY ALL"""

def _bootstrap_dim(spec) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in spec.staged)
    cols = ", ".join(f"d.{c}" for c in spec.staged)
    return f"""
{spec.dimension} AS (
  SELECT row_number() OVER (ORDER BY {order}) AS {spec.skey}, * FROM (
    SELECT DISTINCT {cols} FROM {spec.table} d JOIN boot b
      ON d.source_file = b.file_path AND b.feed = '{spec.feed}'))"""


#: First star built from every file before 2021-02-01, without validation.
BOOTSTRAP_FACT = _with(_FILES, """
boot AS (SELECT file_path, feed FROM files
         WHERE feed IN ('Customers', 'Products', 'Stores', 'Orders', 'OrderDetails')
           AND arrived_at < TIMESTAMP '2021-02-01 00:00:00')""",
    *[_bootstrap_dim(s) for s in DIMENSIONS]) + """
SELECT DISTINCT l.orderid, p.product_skey, c.customer_skey, s.store_skey,
       strftime(o.orderdate, '%Y%m%d') AS date_key, l.quantity, l.price,
       CAST(l.quantity * l.price AS DECIMAL(18,2)) AS total, o.totalprice AS grand_total
FROM order_line_feed l JOIN boot bl ON l.source_file = bl.file_path AND bl.feed = 'OrderDetails'
JOIN order_feed o ON o.orderid = l.orderid
JOIN boot bo ON o.source_file = bo.file_path AND bo.feed = 'Orders'
JOIN product_history p ON p.productid = l.productid
JOIN customer_history c ON c.customerid = o.customerid
JOIN store_history s ON s.storeid = o.storeid"""

#: The landed order rows, as loading the Orders CSV files must reproduce them.
ORDER_FEED_ROWS = """
SELECT orderid, customerid, storeid, orderdate, totalprice, lastmodified, source_file FROM order_feed"""


def _content_sql(spec, ignore=()) -> str:
    cols = ", ".join(f"{c} := {c}" for c in spec.columns if c not in ignore)
    return f"""
  SELECT '{spec.table}' AS t, source_file, count(*) AS n,
         string_agg(r, chr(10) ORDER BY r) AS content
  FROM (SELECT source_file, CAST(to_json(struct_pack({cols})) AS VARCHAR) AS r FROM {spec.table})
  GROUP BY source_file"""


def _resent_sql(ignore=()) -> str:
    content = " UNION ALL ".join(_content_sql(s, ignore) for s in FEEDS)
    return _with(_FILES, "content AS (" + content + ")", """
fc AS (SELECT f.file_path, f.feed AS folder, f.file_seq, c.t, c.content
       FROM files f JOIN content c ON c.source_file = f.file_path)""") + """
SELECT file_path, original_path FROM (
  SELECT a.file_path,
         (SELECT b.file_path FROM fc b WHERE b.folder = a.folder AND b.t = a.t
            AND b.content = a.content AND b.file_seq < a.file_seq
          ORDER BY b.file_seq LIMIT 1) AS original_path
  FROM fc a) WHERE original_path IS NOT NULL"""


#: Files whose rows repeat an earlier file of the same folder exactly.
RESENT_FILES = _resent_sql()

#: The same, comparing rows without their lastmodified stamps.
RESENT_FILES_IGNORING_LASTMODIFIED = _resent_sql(("lastmodified",))


#: Files received and rejected per feed and arrival month.
FEED_REJECTION_SUMMARY = _GATE + """
SELECT feed, strftime(arrived_at, '%Y-%m') AS year_month, count(*) AS files,
       count(*) FILTER (WHERE NOT passed) AS rejected,
       count(*) FILTER (WHERE rule = 'non_empty') AS empty_files,
       count(*) FILTER (WHERE rule = 'not_null') AS null_files,
       count(*) FILTER (WHERE rule = 'unique_key') AS duplicate_key_files,
       coalesce(sum(row_count) FILTER (WHERE NOT passed), 0) AS rows_rejected
FROM gate WHERE known GROUP BY ALL"""


def _churn_sql(spec, name) -> str:
    return f"""
SELECT '{name}' AS dimension, v.ym AS year_month, v.n AS versions, coalesce(c.n, 0) AS changes,
       v.n - coalesce(c.n, 0) AS unchanged_resends
FROM (SELECT strftime(start_date, '%Y-%m') AS ym, count(*) AS n FROM {spec.dimension} GROUP BY 1) v
LEFT JOIN (SELECT strftime(start_date, '%Y-%m') AS ym, count(*) AS n FROM {spec.dimension}_chg
           GROUP BY 1) c ON c.ym = v.ym"""


#: Versions written per dimension and month against the real changes among them.
DIMENSION_VERSION_CHURN = _with(*BASE, *HISTORIES, *HISTORIES_CHANGED) + "\nUNION ALL\n".join(
    _churn_sql(s, n) for s, n in ((CUSTOMERS, "customer"), (PRODUCTS, "product"), (STORES, "store")))


#: Queries that read the gate-checked feeds, keyed by the name they are registered under.
BY_NAME = {
    "feed_validation_gate": FEED_VALIDATION_GATE,
    "customer_history": CUSTOMER_HISTORY,
    "product_history": PRODUCT_HISTORY,
    "store_history": STORE_HISTORY,
    "customer_history_changed_only": CUSTOMER_HISTORY_CHANGED_ONLY,
    "product_history_changed_only": PRODUCT_HISTORY_CHANGED_ONLY,
    "store_history_changed_only": STORE_HISTORY_CHANGED_ONLY,
    "feed_file_apply": LOADED_FACT,
    "order_line_audit": ORDER_LINE_AUDIT,
    "salvage_rejected_files": SALVAGED_FACT,
    "star_releases": STAR_RELEASES,
    "top_products": TOP_PRODUCTS,
    "monthly_sales": MONTHLY_SALES,
    "store_sales": STORE_SALES,
    "quarterly_sales": QUARTERLY_SALES,
    "avg_grand_total": AVG_GRAND_TOTAL,
    "avg_line_total": AVG_LINE_TOTAL,
    "store_location_sales": STORE_LOCATION_SALES,
    "fact_load_point_in_time": POINT_IN_TIME_FACT,
    "stored_star_reports": STORED_STAR_REPORTS,
    "monthly_revenue": MONTHLY_REVENUE,
    "store_ranking": STORE_RANKING,
    "best_quarter": BEST_QUARTER,
    "average_order_value": AVERAGE_ORDER_VALUE,
    "aov_trend": AOV_TREND,
    "location_revenue": LOCATION_REVENUE,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE,
    "customer_state_revenue": CUSTOMER_STATE_REVENUE,
    "top_customers": TOP_CUSTOMERS,
    "store_month_over_month": STORE_MONTH_OVER_MONTH,
    "weekday_revenue": WEEKDAY_REVENUE,
    "revenue_ytd_running": REVENUE_YTD_RUNNING,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE,
    "store_category_mix": STORE_CATEGORY_MIX,
    "line_price_deviation": LINE_PRICE_DEVIATION,
    "customer_cohorts": CUSTOMER_COHORTS,
    "unsold_products": UNSOLD_PRODUCTS,
    "current_products": CURRENT_PRODUCTS,
    "date_dimension": DATE_DIMENSION,
    "landing_file_routing": LANDING_FILE_ROUTING,
    "stage_orders": STAGE_ORDERS,
    "stage_order_lines": STAGE_ORDER_LINES,
    "latest_file_landing": LATEST_FILE_LANDING,
    "dq_non_empty": DQ_NON_EMPTY,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS,
    "order_arrival_lag": ORDER_ARRIVAL_LAG,
    "header_line_mismatch": HEADER_LINE_MISMATCH,
    "lines_before_order": LINES_BEFORE_ORDER,
    "customer_snapshot_as_of": CUSTOMER_SNAPSHOT_AS_OF,
    "product_price_changes": PRODUCT_PRICE_CHANGES,
    "monthly_new_customers": MONTHLY_NEW_CUSTOMERS,
    "dq_foreign_keys": DQ_FOREIGN_KEYS,
    "dq_composite_key": DQ_COMPOSITE_KEY,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "dq_unique_key": DQ_UNIQUE_KEY,
    "dq_not_null": DQ_NOT_NULL,
    "dq_type_length": DQ_TYPE_LENGTH,
    "basket_pairs": BASKET_PAIRS,
    "late_revenue_share": LATE_REVENUE_SHARE,
    "file_arrival_monitor": FILE_ARRIVAL_MONITOR,
    "star_bootstrap": BOOTSTRAP_FACT,
    "resent_files": RESENT_FILES,
    "resent_files_ignoring_lastmodified": RESENT_FILES_IGNORING_LASTMODIFIED,
    "feed_rejection_summary": FEED_REJECTION_SUMMARY,
    "dimension_version_churn": DIMENSION_VERSION_CHURN,
}
