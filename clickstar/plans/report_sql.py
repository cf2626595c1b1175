"""SQL statements of what the reports return, written for DuckDB over the same tables.

Each constant states independently, in plain SQL, what one report returns.
The tables are visible as views named ``shop_events``, ``event_lines`` and
``load_runs``. Times are taken in UTC via ``AT TIME ZONE 'UTC'``; money is
summed as DECIMAL; half-up rounding uses integer arithmetic, like the
library. The test suite runs each constant and compares it with the Spark
result.
"""

from __future__ import annotations

# Clean rows of the January 2024 export: copies once, required fields
# present, price not NaN, UTC time inside January 2024.
CLEAN_JANUARY_2024 = """
WITH raw AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
         user_id, user_session
  FROM shop_events WHERE source_file = '2024-Jan.csv'
), dedup AS (SELECT DISTINCT * FROM raw),
clean AS (
  SELECT *, event_time AT TIME ZONE 'UTC' AS ts,
         CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d,
         CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS h,
         CAST(round(price * 100) AS BIGINT) AS cents,
         string_split(category_code, '.')[1] AS category_level_1,
         string_split(category_code, '.')[2] AS category_level_2,
         string_split(category_code, '.')[3] AS category_level_3,
         string_split(category_code, '.')[4] AS category_level_4
  FROM dedup
  WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
    AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL
    AND NOT isnan(price) AND user_id IS NOT NULL AND user_session IS NOT NULL
    AND event_time AT TIME ZONE 'UTC' >= TIMESTAMP '2024-01-01'
    AND event_time AT TIME ZONE 'UTC' < TIMESTAMP '2024-02-01'
)
"""

# Clean rows of every export, each against the month its file name gives.
CLEAN_ALL_MONTHS = """
WITH raw AS (
  SELECT *, CAST(substr(source_file, 1, 4) AS INTEGER) AS fy,
         CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                            substr(source_file, 6, 3)) AS INTEGER) AS fm
  FROM shop_events
), dedup AS (SELECT DISTINCT * FROM raw),
clean AS (
  SELECT *, event_time AT TIME ZONE 'UTC' AS ts,
         CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d,
         CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS h,
         CAST(round(price * 100) AS BIGINT) AS cents
  FROM dedup
  WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
    AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL
    AND NOT isnan(price) AND user_id IS NOT NULL AND user_session IS NOT NULL
    AND year(event_time AT TIME ZONE 'UTC') = fy AND month(event_time AT TIME ZONE 'UTC') = fm
)
"""


def _pct(num: str, den: str) -> str:
    """SQL for 100 * num / den rounded half up to 2 places (non-negative counts)."""
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((2 * 10000 * ({num}) + ({den})) // (2 * ({den})) AS DOUBLE) / 100 END")


FACT_SUMMARY = CLEAN_JANUARY_2024 + f"""
, f AS (
  SELECT product_id,
         CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS "view",
         CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase,
         CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0)
              AS DOUBLE) AS total_revenue
  FROM clean GROUP BY product_id
)
SELECT product_id, "view", cart, purchase, "view" + cart + purchase AS total_events,
       {_pct('purchase', '"view" + cart')} AS purchase_conversion, total_revenue
FROM f
"""

PRODUCT_FUNNEL = CLEAN_JANUARY_2024 + """
SELECT product_id,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS "view",
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase
FROM clean GROUP BY product_id
"""

PRODUCT_CONVERSION = CLEAN_JANUARY_2024 + f"""
, f AS (
  SELECT product_id,
         CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS "view",
         CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase
  FROM clean GROUP BY product_id
)
SELECT product_id, "view", cart, purchase, "view" + cart + purchase AS total_events,
       {_pct('purchase', '"view" + cart')} AS purchase_conversion
FROM f
"""

PRODUCT_REVENUE = CLEAN_JANUARY_2024 + """
SELECT product_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM clean WHERE event_type = 'purchase' GROUP BY product_id
"""

PRODUCT_EVENT_COUNTS = CLEAN_JANUARY_2024 + """
SELECT product_id, event_type, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY 1, 2
"""

DEDUP_EVENTS = """
SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM shop_events WHERE source_file = '2024-Jan.csv'
"""

DROP_INCOMPLETE_EVENTS = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events
WHERE source_file = '2024-Jan.csv' AND event_time IS NOT NULL AND product_id IS NOT NULL
  AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL AND user_session IS NOT NULL
"""

FILTER_EVENT_MONTH = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events
WHERE source_file = '2024-Jan.csv' AND month(event_time AT TIME ZONE 'UTC') = 1
"""

SPLIT_CATEGORY_LEVELS = """
SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
       string_split(category_code, '.')[1] AS category_level_1,
       string_split(category_code, '.')[2] AS category_level_2,
       string_split(category_code, '.')[3] AS category_level_3,
       string_split(category_code, '.')[4] AS category_level_4
FROM shop_events WHERE source_file = '2024-Jan.csv'
"""

CLEAN_EVENTS = CLEAN_ALL_MONTHS + """
SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
       string_split(category_code, '.')[1] AS category_level_1,
       string_split(category_code, '.')[2] AS category_level_2,
       string_split(category_code, '.')[3] AS category_level_3,
       string_split(category_code, '.')[4] AS category_level_4,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day
FROM clean
"""

PURCHASE_EVENTS = CLEAN_JANUARY_2024 + """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM clean WHERE event_type = 'purchase'
"""

DIM_DATE = CLEAN_JANUARY_2024 + """
SELECT DISTINCT d AS date_id, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       dayname(d) AS day_name
FROM clean
"""

DIM_TIME = CLEAN_JANUARY_2024 + """
SELECT DISTINCT h AS hour, lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS hour_label,
       h BETWEEN 6 AND 11 AS is_morning, h BETWEEN 12 AND 17 AS is_afternoon,
       h BETWEEN 18 AND 21 AS is_evening, (h >= 22 OR h <= 5) AS is_night,
       CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN h BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS hour_group
FROM clean
"""

DIM_CATEGORY = CLEAN_JANUARY_2024 + """
SELECT DISTINCT category_id, category_level_1, category_level_2, category_level_3, category_level_4
FROM clean
"""

PRODUCT_AVG_PRICE = CLEAN_JANUARY_2024 + """
, p AS (SELECT DISTINCT product_id, category_id, brand, cents FROM clean),
g AS (SELECT product_id, category_id, brand, sum(cents) AS s, count(*) AS n FROM p GROUP BY 1, 2, 3)
SELECT product_id, category_id, brand,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS price
FROM g
"""

DIM_PRODUCT = CLEAN_JANUARY_2024 + """
, p AS (SELECT DISTINCT product_id, category_id, brand, cents FROM clean),
g AS (SELECT product_id, category_id, brand, sum(cents) AS s, count(*) AS n FROM p GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, category_id ORDER BY brand) AS rn FROM g)
SELECT product_id, category_id, brand,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS price
FROM r WHERE rn = 1
"""

LOOKUP_PRODUCT = "SELECT * FROM (" + DIM_PRODUCT + ") WHERE product_id = '1000013'"

PRODUCT_PRICE_LIST = CLEAN_JANUARY_2024 + """
SELECT DISTINCT product_id, brand, category_id, price AS price_current FROM clean
"""

FACT_EVENTS_NO_ID = CLEAN_JANUARY_2024 + """
SELECT d AS date_id, h AS hour, user_id, user_session, product_id,
       CAST(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'purchase' THEN 3 END AS INTEGER)
         AS event_type_id,
       CASE WHEN event_type = 'purchase' THEN price ELSE 0.0 END AS revenue,
       CAST(1 AS INTEGER) AS quantity
FROM clean
"""

DAILY_REVENUE = CLEAN_JANUARY_2024 + """
SELECT d AS date_id,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS total_revenue
FROM clean GROUP BY d
"""

HOURLY_REVENUE = CLEAN_JANUARY_2024 + """
SELECT h AS hour,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS total_revenue
FROM clean GROUP BY h
"""

DAILY_EVENT_COUNTS = CLEAN_JANUARY_2024 + """
SELECT d AS date_id, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY d
"""

DAILY_REVENUE_FEATURES = CLEAN_JANUARY_2024 + """
SELECT d AS date_id,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS total_revenue,
       CAST(day(d) AS INTEGER) AS day_index, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM clean GROUP BY d
"""

CATEGORY_EVENT_COUNTS = CLEAN_JANUARY_2024 + """
SELECT category_id, event_type, CAST(count(*) AS BIGINT) AS counts FROM clean GROUP BY 1, 2
"""

CATEGORY_VIEW_CART = CLEAN_JANUARY_2024 + """
SELECT category_id,
       CAST(nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS BIGINT) AS "view",
       CAST(nullif(count(*) FILTER (WHERE event_type = 'cart'), 0) AS BIGINT) AS cart
FROM clean GROUP BY category_id
"""

BRAND_EVENT_COUNTS = CLEAN_JANUARY_2024 + """
SELECT brand, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY brand
"""

TOP_BRANDS = CLEAN_JANUARY_2024 + """
, b AS (SELECT brand, count(*) AS n FROM clean GROUP BY brand)
SELECT CAST(row_number() OVER (ORDER BY n DESC, brand) AS INTEGER) AS rank, brand, CAST(n AS BIGINT) AS count
FROM b ORDER BY n DESC, brand LIMIT 20
"""

CATEGORIES_PER_PRODUCT = CLEAN_JANUARY_2024 + """
SELECT product_id, CAST(count(DISTINCT category_id) AS BIGINT) AS count FROM clean GROUP BY product_id
"""

BRAND_ROWS_PER_PRODUCT = CLEAN_JANUARY_2024 + """
SELECT product_id, CAST(count(DISTINCT category_id) AS BIGINT) AS brand_count FROM clean GROUP BY product_id
"""

TOP_PRODUCTS_BY_EVENTS = CLEAN_JANUARY_2024 + """
, p AS (SELECT product_id, count(*) FILTER (WHERE event_type IN ('view', 'cart', 'purchase')) AS n
        FROM clean GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id,
       CAST(n AS BIGINT) AS total_events
FROM p ORDER BY n DESC, product_id LIMIT 20
"""

TOP_KEY_CONFLICTS = CLEAN_JANUARY_2024 + """
, p AS (SELECT product_id, count(DISTINCT category_id) AS n FROM clean GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id,
       CAST(n AS BIGINT) AS n_categories
FROM p ORDER BY n DESC, product_id LIMIT 20
"""

CATEGORY_REVENUE_ROLLUP = CLEAN_JANUARY_2024 + """
SELECT CAST(4 - (grouping(category_level_1) + grouping(category_level_2) + grouping(category_level_3)
                 + grouping(category_level_4)) AS INTEGER) AS depth,
       category_level_1, category_level_2, category_level_3, category_level_4,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS revenue
FROM clean
GROUP BY ROLLUP (category_level_1, category_level_2, category_level_3, category_level_4)
"""

BRAND_REVENUE_SHARE = CLEAN_JANUARY_2024 + """
, b AS (SELECT brand, sum(cents) AS c FROM clean WHERE event_type = 'purchase' GROUP BY brand),
t AS (SELECT sum(c) AS total FROM b)
SELECT brand, CAST(c AS DOUBLE) / 100 AS revenue,
       CASE WHEN total = 0 THEN NULL
            ELSE CAST(sign(c) * sign(total) * ((2 * 10000 * abs(c) + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100
       END AS share_pct,
       CAST(row_number() OVER (ORDER BY c DESC, brand) AS INTEGER) AS rank
FROM b, t
"""

TOP_PRODUCTS_PER_CATEGORY = CLEAN_JANUARY_2024 + """
, s AS (SELECT category_level_1, product_id, count(*) AS purchases, sum(cents) AS c
        FROM clean WHERE event_type = 'purchase' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category_level_1 ORDER BY purchases DESC, c DESC, product_id) AS rk
      FROM s)
SELECT category_level_1, CAST(rk AS INTEGER) AS rank, product_id, CAST(purchases AS BIGINT) AS purchases,
       CAST(c AS DOUBLE) / 100 AS revenue
FROM r WHERE rk <= 5
"""

CONVERSION_BY_PRICE_BAND = CLEAN_JANUARY_2024 + f"""
, b AS (
  SELECT CASE WHEN price <= 0 THEN 'non_positive' WHEN price < 10 THEN '0-10' WHEN price < 50 THEN '10-50'
              WHEN price < 100 THEN '50-100' WHEN price < 500 THEN '100-500' ELSE '500+' END AS band,
         event_type, price FROM clean
), g AS (
  SELECT band, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
           AS revenue
  FROM b GROUP BY band
)
SELECT band, CAST(views AS BIGINT) AS views, CAST(carts AS BIGINT) AS carts,
       CAST(purchases AS BIGINT) AS purchases, revenue,
       {_pct('purchases', 'views')} AS purchase_per_view_pct
FROM g
"""

SEGMENT_FUNNEL_INPUT = CLEAN_JANUARY_2024 + """
, pavg AS (
  SELECT product_id, category_id, brand, sum(cents) AS s, count(*) AS n
  FROM (SELECT DISTINCT product_id, category_id, brand, cents FROM clean) GROUP BY 1, 2, 3
), dimp AS (
  SELECT product_id, category_id, brand FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, category_id ORDER BY brand) AS rn FROM pavg)
  WHERE rn = 1
), p1 AS (
  SELECT product_id, category_id, brand FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY category_id) AS rn FROM dimp) WHERE rn = 1
), cat AS (
  SELECT category_id, category_level_1 FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY category_level_1 NULLS FIRST,
             category_level_2 NULLS FIRST, category_level_3 NULLS FIRST, category_level_4 NULLS FIRST) AS rn
    FROM (SELECT DISTINCT category_id, category_level_1, category_level_2, category_level_3, category_level_4
          FROM clean)) WHERE rn = 1
), wide AS (
  SELECT c.d AS date_id, c.h AS hour, p1.brand, cat.category_level_1,
         CASE c.event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'purchase' THEN 3 END AS t,
         c.cents
  FROM clean c LEFT JOIN p1 ON c.product_id = p1.product_id LEFT JOIN cat ON p1.category_id = cat.category_id
)
"""

SEGMENT_FUNNEL = SEGMENT_FUNNEL_INPUT + """
SELECT date_id, hour, brand, category_level_1,
       CAST(count(*) FILTER (WHERE t = 1) AS BIGINT) AS view_count,
       CAST(count(*) FILTER (WHERE t = 2) AS BIGINT) AS cart_count,
       CAST(count(*) FILTER (WHERE t = 3) AS BIGINT) AS purchase_count,
       CAST(sum(cents) FILTER (WHERE t = 3) AS DOUBLE) / 100 AS revenue
FROM wide GROUP BY 1, 2, 3, 4
"""

SEGMENT_CONVERSION = SEGMENT_FUNNEL_INPUT + f"""
, s AS (
  SELECT date_id, hour, brand, category_level_1,
         count(*) FILTER (WHERE t = 1) AS view_count, count(*) FILTER (WHERE t = 2) AS cart_count,
         count(*) FILTER (WHERE t = 3) AS purchase_count,
         CAST(sum(cents) FILTER (WHERE t = 3) AS DOUBLE) / 100 AS revenue
  FROM wide GROUP BY 1, 2, 3, 4
)
SELECT date_id, hour, brand, category_level_1, CAST(view_count AS BIGINT) AS view_count,
       CAST(cart_count AS BIGINT) AS cart_count, CAST(purchase_count AS BIGINT) AS purchase_count, revenue,
       {_pct('purchase_count', 'view_count')} AS conversion_rate_view_to_purchase,
       {_pct('purchase_count', 'cart_count')} AS conversion_rate_cart_to_purchase
FROM s
"""

MONTHLY_KPIS = CLEAN_ALL_MONTHS + f"""
, g AS (
  SELECT fy AS year, fm AS month, count(*) AS events, count(DISTINCT user_id) AS users,
         count(DISTINCT user_session) AS sessions, count(DISTINCT product_id) AS products,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
         CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
           AS revenue
  FROM clean GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(events AS BIGINT) AS events,
       CAST(users AS BIGINT) AS users, CAST(sessions AS BIGINT) AS sessions, CAST(products AS BIGINT) AS products,
       CAST(views AS BIGINT) AS views, CAST(purchases AS BIGINT) AS purchases, CAST(buyers AS BIGINT) AS buyers,
       revenue, {_pct('purchases', 'views')} AS view_to_purchase_pct
FROM g
"""

WEEKDAY_HOUR_HEATMAP = CLEAN_ALL_MONTHS + """
SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, h AS hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS revenue
FROM clean GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS = CLEAN_ALL_MONTHS + """
SELECT d AS date_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT user_session) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buyers
FROM clean GROUP BY d
"""

NEW_VS_RETURNING_USERS = CLEAN_ALL_MONTHS + """
, a AS (SELECT DISTINCT user_id, d FROM clean),
f AS (SELECT user_id, min(d) AS first_d FROM a GROUP BY user_id)
SELECT a.d AS date_id, CAST(count(*) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE a.d = f.first_d) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE a.d <> f.first_d) AS BIGINT) AS returning_users
FROM a JOIN f USING (user_id) GROUP BY a.d
"""

USER_PURCHASE_SUMMARY = CLEAN_ALL_MONTHS + """
SELECT user_id, CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       min(event_time) AS first_purchase, max(event_time) AS last_purchase,
       CAST(count(DISTINCT user_session) AS BIGINT) AS purchase_sessions,
       count(DISTINCT user_session) >= 2 AS repeat_buyer
FROM clean WHERE event_type = 'purchase' GROUP BY user_id
"""

PRICE_CHANGE_EVENTS = CLEAN_ALL_MONTHS + """
, dp AS (SELECT product_id, d AS date_id, min(price) AS day_price FROM clean GROUP BY 1, 2),
l AS (SELECT *, lag(date_id) OVER (PARTITION BY product_id ORDER BY date_id) AS previous_date,
             lag(day_price) OVER (PARTITION BY product_id ORDER BY date_id) AS previous_price FROM dp),
c AS (SELECT *, CAST(round(day_price * 100) AS BIGINT) AS dc, CAST(round(previous_price * 100) AS BIGINT) AS pc
      FROM l WHERE previous_date IS NOT NULL AND day_price <> previous_price)
SELECT product_id, date_id, day_price, previous_date, previous_price,
       CASE WHEN pc = 0 THEN NULL
            ELSE CAST(sign(dc - pc) * sign(pc) * ((2 * 10000 * abs(dc - pc) + abs(pc)) // (2 * abs(pc))) AS DOUBLE)
                 / 100 END AS change_pct
FROM c
"""

SESSION_SUMMARY = CLEAN_JANUARY_2024 + """
SELECT user_session, min(user_id) AS user_id, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_seconds,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS revenue,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM clean GROUP BY user_session
"""

SESSION_FUNNEL = CLEAN_JANUARY_2024 + f"""
, s AS (SELECT user_session, CAST(min(ts) AS DATE) AS date_id,
               bool_or(event_type = 'view') AS v, bool_or(event_type = 'cart') AS c,
               bool_or(event_type = 'purchase') AS p
        FROM clean GROUP BY user_session),
g AS (SELECT date_id, count(*) AS sessions, count(*) FILTER (WHERE v) AS with_view,
             count(*) FILTER (WHERE c) AS with_cart, count(*) FILTER (WHERE p) AS with_purchase
      FROM s GROUP BY date_id)
SELECT date_id, CAST(sessions AS BIGINT) AS sessions, CAST(with_view AS BIGINT) AS with_view,
       CAST(with_cart AS BIGINT) AS with_cart, CAST(with_purchase AS BIGINT) AS with_purchase,
       {_pct('with_purchase', 'with_cart')} AS cart_to_purchase_pct
FROM g
"""

CART_ABANDONMENT = CLEAN_JANUARY_2024 + f"""
, p AS (SELECT user_session, product_id, bool_or(event_type = 'cart') AS carted,
               bool_or(event_type = 'purchase') AS bought
        FROM clean GROUP BY 1, 2),
g AS (SELECT product_id, count(*) AS cart_sessions, count(*) FILTER (WHERE NOT bought) AS abandoned
      FROM p WHERE carted GROUP BY product_id)
SELECT product_id, CAST(cart_sessions AS BIGINT) AS cart_sessions, CAST(abandoned AS BIGINT) AS abandoned,
       {_pct('abandoned', 'cart_sessions')} AS abandonment_pct
FROM g
"""

USER_SESSIONS_BY_GAP = CLEAN_JANUARY_2024 + """
, o AS (SELECT user_id, event_time, ts, user_session,
               lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM clean),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS brk
      FROM o),
n AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_session) AS BIGINT) AS logged_sessions
FROM n GROUP BY user_id, sid
"""

TIME_TO_PURCHASE = CLEAN_JANUARY_2024 + """
SELECT p.user_session, p.product_id, p.event_time, p.price,
       (SELECT CAST(epoch(p.ts) - epoch(min(v.ts)) AS BIGINT) FROM clean v
        WHERE v.user_session = p.user_session AND v.product_id = p.product_id
          AND v.event_type = 'view' AND v.ts <= p.ts) AS seconds_from_first_view
FROM clean p WHERE p.event_type = 'purchase'
"""

CATEGORY_ID_CONFLICTS = """
WITH p AS (SELECT category_id, category_code, count(*) AS n FROM shop_events
           WHERE category_id IS NOT NULL AND category_code IS NOT NULL GROUP BY 1, 2)
SELECT category_id, CAST(count(*) AS BIGINT) AS n_paths, list_sort(list(category_code)) AS paths,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM p GROUP BY category_id HAVING count(*) >= 2
"""

BRAND_CONFLICTS = """
WITH p AS (SELECT DISTINCT product_id, brand FROM shop_events WHERE product_id IS NOT NULL AND brand IS NOT NULL)
SELECT product_id, CAST(count(*) AS BIGINT) AS n_brands, list_sort(list(brand)) AS brands,
       CAST(count(DISTINCT lower(regexp_replace(brand, '^\\s+|\\s+$', '', 'g'))) AS BIGINT) AS n_normalised
FROM p GROUP BY product_id HAVING count(*) >= 2
"""

LATE_EVENT_REPORT = """
WITH r AS (
  SELECT source_file, event_time,
         CAST(substr(source_file, 1, 4) AS INTEGER) * 12 +
         list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                       substr(source_file, 6, 3)) AS fidx,
         year(event_time AT TIME ZONE 'UTC') * 12 + month(event_time AT TIME ZONE 'UTC') AS ridx
  FROM shop_events
), k AS (
  SELECT source_file, event_time,
         CASE WHEN event_time IS NULL THEN 'no_time' WHEN ridx < fidx THEN 'earlier'
              WHEN ridx > fidx THEN 'later' END AS kind
  FROM r
)
SELECT source_file, kind, CAST(count(*) AS BIGINT) AS n_rows, min(event_time) AS min_event_time,
       max(event_time) AS max_event_time
FROM k WHERE kind IS NOT NULL GROUP BY 1, 2
"""

DATA_QUALITY_REPORT = """
WITH f AS (SELECT source_file, count(*) AS n_rows FROM shop_events GROUP BY 1),
dr AS (SELECT source_file, count(*) AS nd FROM (
         SELECT DISTINCT source_file, event_time, event_type, product_id, category_id, category_code, brand,
                price, user_id, user_session FROM shop_events) GROUP BY 1),
l AS (
  SELECT source_file, 'event_time' AS column_name, CAST(epoch_us(event_time) AS VARCHAR) AS v FROM shop_events
  UNION ALL SELECT source_file, 'event_type', event_type FROM shop_events
  UNION ALL SELECT source_file, 'product_id', product_id FROM shop_events
  UNION ALL SELECT source_file, 'category_id', category_id FROM shop_events
  UNION ALL SELECT source_file, 'category_code', category_code FROM shop_events
  UNION ALL SELECT source_file, 'brand', brand FROM shop_events
  UNION ALL SELECT source_file, 'price', CASE WHEN NOT isnan(price) THEN CAST(price AS VARCHAR) END FROM shop_events
  UNION ALL SELECT source_file, 'user_id', user_id FROM shop_events
  UNION ALL SELECT source_file, 'user_session', user_session FROM shop_events
), c AS (SELECT source_file, column_name, count(*) FILTER (WHERE v IS NULL) AS n_null,
                count(DISTINCT v) AS n_distinct FROM l GROUP BY 1, 2)
SELECT c.source_file, c.column_name, CAST(f.n_rows AS BIGINT) AS n_rows,
       CAST(f.n_rows - dr.nd AS BIGINT) AS n_copies, CAST(c.n_null AS BIGINT) AS n_null,
       CAST(c.n_distinct AS BIGINT) AS n_distinct
FROM c JOIN f USING (source_file) JOIN dr USING (source_file)
"""

PENDING_MONTHS = """
WITH files AS (
  SELECT CAST(substr(source_file, 1, 4) AS INTEGER) AS year,
         CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                            substr(source_file, 6, 3)) AS INTEGER) AS month,
         count(*) AS n
  FROM shop_events GROUP BY 1, 2
), loaded AS (SELECT DISTINCT year, month FROM load_runs WHERE task = 'transform_load' AND state = 'success')
SELECT f.year, f.month, CAST(f.n AS BIGINT) AS n_events
FROM files f ANTI JOIN loaded l ON f.year = l.year AND f.month = l.month
WHERE f.year * 12 + f.month >= 2023 * 12 + 10
"""

MONTHS_TO_RESTART = """
WITH r AS (SELECT DISTINCT * FROM load_runs),
l AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY started_at DESC, attempt_id DESC) AS rn
      FROM r)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, task, state, started_at
FROM l
WHERE rn = 1 AND (state = 'failed'
                  OR (state = 'running' AND started_at < TIMESTAMPTZ '2024-04-15 00:00:00+00' - INTERVAL 6 HOUR))
"""

# Daily training rows of January 2024 as (x1 day of month, x2 weekday with
# Sunday 1, x3 weekend flag, y revenue), then ordinary least squares in
# closed form: the centred normal equations solved by Cramer's rule.
_TRAIN = "(" + DAILY_REVENUE_FEATURES + ")"

_DAILY_COEFFICIENTS = f"""
WITH train AS (
  SELECT CAST(day_index AS DOUBLE) AS x1, CAST(day_of_week AS DOUBLE) AS x2, CAST(is_weekend AS DOUBLE) AS x3,
         total_revenue AS y FROM {_TRAIN}
), m AS (
  SELECT avg(x1) m1, avg(x2) m2, avg(x3) m3, avg(y) my, count(*) AS n,
         var_pop(x1) a, covar_pop(x1, x2) b, covar_pop(x1, x3) c,
         var_pop(x2) d, covar_pop(x2, x3) e, var_pop(x3) f,
         covar_pop(x1, y) p, covar_pop(x2, y) q, covar_pop(x3, y) r
  FROM train
), s AS (
  SELECT *, a*(d*f - e*e) - b*(b*f - c*e) + c*(b*e - c*d) AS det FROM m
), w AS (
  SELECT *, (p*(d*f - e*e) - b*(q*f - e*r) + c*(q*e - d*r)) / det AS w1,
            (a*(q*f - e*r) - p*(b*f - c*e) + c*(b*r - c*q)) / det AS w2,
            (a*(d*r - e*q) - b*(b*r - c*q) + p*(b*e - c*d)) / det AS w3
  FROM s
)
"""

FIT_DAILY_REVENUE_MODEL = _DAILY_COEFFICIENTS + """
SELECT w1 AS w_day_index, w2 AS w_day_of_week, w3 AS w_is_weekend, my - w1*m1 - w2*m2 - w3*m3 AS intercept,
       CAST(n AS BIGINT) AS n_days
FROM w
"""

FORECAST_DAILY_REVENUE = _DAILY_COEFFICIENTS + """
, days AS (SELECT CAST(g AS DATE) AS forecast_date
           FROM generate_series(DATE '2024-02-01', DATE '2024-02-29', INTERVAL 1 DAY) t(g))
SELECT forecast_date, CAST(dayofweek(forecast_date) + 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN dayofweek(forecast_date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       (my - w1*m1 - w2*m2 - w3*m3) + w1 * day(forecast_date) + w2 * (dayofweek(forecast_date) + 1)
         + w3 * (CASE WHEN dayofweek(forecast_date) IN (0, 6) THEN 1 ELSE 0 END) AS predicted_revenue,
       CAST(day(forecast_date) AS BIGINT) AS day
FROM w, days
"""

FORECAST_HOURLY_REVENUE = "WITH hr AS (" + HOURLY_REVENUE + """
), fit AS (SELECT regr_slope(total_revenue, hour) AS slope, regr_intercept(total_revenue, hour) AS icpt FROM hr)
SELECT CAST(h AS INTEGER) AS hour, icpt + slope * h AS predicted_revenue
FROM fit, range(24) t(h)
"""

CLEAN_MONTH_TO_LAKE = CLEAN_JANUARY_2024 + """
SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
       category_level_1, category_level_2, category_level_3, category_level_4,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM clean
"""

MONTHLY_STAR_LOAD = CLEAN_JANUARY_2024 + """
SELECT 'dim_date' AS table_name, CAST(count(DISTINCT d) AS BIGINT) AS row_count FROM clean
UNION ALL SELECT 'dim_time', CAST(count(DISTINCT h) AS BIGINT) FROM clean
UNION ALL SELECT 'dim_event_type', CAST(3 AS BIGINT)
UNION ALL SELECT 'dim_category', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT category_id, category_level_1, category_level_2, category_level_3, category_level_4 FROM clean)
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT product_id, category_id FROM clean)
UNION ALL SELECT 'fact_events', CAST(count(*) AS BIGINT) FROM clean
UNION ALL SELECT 'fact_summary', CAST(count(DISTINCT product_id) AS BIGINT) FROM clean
UNION ALL SELECT 'predicted_revenue', CAST(29 AS BIGINT)
"""

STREAM_DEDUP_EVENTS = """
SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events WHERE event_time IS NOT NULL
"""

STREAM_PRODUCT_FUNNEL = CLEAN_ALL_MONTHS + """
SELECT product_id,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS "view",
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS revenue
FROM clean GROUP BY product_id
"""

CUMULATIVE_PRODUCT_SUMMARY = CLEAN_ALL_MONTHS + """
SELECT product_id,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS "view",
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS total_revenue,
       CAST(count(DISTINCT fy * 100 + fm) AS BIGINT) AS months_active
FROM clean GROUP BY product_id
"""

STREAM_HOURLY_REVENUE = CLEAN_ALL_MONTHS + """
SELECT date_trunc('hour', ts) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', ts) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS revenue
FROM clean GROUP BY date_trunc('hour', ts)
"""

STREAM_USER_SESSIONS = CLEAN_ALL_MONTHS + """
, o AS (SELECT user_id, event_time, ts, event_type, price,
               lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM clean),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS brk
      FROM o),
n AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
         AS revenue
FROM n GROUP BY user_id, sid
"""

STAR_JOIN_EVENTS = CLEAN_JANUARY_2024 + """
, pavg AS (
  SELECT product_id, category_id, brand, sum(cents) AS s, count(*) AS n
  FROM (SELECT DISTINCT product_id, category_id, brand, cents FROM clean) GROUP BY 1, 2, 3
), dimp AS (
  SELECT product_id, category_id, brand,
         CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, category_id ORDER BY brand) AS rn FROM pavg)
  WHERE rn = 1
), p1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY category_id) AS rn FROM dimp)
  WHERE rn = 1
), cat AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY category_level_1 NULLS FIRST,
             category_level_2 NULLS FIRST, category_level_3 NULLS FIRST, category_level_4 NULLS FIRST) AS rn
    FROM (SELECT DISTINCT category_id, category_level_1, category_level_2, category_level_3, category_level_4
          FROM clean)) WHERE rn = 1
)
SELECT c.d AS date_id, c.h AS hour, dayname(c.d) AS day_name,
       CASE WHEN c.h BETWEEN 6 AND 11 THEN 'Morning' WHEN c.h BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN c.h BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS hour_group,
       c.user_id, c.user_session, c.product_id,
       CAST(CASE c.event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'purchase' THEN 3 END AS INTEGER)
         AS event_type_id,
       CASE WHEN c.event_type = 'purchase' THEN c.price ELSE 0.0 END AS revenue,
       p1.category_id, p1.brand, p1.price,
       cat.category_level_1, cat.category_level_2, cat.category_level_3, cat.category_level_4
FROM clean c LEFT JOIN p1 ON c.product_id = p1.product_id LEFT JOIN cat ON p1.category_id = cat.category_id
"""

LOAD_MONTH = CLEAN_JANUARY_2024 + """
SELECT 'lake' AS target, CAST(count(*) AS BIGINT) AS row_count FROM clean
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT d) AS BIGINT) FROM clean
UNION ALL SELECT 'dim_time', CAST(count(DISTINCT h) AS BIGINT) FROM clean
UNION ALL SELECT 'dim_event_type', CAST(3 AS BIGINT)
UNION ALL SELECT 'dim_category', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT category_id, category_level_1, category_level_2, category_level_3, category_level_4 FROM clean)
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT product_id, category_id FROM clean)
UNION ALL SELECT 'fact_events', CAST(count(*) AS BIGINT) FROM clean
UNION ALL SELECT 'fact_summary', CAST(count(DISTINCT product_id) AS BIGINT) FROM clean
UNION ALL SELECT 'predicted_revenue', CAST(29 AS BIGINT)
UNION ALL SELECT 'load_log', CAST(1 AS BIGINT)
"""

BACKFILL_MONTHS = CLEAN_ALL_MONTHS + """
, loaded AS (SELECT DISTINCT year, month FROM load_runs WHERE task = 'transform_load' AND state = 'success'),
pending AS (
  SELECT DISTINCT fy, fm FROM raw
  WHERE fy * 12 + fm >= 2023 * 12 + 10
    AND NOT EXISTS (SELECT 1 FROM loaded l WHERE l.year = fy AND l.month = fm)
)
SELECT CAST(p.fy AS INTEGER) AS year, CAST(p.fm AS INTEGER) AS month, CAST(count(c.fy) AS BIGINT) AS clean_rows,
       CAST(coalesce(sum(CAST(c.price AS DECIMAL(18,2))) FILTER (WHERE c.event_type = 'purchase'), 0) AS DOUBLE)
         AS total_revenue,
       CAST(count(DISTINCT c.product_id) AS BIGINT) AS products
FROM pending p LEFT JOIN clean c ON c.fy = p.fy AND c.fm = p.fm
GROUP BY p.fy, p.fm
"""

CATEGORY_CONVERSION_TREND = CLEAN_ALL_MONTHS + f"""
, g AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         string_split(category_code, '.')[1] AS category_level_1,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)
           AS revenue
  FROM clean GROUP BY 1, 2, 3
), r AS (
  SELECT year, month, category_level_1, CAST(views AS BIGINT) AS views, CAST(purchases AS BIGINT) AS purchases,
         revenue, {_pct('purchases', 'views')} AS view_to_purchase_pct
  FROM g
)
SELECT *, lag(view_to_purchase_pct) OVER (PARTITION BY category_level_1 ORDER BY year, month) AS previous_pct,
       round(view_to_purchase_pct
             - lag(view_to_purchase_pct) OVER (PARTITION BY category_level_1 ORDER BY year, month), 2)
         AS change_points
FROM r
"""

REPEAT_PURCHASE_INTERVAL = CLEAN_ALL_MONTHS + """
SELECT user_id, CAST(count(*) AS BIGINT) AS purchases, min(event_time) AS first_purchase,
       max(event_time) AS last_purchase,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0 / (count(*) - 1) END AS mean_days_between
FROM clean WHERE event_type = 'purchase' GROUP BY user_id
"""

# Raw export lines split into fields (a leading comma is added so every field
# follows one; a quoted field starts with a double quote and doubles inner
# quotes), unquoted, and typed: two accepted time layouts read as UTC, and
# plain decimal numbers as prices.
_PARSED_LINES = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM event_lines
), f AS (
  SELECT file_name, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fs
  FROM l
  WHERE line <> ''
    AND line <> 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session'
), u AS (
  SELECT file_name, line_no, len(fs) AS n_fields,
         list_transform(fs, lambda x: CASE WHEN x = '' THEN NULL
                                      WHEN x LIKE '"%"' THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                      ELSE x END) AS v
  FROM f
), parsed AS (
  SELECT file_name, line_no, n_fields,
         CASE WHEN regexp_full_match(trim(v[1]), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
                OR regexp_full_match(trim(v[1]), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(substr(trim(v[1]), 1, 10) || ' ' || substr(trim(v[1]), 12, 8), '%Y-%m-%d %H:%M:%S')
                   AT TIME ZONE 'UTC' END AS event_time,
         v[2] AS event_type, v[3] AS product_id, v[4] AS category_id, v[5] AS category_code, v[6] AS brand,
         CASE WHEN regexp_full_match(trim(v[7]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN CAST(trim(v[7]) AS DOUBLE) END AS price,
         v[8] AS user_id, v[9] AS user_session
  FROM u
)
"""

PARSE_EVENT_LINES = _PARSED_LINES + """
SELECT file_name, line_no, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM parsed
"""

QUARANTINE_EVENT_LINES = _PARSED_LINES + r"""
, checked AS (
  SELECT file_name, line_no,
         list_filter([
           CASE WHEN n_fields <> 9 THEN 'field_count' END,
           CASE WHEN event_time IS NULL THEN 'bad_time' END,
           CASE WHEN price IS NULL OR isnan(price) THEN 'bad_price' END,
           CASE WHEN product_id IS NULL OR category_id IS NULL OR category_code IS NULL OR brand IS NULL
                  OR user_id IS NULL OR user_session IS NULL THEN 'missing_field' END,
           CASE WHEN event_time IS NOT NULL AND NOT (
                  year(event_time AT TIME ZONE 'UTC') = CAST(regexp_extract(file_name, '(\d{4})-([A-Za-z]{3})\.csv$', 1) AS INTEGER)
                  AND month(event_time AT TIME ZONE 'UTC') = list_position(
                        ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                        regexp_extract(file_name, '(\d{4})-([A-Za-z]{3})\.csv$', 2)))
                THEN 'wrong_month' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM parsed
)
SELECT file_name, line_no, reasons FROM checked WHERE len(reasons) > 0
"""

BOT_TRAFFIC_REPORT = CLEAN_ALL_MONTHS + f"""
, u AS (SELECT user_id, count(*) AS events, count(DISTINCT user_session) AS sessions,
               count(DISTINCT d) AS active_days FROM clean GROUP BY user_id),
h AS (SELECT user_id, max(n) AS peak FROM (
        SELECT user_id, epoch_us(ts) // 3600000000 AS hr, count(*) AS n FROM clean GROUP BY 1, 2) GROUP BY 1),
t AS (SELECT sum(events) AS total FROM u)
SELECT u.user_id, CAST(u.events AS BIGINT) AS events, CAST(u.sessions AS BIGINT) AS sessions,
       CAST(u.active_days AS BIGINT) AS active_days, CAST(h.peak AS BIGINT) AS peak_hour_events,
       {_pct('u.events', 't.total')} AS share_pct,
       CAST(row_number() OVER (ORDER BY u.events DESC, u.user_id) AS INTEGER) AS rank
FROM u JOIN h USING (user_id), t
WHERE u.events >= t.total * 0.005
"""

ORDERED_REVENUE_SERIES = CLEAN_ALL_MONTHS + """
, p AS (
  SELECT year(d) AS y, month(d) AS m, 'daily' AS series, day(d) AS point, cents, event_type FROM clean
  UNION ALL SELECT year(d), month(d), 'hourly', hour(ts), cents, event_type FROM clean
), t AS (SELECT y, m, series, point, coalesce(sum(cents) FILTER (event_type = 'purchase'), 0) AS c FROM p GROUP BY ALL)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, series,
       CAST(row_number() OVER w AS INTEGER) AS position, CAST(point AS INTEGER) AS point,
       c / 100.0 AS total_revenue, CAST(sum(c) OVER w AS DOUBLE) / 100 AS running_revenue
FROM t WINDOW w AS (PARTITION BY y, m, series ORDER BY point)
"""

RFM_SCORES = CLEAN_ALL_MONTHS + """
, b AS (SELECT user_id, (SELECT max(d) FROM clean) - max(d) AS recency, count(DISTINCT user_session) AS frequency,
               sum(cents) AS c FROM clean WHERE event_type = 'purchase' GROUP BY user_id),
r AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency DESC) - 1 AS wr,
             rank() OVER (ORDER BY frequency) - 1 AS wf, rank() OVER (ORDER BY c) - 1 AS wm FROM b)
SELECT user_id, CAST(recency AS INTEGER) AS recency_days, frequency, CAST(c AS DOUBLE) / 100 AS monetary,
       CAST(1 + 5 * wr // n AS INTEGER) AS r_score, CAST(1 + 5 * wf // n AS INTEGER) AS f_score,
       CAST(1 + 5 * wm // n AS INTEGER) AS m_score
FROM r
"""

COHORT_RETENTION = CLEAN_ALL_MONTHS + """
, u AS (SELECT user_id, date_trunc('month', d)::DATE AS a, min(date_trunc('month', d)::DATE) OVER (PARTITION BY user_id) AS c,
               cents, event_type FROM clean),
s AS (SELECT c, count(DISTINCT user_id) AS size FROM u GROUP BY c),
g AS (SELECT c, a, count(DISTINCT user_id) AS n, coalesce(sum(cents) FILTER (event_type = 'purchase'), 0) AS cents
      FROM u GROUP BY c, a)
SELECT c AS cohort_month, a AS active_month, CAST(date_diff('month', c, a) AS INTEGER) AS months_since,
       size AS cohort_users, n AS active_users, ((n * 20000 + size) // (2 * size)) / 100.0 AS retention_pct,
       CAST(g.cents AS DOUBLE) / 100 AS revenue
FROM g JOIN s USING (c)
"""

PRODUCTS_BOUGHT_TOGETHER = CLEAN_ALL_MONTHS + """
, b AS (SELECT DISTINCT user_session AS s, product_id AS p FROM clean WHERE event_type = 'purchase'),
k AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS sessions_together, any_value(kx.n) AS sessions_a,
       any_value(ky.n) AS sessions_b,
       CAST(count(*) * (SELECT count(DISTINCT s) FROM b) AS DOUBLE) / (any_value(kx.n) * any_value(ky.n)) AS lift
FROM b x JOIN b y ON x.s = y.s AND x.p < y.p JOIN k kx ON kx.p = x.p JOIN k ky ON ky.p = y.p
GROUP BY x.p, y.p
"""

LAKE_DASHBOARD_SUMMARY = CLEAN_ALL_MONTHS + """
, m AS (
  SELECT d, 'date' AS dimension, strftime(d, '%Y-%m-%d') AS member, event_type, cents FROM clean
  UNION ALL SELECT d, 'hour', lpad(CAST(hour(ts) AS VARCHAR), 2, '0'), event_type, cents FROM clean
  UNION ALL SELECT d, 'brand', brand, event_type, cents FROM clean
  UNION ALL SELECT d, 'category', category_id, event_type, cents FROM clean
  UNION ALL SELECT d, 'product', product_id, event_type, cents FROM clean
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, dimension, member, count(*) AS events,
       count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(cents) FILTER (event_type = 'purchase'), 0) AS DOUBLE) / 100 AS revenue
FROM m GROUP BY year(d), month(d), dimension, member
"""

# The lake once late rows have joined the month they belong to.
_LAKE_WITH_LATE_EVENTS = CLEAN_ALL_MONTHS + """
, months AS (SELECT DISTINCT fy AS year, fm AS month FROM raw WHERE fy IS NOT NULL AND fm IS NOT NULL),
on_time AS (
  SELECT DISTINCT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM clean
), late AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM dedup
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL AND brand IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND user_id IS NOT NULL AND user_session IS NOT NULL
    AND year(event_time AT TIME ZONE 'UTC') * 12 + month(event_time AT TIME ZONE 'UTC') < fy * 12 + fm
  EXCEPT SELECT * FROM on_time
), lake AS (SELECT *, false AS recovered FROM on_time UNION ALL SELECT *, true FROM late)
"""

RECOVER_LATE_EVENTS = _LAKE_WITH_LATE_EVENTS + """
, sums AS (
  SELECT year(event_time AT TIME ZONE 'UTC') AS year, month(event_time AT TIME ZONE 'UTC') AS month,
         count(*) FILTER (NOT recovered) AS rows_on_time, count(*) FILTER (recovered) AS rows_recovered,
         sum(CAST(round(price * 100) AS BIGINT)) FILTER (NOT recovered AND event_type = 'purchase') AS on_time_cents,
         sum(CAST(round(price * 100) AS BIGINT)) FILTER (recovered AND event_type = 'purchase') AS recovered_cents
  FROM lake GROUP BY ALL
)
SELECT m.year, m.month, coalesce(rows_on_time, 0) AS rows_on_time, coalesce(rows_recovered, 0) AS rows_recovered,
       CAST(coalesce(on_time_cents, 0) AS DOUBLE) / 100 AS revenue_on_time,
       CAST(coalesce(recovered_cents, 0) AS DOUBLE) / 100 AS revenue_recovered
FROM months m LEFT JOIN sums s ON s.year = m.year AND s.month = m.month
"""

EXTRACT_CSV_EXPORTS = _PARSED_LINES + """
, judged AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, event_time, event_type, product_id, category_id, category_code, brand,
                                            price, user_id, user_session, complete, own_month) AS nth
  FROM (SELECT *,
          event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND category_code IS NOT NULL
            AND brand IS NOT NULL AND price IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL AS complete,
          coalesce(strftime(event_time AT TIME ZONE 'UTC', '%Y-%b') = regexp_extract(file_name, '([^/]+)[.]csv$', 1), false) AS own_month
        FROM parsed)
), files AS (SELECT file_name, count(*) AS lines FROM event_lines GROUP BY file_name),
fates AS (
  SELECT file_name, count(*) AS parsed, count(*) FILTER (NOT complete) AS incomplete,
         count(*) FILTER (complete AND NOT own_month) AS other_month,
         count(*) FILTER (complete AND own_month AND nth > 1) AS copies,
         count(*) FILTER (complete AND own_month AND nth = 1) AS loaded,
         coalesce(sum(CAST(round(price * 100) AS BIGINT)) FILTER (complete AND own_month AND nth = 1 AND event_type = 'purchase'), 0)
           / 100.0 AS revenue
  FROM judged GROUP BY file_name
)
SELECT file_name, lines, lines - coalesce(parsed, 0) AS skipped, coalesce(incomplete, 0) AS incomplete,
       coalesce(other_month, 0) AS other_month, coalesce(copies, 0) AS copies, coalesce(loaded, 0) AS loaded,
       coalesce(revenue, 0.0) AS revenue
FROM files LEFT JOIN fates USING (file_name)
"""

ERASE_SHOPPERS = CLEAN_ALL_MONTHS + """
, judged AS (SELECT *, user_id IN ('512000041', '512000093', '512000177') AS erased FROM clean)
SELECT fy AS year, fm AS month, count(*) FILTER (erased) AS rows_erased, count(*) FILTER (NOT erased) AS rows_left,
       count(DISTINCT user_id) FILTER (NOT erased) AS users_left,
       coalesce(sum(cents) FILTER (NOT erased AND event_type = 'purchase'), 0) / 100.0 AS revenue_left
FROM judged GROUP BY fy, fm
"""

ORDERED_PRODUCT_FUNNEL = CLEAN_ALL_MONTHS + f"""
, steps AS (SELECT DISTINCT user_session, product_id, event_type, ts FROM clean),
pairs AS (
  SELECT v.user_session, v.product_id, c.ts IS NOT NULL AS carted,
         EXISTS (SELECT 1 FROM steps p WHERE p.user_session = v.user_session AND p.product_id = v.product_id
                 AND p.event_type = 'purchase' AND p.ts >= c.ts AND p.ts <= v.ts + INTERVAL 30 MINUTE) AS bought
  FROM steps v LEFT JOIN steps c ON c.user_session = v.user_session AND c.product_id = v.product_id
    AND c.event_type = 'cart' AND c.ts >= v.ts AND c.ts <= v.ts + INTERVAL 30 MINUTE
  WHERE v.event_type = 'view'
), counts AS (
  SELECT product_id, count(*) AS viewed, count(*) FILTER (carted) AS carted, count(*) FILTER (bought) AS bought
  FROM (SELECT user_session, product_id, bool_or(carted) AS carted, bool_or(bought) AS bought FROM pairs GROUP BY ALL)
  GROUP BY product_id
)
SELECT *, (bought * 20000 + viewed) // (2 * viewed) / 100.0 AS completion_pct FROM counts
"""

# Each month's product dimension, and the months in which a product's brand or price changed.
_PRODUCT_VERSIONS = """
, p AS (SELECT DISTINCT make_date(fy, fm, 1) AS m, product_id, category_id, brand, cents FROM clean),
g AS (SELECT m, product_id, category_id, brand, sum(cents) AS s, count(*) AS n FROM p GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY m, product_id, category_id ORDER BY brand) AS rn FROM g),
monthly_dim AS (
  SELECT m, product_id, category_id, brand, CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS price
  FROM r WHERE rn = 1
), opened AS (
  SELECT * FROM monthly_dim
  QUALIFY (brand, price) IS DISTINCT FROM lag((brand, price)) OVER (PARTITION BY product_id, category_id ORDER BY m)
), versions AS (
  SELECT product_id, category_id, brand, price, m AS valid_from,
         lead(m) OVER (PARTITION BY product_id, category_id ORDER BY m) AS valid_to
  FROM opened
)
"""

PRODUCT_HISTORY_SCD2 = CLEAN_ALL_MONTHS + _PRODUCT_VERSIONS + """
SELECT *, valid_to IS NULL AS is_current FROM versions
"""

UPSERT_PRODUCT_DIMENSION = CLEAN_ALL_MONTHS + _PRODUCT_VERSIONS + """
SELECT product_id, category_id, brand, price, CAST(year(m) AS INTEGER) AS last_year, CAST(month(m) AS INTEGER) AS last_month
FROM monthly_dim QUALIFY row_number() OVER (PARTITION BY product_id, category_id ORDER BY m DESC) = 1
"""

STAR_JOIN_AS_OF_EVENT = _LAKE_WITH_LATE_EVENTS + _PRODUCT_VERSIONS + """
SELECT event_time, event_type, l.product_id, l.category_id, user_id, user_session, l.price,
       v.brand AS listed_brand, v.price AS listed_price, valid_from
FROM lake l LEFT JOIN versions v ON v.product_id = l.product_id AND v.category_id = l.category_id
  AND valid_from <= CAST(event_time AT TIME ZONE 'UTC' AS DATE)
  AND (valid_to IS NULL OR valid_to > CAST(event_time AT TIME ZONE 'UTC' AS DATE))
WHERE (year(event_time AT TIME ZONE 'UTC'), month(event_time AT TIME ZONE 'UTC')) IN (SELECT (year, month) FROM months)
"""

# One warehouse of all months: rows of every table, and the revenue of the two facts.
WAREHOUSE_HISTORY_LOAD = CLEAN_ALL_MONTHS + """, trained AS (
  SELECT DISTINCT make_date(fy, fm, 1) + INTERVAL 1 MONTH AS next_month FROM clean
), revenue AS (SELECT CAST(coalesce(sum(cents) FILTER (event_type = 'purchase'), 0) AS DOUBLE) / 100 AS revenue FROM clean)
SELECT 'dim_date' AS table_name, count(DISTINCT d) AS row_count, CAST(NULL AS DOUBLE) AS revenue FROM clean
UNION ALL SELECT 'dim_time', count(DISTINCT h), NULL FROM clean
UNION ALL SELECT 'dim_event_type', 3, NULL
UNION ALL SELECT 'dim_category', count(*), NULL FROM (
  SELECT DISTINCT category_id, string_split(category_code, '.')[1], string_split(category_code, '.')[2],
         string_split(category_code, '.')[3], string_split(category_code, '.')[4] FROM clean)
UNION ALL SELECT 'dim_product', count(*), NULL FROM (SELECT DISTINCT product_id, category_id FROM clean)
UNION ALL SELECT 'fact_events', (SELECT count(*) FROM clean), revenue FROM revenue
UNION ALL SELECT 'fact_summary', (SELECT count(*) FROM (SELECT DISTINCT fy, fm, product_id FROM clean)), revenue FROM revenue
UNION ALL SELECT 'predicted_revenue', CAST(coalesce(sum(day(last_day(next_month))), 0) AS BIGINT), NULL FROM trained
"""

# Carts with neither a purchase nor a later cart of the same product within an hour.
STREAM_ABANDONED_CARTS = CLEAN_ALL_MONTHS + """, carts AS (
  SELECT user_id, product_id, event_time AS carted_at, min(price) AS price
  FROM clean WHERE event_type = 'cart' GROUP BY ALL
)
SELECT * FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM clean e
  WHERE e.user_id = c.user_id AND e.product_id = c.product_id
    AND e.event_time >= c.carted_at AND e.event_time <= c.carted_at + INTERVAL 60 MINUTE
    AND (e.event_type = 'purchase' OR (e.event_type = 'cart' AND e.event_time > c.carted_at)))
"""
