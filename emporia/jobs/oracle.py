"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named
after the raw tables (shop_users, shop_products, shop_orders, shop_events).
Tests run each statement and compare it with the Spark job's result."""

# Rows per collection, copies and invalid rows included.
SOURCE_COLLECTION_COUNTS = """
SELECT 'users' AS collection, count(*)::BIGINT AS documents FROM shop_users
UNION ALL SELECT 'products', count(*)::BIGINT FROM shop_products
UNION ALL SELECT 'orders', count(*)::BIGINT FROM shop_orders
UNION ALL SELECT 'events', count(*)::BIGINT FROM shop_events
"""

# Product rows passing the product contract.
VALID_PRODUCTS = """
SELECT * FROM shop_products
WHERE product_id IS NOT NULL AND regexp_full_match(product_id, 'PROD_[A-Z0-9]{8}')
  AND name IS NOT NULL AND length(name) BETWEEN 1 AND 255
  AND category IS NOT NULL AND created_at IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND price > 0 AND price <= 100000
  AND stock IS NOT NULL AND stock >= 0
  AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0 AND rating <= 5
"""

# Event rows passing the event contract.
VALID_EVENTS = """
SELECT * FROM shop_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
  AND "timestamp" IS NOT NULL AND page IS NOT NULL AND browser IS NOT NULL
  AND event_type IN ('view_product', 'add_to_cart', 'remove_from_cart', 'start_checkout', 'purchase')
  AND device IN ('mobile', 'desktop', 'tablet')
"""

# User rows passing the user contract.
VALID_USERS = """
SELECT * FROM shop_users
WHERE user_id IS NOT NULL AND registration_date IS NOT NULL AND is_active IS NOT NULL
  AND created_at IS NOT NULL
  AND length(first_name) BETWEEN 1 AND 100 AND length(last_name) BETWEEN 1 AND 100
  AND contains(email, '@') AND contains(email, '.')
  AND starts_with(phone, '+') AND length(phone) >= 7
  AND length(country) >= 2 AND age BETWEEN 18 AND 120
  AND NOT isnan(lifetime_value) AND lifetime_value >= 0 AND lifetime_value < 100000000
"""

# The earliest valid row of each event id.
FIRST_EVENT_ARRIVALS = """
SELECT event_id, user_id, event_type, session_id, "timestamp", page, device, browser, referrer,
       TIMESTAMPTZ '2027-01-06 00:00:00+00' AS loaded_at
FROM (""" + VALID_EVENTS + """) v
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1
"""

# Products merged in arrival order: first creation time, latest other values.
STAGED_PRODUCTS = """
WITH v AS (""" + VALID_PRODUCTS + """),
first AS (SELECT product_id, created_at FROM v
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _id) = 1),
last AS (SELECT product_id, name, category, price, stock, rating FROM v
         QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _id DESC) = 1)
SELECT l.product_id, l.name, l.category, CAST(l.price AS DECIMAL(10,2)) AS price, l.stock,
       CAST(l.rating AS DECIMAL(3,1)) AS rating, f.created_at,
       TIMESTAMPTZ '2027-01-06 00:00:00+00' AS loaded_at
FROM last l JOIN first f USING (product_id)
"""

# Event ids delivered more than once.
DUPLICATE_EVENTS = """
SELECT event_id, count(*)::BIGINT AS deliveries, count(DISTINCT _id)::BIGINT AS distinct_ids,
       count(DISTINCT (user_id, event_type, session_id, "timestamp", page, device, browser, referrer)) > 1
         AS conflicting,
       min(_id) AS first_arrival, max(_id) AS last_arrival
FROM shop_events GROUP BY event_id HAVING count(*) > 1
"""
