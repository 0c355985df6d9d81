"""Reference SQL for the snapshot rules, for DuckDB over the tables registered as views under
their own names (``auction_snapshot``, ``auction_requests``, ``products``, ``customers``...).
Tests compare each operator with its statement here."""

_STATE = """
WITH a AS (SELECT auction_id, product_id, initial_bid_price, last_bid_price, start_date,
                  expire_date, auction_status, max_bid_price FROM auction_snapshot),
b AS (SELECT auction_id, product_id, u.b.bid_id AS bid_id, u.b.customer_id AS customer_id,
             u.b.bid_value AS bid_value, u.b.bid_status AS bid_status, u.b.bid_date AS bid_date
      FROM (SELECT auction_id, product_id, unnest(bids) AS b FROM auction_snapshot) u),
req AS (SELECT DISTINCT ON (seq) * FROM auction_requests)
"""

IMPORT_SNAPSHOT_SQL = _STATE + """
SELECT auction_id, product_id, bid_id, customer_id, bid_value, bid_status, bid_date FROM b"""

INGEST_REQUESTS_SQL = _STATE + "SELECT * FROM req"

ELIGIBLE_PRODUCTS_SQL = _STATE + """
SELECT product_id, list_price, make_flag, subcategory_id FROM products p
WHERE sell_end_date IS NULL AND discontinued_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.product_id = p.product_id AND a.auction_status = 'Active')"""

PRICE_LISTINGS_SQL = _STATE + """
SELECT r.seq, r.product_id, r.ts AS start_date,
  COALESCE(r.amount, CAST(p.list_price * CASE WHEN p.make_flag = false THEN 0.75 ELSE 0.50 END
                          AS DECIMAL(19, 4))) AS initial_bid_price,
  CAST(p.list_price * 1.00 AS DECIMAL(19, 4)) AS max_bid_price,
  COALESCE(r.expire_date, r.ts + INTERVAL 7 DAY) AS expire_date
FROM req r JOIN products p ON p.product_id = r.product_id WHERE r.op = 'add'"""

CURRENT_PRICES_SQL = _STATE + """
SELECT auction_id, product_id, COALESCE(last_bid_price, initial_bid_price) AS current_price,
       COALESCE(last_bid_price, initial_bid_price) + 0.05 AS next_bid, max_bid_price, expire_date
FROM a WHERE auction_status = 'Active'"""

VALIDATE_BIDS_SQL = _STATE + """
, open_a AS (SELECT * FROM a WHERE auction_status = 'Active' AND auction_id =
             (SELECT max(a2.auction_id) FROM a a2 WHERE a2.product_id = a.product_id
              AND a2.auction_status = 'Active')),
j AS (SELECT r.seq, r.ts, r.product_id, r.customer_id, o.auction_id, o.max_bid_price, o.expire_date,
        COALESCE(o.last_bid_price, o.initial_bid_price) AS current_price,
        CASE WHEN o.auction_id IS NOT NULL
             THEN COALESCE(r.amount, COALESCE(o.last_bid_price, o.initial_bid_price) + 0.05) END AS amount,
        EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id) AS known
      FROM req r LEFT JOIN open_a o ON o.product_id = r.product_id WHERE r.op = 'bid')
SELECT seq, product_id, customer_id, auction_id, current_price, amount,
  CASE WHEN product_id IS NULL OR customer_id IS NULL THEN 50010
       WHEN NOT known THEN 50011
       WHEN auction_id IS NULL THEN 50012
       WHEN COALESCE(ts > expire_date, false) THEN 50013
       WHEN COALESCE(amount > max_bid_price, false) THEN 50014
       WHEN amount IS NULL OR COALESCE(amount <= current_price, false) THEN 50015
       WHEN COALESCE(amount - current_price < 0.05 AND amount < max_bid_price, false) THEN 50016
  END AS error_code
FROM j"""

MARK_OUTBID_SQL = _STATE + """
SELECT auction_id, bid_id,
  CASE WHEN bid_status = 'Active' AND bid_value < max(bid_value) OVER (PARTITION BY auction_id)
       THEN 'Inactive' ELSE bid_status END AS bid_status
FROM b"""

_CLOSE = """
, closing AS (SELECT DISTINCT a.auction_id, a.max_bid_price FROM a JOIN b USING (auction_id)
              WHERE a.auction_status = 'Active' AND b.bid_value = a.max_bid_price),
closed_b AS (SELECT b.auction_id, b.bid_id,
  CASE WHEN c.auction_id IS NULL THEN b.bid_status
       WHEN b.bid_value = c.max_bid_price THEN 'Winner'
       WHEN b.bid_status IN ('Active', 'Inactive') THEN 'Lost' ELSE b.bid_status END AS bid_status
  FROM b LEFT JOIN closing c USING (auction_id)),
closed_a AS (SELECT a.auction_id,
  CASE WHEN c.auction_id IS NOT NULL THEN 'FINISHED by PRICE' ELSE a.auction_status END AS auction_status
  FROM a LEFT JOIN closing c USING (auction_id))
"""

CLOSE_BY_PRICE_SQL = _STATE + _CLOSE + """
SELECT cb.auction_id, cb.bid_id, ca.auction_status, cb.bid_status
FROM closed_b cb JOIN closed_a ca USING (auction_id)"""

EXPIRE_AUCTIONS_SQL = _STATE + """
SELECT auction_id, CASE WHEN auction_status = 'Active' AND expire_date < TIMESTAMP '2026-11-16 00:00:00'
                        THEN 'FINISHED by TIME' ELSE auction_status END AS auction_status FROM a"""

_SETTLE = """
, ea AS (SELECT auction_id, last_bid_price,
           CASE WHEN auction_status = 'Active' AND expire_date < TIMESTAMP '2026-11-16 00:00:00'
                THEN 'FINISHED by TIME' ELSE auction_status END AS auction_status FROM a),
latest AS (SELECT b.auction_id, max(b.bid_date) AS d FROM b JOIN ea USING (auction_id)
           WHERE ea.auction_status = 'FINISHED by TIME' AND b.bid_value = ea.last_bid_price
           GROUP BY b.auction_id),
win AS (SELECT b.auction_id, max(b.bid_id) AS winner FROM b JOIN ea USING (auction_id)
        JOIN latest l USING (auction_id)
        WHERE b.bid_status = 'Active' AND b.bid_value = ea.last_bid_price AND b.bid_date = l.d
        GROUP BY b.auction_id),
sb AS (SELECT b.auction_id, b.bid_id, b.customer_id,
  CASE WHEN ea.auction_status <> 'FINISHED by TIME' THEN b.bid_status
       WHEN b.bid_id = w.winner THEN 'Winner'
       WHEN b.bid_status IN ('Active', 'Inactive') THEN 'Lost' ELSE b.bid_status END AS bid_status
  FROM b JOIN ea USING (auction_id) LEFT JOIN win w USING (auction_id))
"""

SETTLE_AUCTIONS_BIDS_SQL = _STATE + _SETTLE + "SELECT auction_id, bid_id, bid_status FROM sb"

SETTLE_AUCTIONS_SQL = _STATE + _SETTLE + """
SELECT ea.auction_id, ea.auction_status, ea.last_bid_price,
  (SELECT max(bid_id) FROM sb WHERE sb.auction_id = ea.auction_id AND sb.bid_status = 'Winner') AS winner_bid_id,
  (SELECT arg_max(customer_id, bid_id) FROM sb WHERE sb.auction_id = ea.auction_id
     AND sb.bid_status = 'Winner') AS winner_customer_id
FROM ea"""

BID_HISTORY_SQL = _STATE + """
, h AS (SELECT * FROM req r WHERE op = 'history' AND customer_id IS NOT NULL
        AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
        AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT h.seq, b.bid_id, b.auction_id, a.product_id, b.bid_value, b.bid_status, b.bid_date, a.auction_status
FROM h JOIN b ON b.customer_id = h.customer_id AND b.bid_date BETWEEN h.start_time AND h.end_time
JOIN a ON a.auction_id = b.auction_id
WHERE h.active = false OR a.auction_status = 'Active'"""

BID_HISTORY_REJECTS_SQL = _STATE + """
SELECT seq, 'history' AS op, CASE
  WHEN customer_id IS NULL THEN 50030
  WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id) THEN 50031
  WHEN start_time IS NULL OR end_time IS NULL THEN 50032 END AS error_code
FROM req r WHERE op = 'history' AND (customer_id IS NULL
  OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
  OR start_time IS NULL OR end_time IS NULL)"""

AUDIT_SNAPSHOT_SQL = _STATE + """
SELECT DISTINCT * FROM (
  SELECT 'auctions' AS table_name, auction_id AS row_id, 'not_null' AS rule FROM a
    WHERE initial_bid_price IS NULL OR max_bid_price IS NULL
  UNION ALL SELECT 'auctions', auction_id, 'status' FROM a
    WHERE auction_status IS NULL OR auction_status NOT IN ('Active', 'Cancelled', 'FINISHED by TIME', 'FINISHED by PRICE')
  UNION ALL SELECT 'auctions', auction_id, 'product_fk' FROM a
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'auctions', auction_id, 'two_active' FROM a
    WHERE auction_status = 'Active' AND (SELECT count(*) FROM a a2 WHERE a2.product_id = a.product_id
                                         AND a2.auction_status = 'Active') > 1
  UNION ALL SELECT 'bids', bid_id, 'not_null' FROM b WHERE bid_value IS NULL
  UNION ALL SELECT 'bids', bid_id, 'status' FROM b
    WHERE bid_status IS NULL OR bid_status NOT IN ('Active', 'Inactive', 'Cancelled', 'Winner', 'Lost')
  UNION ALL SELECT 'bids', bid_id, 'customer_fk' FROM b
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))"""

AUDIT_BASE_TABLES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, product_id AS row_id, 'subcategory_fk' AS rule FROM products
    WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM product_subcategories)
  UNION ALL SELECT 'product_subcategories', subcategory_id, 'category_fk' FROM product_subcategories
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_categories)
  UNION ALL SELECT 'customers', customer_id, 'store_fk' FROM customers
    WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
  UNION ALL SELECT 'addresses', address_id, 'state_fk' FROM addresses
    WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT state_id FROM state_provinces)
  UNION ALL SELECT 'store_addresses', address_id, 'store_fk' FROM store_addresses
    WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
  UNION ALL SELECT 'store_addresses', address_id, 'address_fk' FROM store_addresses
    WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM addresses)
  UNION ALL SELECT 'order_headers', order_id, 'customer_fk' FROM order_headers
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'order_headers', order_id, 'ship_to_fk' FROM order_headers
    WHERE ship_to_address_id IS NOT NULL AND ship_to_address_id NOT IN (SELECT address_id FROM addresses)
  UNION ALL SELECT 'order_headers', order_id, 'no_lines' FROM order_headers
    WHERE order_id NOT IN (SELECT order_id FROM order_details)
  UNION ALL SELECT 'order_details', detail_id, 'order_fk' FROM order_details
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers)
  UNION ALL SELECT 'order_details', detail_id, 'product_fk' FROM order_details
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'products', product_id, 'duplicate_key' FROM products GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'customers', customer_id, 'duplicate_key' FROM customers GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'stores', store_id, 'duplicate_key' FROM stores GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'addresses', address_id, 'duplicate_key' FROM addresses GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'order_headers', order_id, 'duplicate_key' FROM order_headers GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'order_details', detail_id, 'duplicate_key' FROM order_details GROUP BY 2 HAVING count(*) > 1)"""
