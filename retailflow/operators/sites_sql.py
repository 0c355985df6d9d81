"""Reference SQL for the site-selection operators, for DuckDB over the base tables registered as
views under their own names. Tests compare each operator with its statement here."""

_BASE = """
WITH st AS (SELECT state_id, name AS state_name, country_code FROM state_provinces),
us_addr AS (SELECT a.address_id, a.city, st.state_name FROM addresses a JOIN st USING (state_id)
            WHERE st.country_code = 'US'),
any_addr AS (SELECT a.address_id, a.city, st.state_name, a.postal_code FROM addresses a
             JOIN st USING (state_id)),
combos AS (SELECT s.store_id, s.name AS store_name, ua.city, ua.state_name, o.order_id, o.total_due
           FROM stores s JOIN store_addresses sa ON sa.store_id = s.store_id
           JOIN us_addr ua ON ua.address_id = sa.address_id
           JOIN customers c ON c.store_id = s.store_id
           JOIN order_headers o ON o.customer_id = c.customer_id),
store_rev AS (SELECT store_id, SUM(total_due) AS revenue FROM combos GROUP BY store_id),
top AS (SELECT row_number() OVER (ORDER BY revenue DESC, store_id) AS rank, store_id, revenue
        FROM store_rev ORDER BY revenue DESC, store_id LIMIT 30),
excluded AS (SELECT DISTINCT ua.city, ua.state_name FROM store_addresses sa
             JOIN stores s ON s.store_id = sa.store_id
             JOIN us_addr ua ON ua.address_id = sa.address_id
             WHERE sa.store_id IN (SELECT store_id FROM top)),
ind_orders AS (SELECT o.* FROM order_headers o WHERE EXISTS
               (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id AND c.store_id IS NULL)),
lines AS (SELECT d.order_id, d.line_total, cat.name AS category FROM order_details d
          JOIN products p ON p.product_id = d.product_id
          LEFT JOIN product_subcategories sc ON sc.subcategory_id = p.subcategory_id
          LEFT JOIN product_categories cat ON cat.category_id = sc.category_id),
coverage AS (SELECT aa.city, aa.state_name, COUNT(DISTINCT l.category) AS category_count
             FROM ind_orders o JOIN any_addr aa ON aa.address_id = o.ship_to_address_id
             JOIN lines l ON l.order_id = o.order_id GROUP BY aa.city, aa.state_name),
prefix_counts AS (SELECT city, state_name,
                    CASE WHEN regexp_matches(postal_code, '^[0-9]{3}')
                         THEN CAST(substr(postal_code, 1, 3) AS INTEGER) END AS prefix,
                    COUNT(*) AS n FROM any_addr GROUP BY ALL),
zip AS (SELECT city, state_name,
          (SELECT p2.prefix FROM prefix_counts p2 WHERE p2.city = p.city
             AND p2.state_name = p.state_name AND p2.prefix IS NOT NULL
           ORDER BY p2.n DESC, p2.prefix LIMIT 1) AS zip_prefix
        FROM (SELECT DISTINCT city, state_name FROM prefix_counts) p),
metrics AS (SELECT ua.city, ua.state_name, SUM(o.total_due) AS total_revenue,
              COUNT(DISTINCT o.customer_id) AS customer_count, COUNT(DISTINCT o.order_id) AS order_count
            FROM ind_orders o JOIN us_addr ua ON ua.address_id = o.ship_to_address_id
            WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.city = ua.city AND e.state_name = ua.state_name)
              AND EXISTS (SELECT 1 FROM coverage cv WHERE cv.city = ua.city
                          AND cv.state_name = ua.state_name AND cv.category_count >= 3)
            GROUP BY ua.city, ua.state_name),
city_metrics AS (SELECT m.city, m.state_name, m.total_revenue, m.customer_count, m.order_count,
                   CAST(CAST(m.total_revenue * 10000 AS HUGEINT) // m.order_count AS DECIMAL(38, 0))
                     / 10000 AS avg_order_value, z.zip_prefix
                 FROM metrics m LEFT JOIN zip z USING (city, state_name)),
pick1 AS (SELECT * FROM city_metrics ORDER BY total_revenue DESC, city, state_name LIMIT 1),
pick2 AS (SELECT c.* FROM city_metrics c, pick1 p
          WHERE c.zip_prefix IS NOT NULL AND abs(c.zip_prefix - p.zip_prefix) > 20
          ORDER BY c.total_revenue DESC, c.city, c.state_name LIMIT 1),
picks AS (SELECT 1 AS pick, city, state_name, zip_prefix, total_revenue FROM pick1
          UNION ALL SELECT 2, city, state_name, zip_prefix, total_revenue FROM pick2),
pick_addr AS (SELECT aa.address_id, aa.city, aa.state_name FROM any_addr aa
              JOIN picks p ON p.city = aa.city AND p.state_name = aa.state_name)
"""

TOP_RESELLERS_SQL = _BASE + "SELECT rank, store_id, revenue FROM top"

RESELLER_LEADERBOARD_SQL = _BASE + """
SELECT row_number() OVER (ORDER BY total_sales DESC, store_id, city, state_name) AS rank,
       store_id, store_name, city, state_name, total_sales
FROM (SELECT store_id, store_name, city, state_name, SUM(total_due) AS total_sales
      FROM combos GROUP BY ALL) g
ORDER BY total_sales DESC, store_id, city, state_name LIMIT 30"""

EXCLUDED_CITIES_SQL = _BASE + "SELECT city, state_name FROM excluded"

CITY_ZIP_PREFIX_SQL = _BASE + "SELECT city, state_name, zip_prefix FROM zip"

CITY_CATEGORY_COVERAGE_SQL = _BASE + "SELECT city, state_name, category_count FROM coverage"

CITY_METRICS_SQL = _BASE + """
SELECT city, state_name, total_revenue, customer_count, order_count, avg_order_value, zip_prefix
FROM city_metrics"""

RANK_CITIES_SQL = _BASE + """
SELECT city, state_name, zip_prefix, total_revenue, customer_count, order_count, avg_order_value,
       revenue_rank FROM (
  SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank FROM city_metrics)
ORDER BY total_revenue DESC, city, state_name LIMIT 20"""

PICK_SITES_SQL = _BASE + "SELECT * FROM picks"

CATEGORY_BREAKDOWN_SQL = _BASE + """
SELECT pa.city, pa.state_name,
       COALESCE(SUM(CASE WHEN l.category = 'Bikes' THEN l.line_total END), 0) AS bikes,
       COALESCE(SUM(CASE WHEN l.category = 'Clothing' THEN l.line_total END), 0) AS clothing,
       COALESCE(SUM(CASE WHEN l.category = 'Accessories' THEN l.line_total END), 0) AS accessories
FROM ind_orders o JOIN pick_addr pa ON pa.address_id = o.ship_to_address_id
JOIN lines l ON l.order_id = o.order_id
GROUP BY pa.city, pa.state_name"""

YEARLY_TREND_SQL = _BASE + """
SELECT pa.city, pa.state_name, CAST(year(o.order_date) AS INTEGER) AS order_year,
       COUNT(DISTINCT o.order_id) AS order_count, SUM(o.total_due) AS yearly_revenue
FROM ind_orders o JOIN pick_addr pa ON pa.address_id = o.ship_to_address_id
WHERE year(o.order_date) >= (SELECT max(year(order_date)) FROM order_headers) - 2
GROUP BY ALL ORDER BY pa.city, order_year"""

SITE_SELECTION_FUNNEL_SQL = _BASE + """
, sales AS (SELECT DISTINCT ua.city, ua.state_name FROM ind_orders o
            JOIN us_addr ua ON ua.address_id = o.ship_to_address_id)
SELECT (SELECT COUNT(*) FROM sales) AS with_sales,
       (SELECT COUNT(*) FROM sales s WHERE NOT EXISTS (SELECT 1 FROM excluded e
          WHERE e.city = s.city AND e.state_name = s.state_name)) AS not_excluded,
       (SELECT COUNT(*) FROM city_metrics) AS eligible"""

FANOUT_ONLY_RESELLERS_SQL = _BASE + """
, single AS (SELECT c.store_id, SUM(o.total_due) AS single_revenue FROM order_headers o
             JOIN customers c ON c.customer_id = o.customer_id
             WHERE c.store_id IN (SELECT store_id FROM combos) GROUP BY c.store_id),
single_top AS (SELECT store_id FROM single ORDER BY single_revenue DESC, store_id LIMIT 30),
rows AS (SELECT sa.store_id, COUNT(*) AS us_address_rows FROM store_addresses sa
         JOIN us_addr ua ON ua.address_id = sa.address_id GROUP BY sa.store_id)
SELECT t.store_id, t.rank, t.revenue, s.single_revenue, r.us_address_rows
FROM top t JOIN single s USING (store_id) JOIN rows r USING (store_id)
WHERE t.store_id NOT IN (SELECT store_id FROM single_top)"""

CITY_CATEGORY_REVENUE_SQL = _BASE + """
SELECT ua.city, ua.state_name, l.category, SUM(l.line_total) AS line_revenue, COUNT(*) AS lines
FROM ind_orders o JOIN us_addr ua ON ua.address_id = o.ship_to_address_id
JOIN lines l ON l.order_id = o.order_id GROUP BY ALL"""

CITY_TREND_DIRECTION_SQL = _BASE + """
, trend AS (SELECT pa.city, pa.state_name, year(o.order_date) AS order_year, SUM(o.total_due) AS rev
            FROM ind_orders o JOIN pick_addr pa ON pa.address_id = o.ship_to_address_id
            WHERE year(o.order_date) >= (SELECT max(year(order_date)) FROM order_headers) - 2
            GROUP BY ALL),
ends AS (SELECT city, state_name, min(order_year) AS first_year, max(order_year) AS last_year
         FROM trend GROUP BY ALL)
SELECT e.city, e.state_name, CAST(e.first_year AS INTEGER) AS first_year,
       CAST(e.last_year AS INTEGER) AS last_year, f.rev AS first_revenue, l.rev AS last_revenue,
       CASE WHEN l.rev > f.rev THEN 'growing' WHEN l.rev < f.rev THEN 'declining' ELSE 'flat' END
         AS direction
FROM ends e JOIN trend f ON f.city = e.city AND f.state_name = e.state_name AND f.order_year = e.first_year
JOIN trend l ON l.city = e.city AND l.state_name = e.state_name AND l.order_year = e.last_year"""

CITY_SITE_SCORES_SQL = _BASE + """
SELECT c.city, c.state_name, c.zip_prefix, c.total_revenue,
       CAST(rank() OVER (ORDER BY c.total_revenue DESC) AS INTEGER) AS revenue_rank, p.pick,
       abs(c.zip_prefix - p1.zip_prefix) AS distance_1, abs(c.zip_prefix - p2.zip_prefix) AS distance_2,
       p.pick IS NULL AND (p2.city IS NULL OR c.total_revenue > p2.total_revenue OR (c.total_revenue = p2.total_revenue
         AND (c.city < p2.city OR (c.city = p2.city AND c.state_name < p2.state_name)))) AS passed_over
FROM city_metrics c LEFT JOIN picks p ON p.city = c.city AND p.state_name = c.state_name
LEFT JOIN pick1 p1 ON TRUE LEFT JOIN pick2 p2 ON TRUE"""

_SPEND = _BASE + """
, spend AS (SELECT c.city, c.state_name, o.customer_id, SUM(o.total_due) AS spend FROM city_metrics c
            JOIN us_addr ua ON ua.city = c.city AND ua.state_name = c.state_name
            JOIN ind_orders o ON o.ship_to_address_id = ua.address_id GROUP BY ALL)"""

METRO_DEMAND_SQL = _SPEND + """
, area AS (SELECT a.city, a.state_name, a.zip_prefix, b.city AS other_city, b.state_name AS other_state, b.total_revenue
           FROM city_metrics a JOIN city_metrics b
             ON abs(a.zip_prefix - b.zip_prefix) <= 20 OR (a.city = b.city AND a.state_name = b.state_name)),
buyers AS (SELECT a.city, a.state_name, COUNT(DISTINCT s.customer_id) AS n FROM area a
           JOIN spend s ON s.city = a.other_city AND s.state_name = a.other_state GROUP BY ALL)
SELECT a.city, a.state_name, a.zip_prefix, COUNT(*) AS metro_cities, SUM(a.total_revenue) AS metro_revenue,
       any_value(b.n) AS metro_customers
FROM area a JOIN buyers b ON b.city = a.city AND b.state_name = a.state_name GROUP BY a.city, a.state_name, a.zip_prefix"""

CITY_CUSTOMER_CONCENTRATION_SQL = _SPEND + """
, summed AS (SELECT city, state_name, spend, row_number() OVER w AS n, SUM(spend) OVER w AS so_far FROM spend
             WINDOW w AS (PARTITION BY city, state_name ORDER BY spend DESC, customer_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT c.city, c.state_name, c.total_revenue, c.customer_count, MAX(s.spend) AS top_spend,
       MIN(CASE WHEN 2 * s.so_far >= c.total_revenue THEN s.n END) AS half_customers
FROM city_metrics c JOIN summed s ON s.city = c.city AND s.state_name = c.state_name GROUP BY ALL"""


_NEAR = _BASE + """
, near AS (SELECT p.pick, z.city, z.state_name, p.city = z.city AND p.state_name = z.state_name AS same_city,
                  CASE WHEN p.city = z.city AND p.state_name = z.state_name THEN 0 ELSE abs(p.zip_prefix - z.zip_prefix) END AS distance
           FROM zip z JOIN picks p ON abs(p.zip_prefix - z.zip_prefix) <= 20 OR (p.city = z.city AND p.state_name = z.state_name))"""

RESELLER_OVERLAP_SQL = _NEAR + """
, bought AS (SELECT c.store_id, SUM(o.total_due) AS total FROM customers c JOIN order_headers o USING (customer_id) GROUP BY ALL)
SELECT n.pick, s.store_id, s.name AS store_name, bool_or(n.same_city) AS same_city, MIN(n.distance) AS distance,
       coalesce(any_value(b.total), 0) AS wholesale_revenue, s.store_id IN (SELECT store_id FROM top) AS top_reseller
FROM stores s JOIN store_addresses sa USING (store_id) JOIN us_addr ua USING (address_id)
JOIN near n ON n.city = ua.city AND n.state_name = ua.state_name LEFT JOIN bought b ON b.store_id = s.store_id
GROUP BY n.pick, s.store_id, s.name"""

STORE_ASSORTMENT_SQL = _NEAR + """
, sold AS (SELECT n.pick, d.product_id, cat.name AS category, SUM(d.order_qty) AS units, SUM(d.line_total) AS revenue,
                  COUNT(DISTINCT o.customer_id) AS customers
           FROM near n JOIN city_metrics m ON m.city = n.city AND m.state_name = n.state_name
           JOIN us_addr ua ON ua.city = n.city AND ua.state_name = n.state_name
           JOIN ind_orders o ON o.ship_to_address_id = ua.address_id
           JOIN order_details d ON d.order_id = o.order_id JOIN products p ON p.product_id = d.product_id
           LEFT JOIN product_subcategories sc ON sc.subcategory_id = p.subcategory_id
           LEFT JOIN product_categories cat ON cat.category_id = sc.category_id
           WHERE p.sell_end_date IS NULL AND p.discontinued_date IS NULL AND cat.name IS DISTINCT FROM 'Components' GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY pick ORDER BY revenue DESC) AS revenue_rank FROM sold"""

CITY_SPELLINGS_SQL = _BASE + """
, named AS (SELECT aa.city, aa.state_name, COUNT(DISTINCT aa.address_id) AS addresses, coalesce(SUM(o.total_due), 0) AS revenue,
                   trim(regexp_replace(nfc_normalize(aa.city), '\\s+', ' ', 'g')) AS name
            FROM any_addr aa LEFT JOIN ind_orders o ON o.ship_to_address_id = aa.address_id GROUP BY ALL),
usual AS (SELECT state_name, lower(name) AS key, name, SUM(addresses) AS n FROM named GROUP BY state_name, name
          QUALIFY row_number() OVER (PARTITION BY state_name, lower(name) ORDER BY SUM(addresses) DESC, name DESC) = 1)
SELECT d.city, d.state_name, u.name AS standard_city, d.addresses, d.revenue,
       SUM(d.revenue) OVER (PARTITION BY d.state_name, lower(d.name)) AS city_revenue
FROM named d JOIN usual u ON u.state_name = d.state_name AND u.key = lower(d.name)"""
