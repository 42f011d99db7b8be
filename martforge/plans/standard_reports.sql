-- Revenue reports over the stored star tables.

-- 1: revenue per day, from sales headers
SELECT d.full_date, CAST(SUM(s.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM (SELECT date_id, SUM(discountedtotal) AS discountedtotal FROM fact_sales GROUP BY date_id) s
JOIN dim_date d ON d.date_id = s.date_id
GROUP BY d.full_date
ORDER BY d.full_date;

-- 2: the ten titles with the most item revenue; an unknown revenue comes first
SELECT p.title, CAST(SUM(i.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM (SELECT product_id, SUM(discountedtotal) AS discountedtotal FROM fact_sales_items GROUP BY product_id) i
JOIN dim_products p ON p.product_id = i.product_id
GROUP BY p.title
ORDER BY revenue DESC NULLS FIRST, p.title NULLS LAST
LIMIT 10;

-- 3: revenue per state of the buyer
SELECT u.address_state, CAST(SUM(s.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM (SELECT user_id, SUM(discountedtotal) AS discountedtotal FROM fact_sales GROUP BY user_id) s
JOIN dim_users u ON u.user_id = s.user_id
GROUP BY u.address_state
ORDER BY revenue DESC NULLS FIRST, u.address_state NULLS LAST;

-- 4: revenue per month
SELECT DATE_FORMAT(d.full_date, 'yyyy-MM') AS year_month, CAST(SUM(s.discountedtotal) AS DECIMAL(25, 2)) AS revenue
FROM (SELECT date_id, SUM(discountedtotal) AS discountedtotal FROM fact_sales GROUP BY date_id) s
JOIN dim_date d ON d.date_id = s.date_id
GROUP BY year_month
ORDER BY year_month;

-- 5: the 20 best-selling titles with the share of all revenue that they and better ones make up.
-- Titles are added up per revenue first, so the running sum has at most 20 rows.
WITH titles AS (
  SELECT p.title, CAST(SUM(i.discountedtotal) AS DECIMAL(25, 2)) AS revenue
  FROM (SELECT product_id, SUM(discountedtotal) AS discountedtotal FROM fact_sales_items GROUP BY product_id) i
  JOIN dim_products p ON p.product_id = i.product_id
  GROUP BY p.title
  HAVING revenue IS NOT NULL
),
steps AS (
  SELECT revenue, SUM(revenue) AS added FROM titles GROUP BY revenue ORDER BY revenue DESC LIMIT 20
),
reached AS (
  SELECT revenue, SUM(added) OVER (ORDER BY revenue DESC) AS so_far FROM steps
)
SELECT t.title, t.revenue,
  ROUND(100.0D * CAST(r.so_far AS DOUBLE) / NULLIF(CAST((SELECT SUM(revenue) FROM titles) AS DOUBLE), 0), 2) AS cumulative_pct
FROM titles t JOIN reached r ON r.revenue = t.revenue
ORDER BY t.revenue DESC, t.title NULLS LAST
LIMIT 20;
