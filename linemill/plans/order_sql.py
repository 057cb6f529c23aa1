"""SQL stating the expected results of the order jobs, written for DuckDB over the input tables."""

VALID_ORDER_LINES_CTE = r"""
ord_split AS (
  SELECT path, "offset",
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM order_lines
),
ord_valid AS (
  SELECT path, "offset", CAST(f[1] AS BIGINT) AS order_id, f[2] AS product_id,
         CAST(trim(f[3], ' ') AS DOUBLE) AS price
  FROM ord_split
  WHERE len(f) >= 3
    AND regexp_full_match(f[1], '[0-9]{1,18}')
    AND regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)"""

VALID_ORDER_LINES_SQL = f"""
WITH {VALID_ORDER_LINES_CTE}
SELECT path, "offset", order_id, product_id, price FROM ord_valid
"""

MAX_PRICE_PER_ORDER_SQL = f"""
WITH {VALID_ORDER_LINES_CTE}
SELECT order_id, max(price) AS price FROM ord_valid GROUP BY order_id
"""

ORDER_LINES_BY_ID_AND_PRICE_SQL = f"""
WITH {VALID_ORDER_LINES_CTE}
SELECT row_number() OVER (ORDER BY order_id, price DESC, product_id, path, "offset") AS position,
       order_id, price, product_id, path, "offset"
FROM ord_valid
"""

TOP_PRODUCT_PER_ORDER_SQL = f"""
WITH {VALID_ORDER_LINES_CTE}
SELECT order_id, product_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, product_id) AS rn FROM ord_valid
) WHERE rn = 1
"""

TOP_LINES_PER_ORDER_SQL = f"""
WITH {VALID_ORDER_LINES_CTE}
SELECT order_id, CAST(rank AS INTEGER) AS rank, product_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, product_id, path, "offset") AS rank
  FROM ord_valid
) WHERE rank <= 3
"""

TOP_ORDERS_BY_MAX_PRICE_SQL = f"""
SELECT position, order_id, price FROM (
  SELECT row_number() OVER (ORDER BY price DESC, order_id) AS position, order_id, price
  FROM ({MAX_PRICE_PER_ORDER_SQL})
) WHERE position <= 10
"""

PRODUCTS_PER_ORDER_SQL = f"""
WITH {VALID_ORDER_LINES_CTE}
SELECT order_id, string_agg(product_id, ' ' ORDER BY product_id) AS products, count(*) AS lines
FROM ord_valid GROUP BY order_id
"""

LINES_ABOVE_TEN_TIMES_MEDIAN_PRICE_SQL = f"""
WITH {VALID_ORDER_LINES_CTE},
usual AS (SELECT product_id, median(price) AS median_price FROM ord_valid GROUP BY product_id)
SELECT path, "offset", order_id, product_id, price, median_price
FROM ord_valid JOIN usual USING (product_id)
WHERE median_price > 0 AND price > 10 * median_price
"""

PRODUCTS_SHARING_FIVE_ORDERS_SQL = f"""
WITH {VALID_ORDER_LINES_CTE},
baskets AS (SELECT DISTINCT order_id, product_id FROM ord_valid),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS with_product_id, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT pairs.product_id, with_product_id, orders, orders / x.n AS confidence,
       orders / x.n / (y.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs JOIN sold x ON x.product_id = pairs.product_id JOIN sold y ON y.product_id = with_product_id
"""

PRODUCTS_BY_REVENUE_CLASS_SQL = f"""
WITH {VALID_ORDER_LINES_CTE},
products AS (
  SELECT product_id, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
  FROM ord_valid GROUP BY product_id
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS position, greatest(revenue, 0) AS earned FROM products
),
shares AS (
  SELECT *, 100 * coalesce(sum(earned) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(earned) OVER () AS total
  FROM ranked
)
SELECT position, product_id, orders, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN before < 80 * total THEN 'A' WHEN before < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM shares
"""
