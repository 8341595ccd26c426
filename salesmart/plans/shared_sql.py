"""SQL fragments shared by the SQL statements that state what each plan returns.

Each plan module keeps, beside its DataFrame code, a plain SQL statement that
states what the plan returns over the four source tables (registered as views
``customers``, ``products``, ``order_headers`` and ``order_items``). The tests
run those statements in DuckDB and compare. These fragments are the common
WITH-clauses: distinct order lines, fact lines, customer spend and segment.
"""

# Distinct order lines whose order_id matches a header (exact repeats once).
MATCHED_LINES = """
matched AS (
  SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price,
         h.customer_id, h.order_date, h.total_amount, h.status
  FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price
        FROM order_items WHERE order_id IS NOT NULL) l
  JOIN order_headers h ON h.order_id = l.order_id
)"""

# Fact lines: matched lines whose header has an order date, with money.
FACT_LINES = MATCHED_LINES + """,
fact AS (
  SELECT m.*,
         CAST(m.quantity * m.unit_price AS DECIMAL(18,2)) AS line_total,
         CAST(round(CAST(m.quantity * m.unit_price AS DECIMAL(18,2)) * 0.3, 2) AS DECIMAL(18,2)) AS profit,
         CAST(date_trunc('month', m.order_date) AS DATE) AS month
  FROM matched m WHERE m.order_date IS NOT NULL
)"""

# Spend per customer from all headers, and its segment.
SPEND = """
spend AS (
  SELECT customer_id,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS spend,
         CASE WHEN coalesce(sum(total_amount), 0) > 1000 THEN 'Premium'
              WHEN coalesce(sum(total_amount), 0) > 500 THEN 'Gold'
              ELSE 'Standard' END AS customer_segment
  FROM order_headers WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

# Outer white space as Python's str.strip() sees it, for RE2.
STRIP_RE = r"'^[\s\x{1c}-\x{1f}\x{85}\v\pZ]+|[\s\x{1c}-\x{1f}\x{85}\v\pZ]+$'"


def text_key_sql(expr: str) -> str:
    """SQL for the comparison key of a text column: stripped and lower-cased."""
    return f"lower(regexp_replace({expr}, {STRIP_RE}, '', 'g'))"


# Category key per product.
PRODUCT_CATEGORY = f"""
pcat AS (SELECT product_id, {text_key_sql('category')} AS category FROM products)"""
