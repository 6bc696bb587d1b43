"""DuckDB reference SQL for the invoice queries, named after the corresponding functions."""

PRICED_LINES = """
SELECT l_orderkey AS invoice_id, l_partkey AS product_id, l_quantity AS quantity,
    l_quantity * p_retailprice AS amount
FROM lineitem LEFT JOIN part ON p_partkey = l_partkey"""

INVOICE_TOTALS = f"""
SELECT invoice_id, sum(amount) AS total, sum(quantity) AS number_of_items
FROM ({PRICED_LINES}) GROUP BY 1"""

DISCOUNT_QUOTES = f"""
SELECT *, if(number_of_items > 5, total * 0.9, total) AS disc_price FROM ({INVOICE_TOTALS})"""

DISCOUNT_INVOICES = f"""
SELECT o_orderkey, o_custkey, o_totalprice, disc_price
FROM orders LEFT JOIN ({DISCOUNT_QUOTES}) ON invoice_id = o_orderkey"""

RECONCILE_INVOICES = f"""
SELECT coalesce(o_orderkey, t.invoice_id) AS invoice_id, o_totalprice AS billed, total, CASE
    WHEN t.invoice_id IS NULL THEN 'no_lines' WHEN o_orderkey IS NULL THEN 'no_invoice'
    WHEN billed - total IS NULL THEN 'unpriced' WHEN abs(billed - total) >= 0.005 THEN 'differs'
    ELSE 'agrees' END AS finding
FROM orders FULL JOIN ({INVOICE_TOTALS}) t ON t.invoice_id = o_orderkey"""

INVOICE_AVERAGE_PRICE = f"""
SELECT if(count(amount) = count(*), round_even(avg(amount), 2), NULL) AS avg_ext_price
FROM ({PRICED_LINES})"""

INVOICE_TOTAL_REGRESSION = f"""
SELECT count(*) AS num_invoices, covar_pop(x, y) / nullif(var_pop(x), 0) AS slope,
    avg(y) - slope * avg(x) AS intercept,
    slope * covar_pop(x, y) / nullif(var_pop(y), 0) AS r_squared
FROM ({INVOICE_TOTALS}) t(invoice_id, y, x) WHERE x + y IS NOT NULL"""

SALES_PER_PRODUCT = f"""
SELECT product_id, sum(quantity) AS items_sold, sum(amount) AS revenue
FROM ({PRICED_LINES}) GROUP BY 1"""

INVOICES_AWAITING_PRICE = "SELECT *, NULL::DOUBLE AS disc_price FROM orders"

INVOICES_WITHOUT_PRICES = "SELECT * EXCLUDE (o_totalprice) FROM orders"
