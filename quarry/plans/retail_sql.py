"""Independent DuckDB statements of the results of the retail jobs, over views ``transactions`` and ``customers``."""

BRANDS_OVER_COST = "SELECT DISTINCT brand FROM transactions WHERE standard_cost > 1500"

APPROVED_IN_PERIOD = """
SELECT * FROM transactions
WHERE transaction_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-09' AND order_status = 'Approved'
"""

SENIOR_TITLES = """
SELECT job_title FROM customers
WHERE job_industry_category IN ('IT', 'Financial Services') AND job_title LIKE 'Senior%'
"""

FINANCIAL_SERVICES_BRANDS = """
SELECT t.brand FROM transactions t FULL OUTER JOIN customers c ON t.customer_id = c.customer_id
WHERE c.job_industry_category = 'Financial Services'
"""

ONLINE_BIKE_BUYERS = """
SELECT c.first_name, c.last_name FROM transactions t FULL OUTER JOIN customers c ON t.customer_id = c.customer_id
WHERE t.brand IN ('Giant Bicycles', 'Norco Bicycles', 'Trek Bicycles') AND t.online_order = TRUE
ORDER BY c.first_name NULLS LAST, c.last_name NULLS LAST LIMIT 10
"""

CUSTOMERS_WITHOUT_TRANSACTIONS = """
SELECT DISTINCT first_name, last_name FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM transactions)
"""

BUYERS_OF_MAX_COST = """
SELECT DISTINCT c.first_name, c.last_name FROM transactions t FULL OUTER JOIN customers c ON t.customer_id = c.customer_id
WHERE t.standard_cost = (SELECT max(standard_cost) FROM transactions) AND c.job_industry_category = 'IT'
"""

BUYERS_IN_PERIOD = """
SELECT DISTINCT c.first_name, c.last_name FROM transactions t FULL OUTER JOIN customers c ON t.customer_id = c.customer_id
WHERE t.transaction_date BETWEEN DATE '2017-07-07' AND DATE '2017-07-17' AND c.job_industry_category IN ('IT', 'Health')
"""

_ENTITIES = """
WITH tx AS (SELECT transaction_id, product_id, customer_id, transaction_date, online_order, order_status FROM transactions),
products AS (SELECT DISTINCT product_id, brand, product_line, product_class, product_size, list_price, standard_cost
             FROM transactions WHERE brand IS NOT NULL),
cust AS (SELECT DISTINCT customer_id, first_name, last_name, gender, dob, job_title, wealth_segment,
                deceased_indicator, owns_car, address FROM customers),
jobs AS (SELECT DISTINCT job_title, job_industry_category FROM customers WHERE job_title IS NOT NULL),
addresses AS (SELECT DISTINCT address, postcode, state, country, property_valuation FROM customers)
"""

ENTITY_ROW_COUNTS = _ENTITIES + """
SELECT 'transactions' AS entity, count(*) AS rows, count(DISTINCT transaction_id) AS keys FROM tx
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM products
UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id) FROM cust
UNION ALL SELECT 'jobs', count(*), count(DISTINCT job_title) FROM jobs
UNION ALL SELECT 'addresses', count(*), count(DISTINCT address) FROM addresses
"""

DECLARED_TABLE_ROW_COUNTS = _ENTITIES + """
SELECT 'transactions' AS table_name, count(*) AS row_count FROM tx
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'jobs', count(*) FROM jobs
UNION ALL SELECT 'addresses', count(*) FROM addresses
"""

PRIMARY_KEY_VIOLATIONS = _ENTITIES + """
SELECT * FROM (
  SELECT 'transactions' AS entity, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM (SELECT DISTINCT * FROM tx) GROUP BY transaction_id
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), count(*) FROM products GROUP BY product_id
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), count(*) FROM cust GROUP BY customer_id
  UNION ALL SELECT 'jobs', job_title, count(*) FROM jobs GROUP BY job_title
  UNION ALL SELECT 'addresses', address, count(*) FROM addresses GROUP BY address)
WHERE key_value IS NULL OR occurrences > 1
"""

FOREIGN_KEY_VIOLATIONS = """
SELECT 'customer' AS relation, customer_id AS key_value, count(*) AS child_rows FROM transactions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*) FROM transactions
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM transactions WHERE brand IS NOT NULL AND product_id IS NOT NULL)
GROUP BY product_id
"""
