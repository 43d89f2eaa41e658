"""DuckDB SQL for the risk queries that do not require a model. Views are named after the input tables."""

from tallyworks.plans.delivery.sql import DELIVERY_FEATURES, ORDER_TIMING

_CATEGORICAL = "customer_state, seller_state, product_category_mode"

ORDERS_TIME_SPLIT = """
SELECT order_id, row_number() OVER (ORDER BY order_purchase_timestamp, order_id) AS position,
       CASE WHEN 5 * row_number() OVER (ORDER BY order_purchase_timestamp, order_id) <= 4 * count(*) OVER ()
            THEN 'train' ELSE 'test' END AS data_split
FROM shop_orders
WHERE order_status = 'delivered'
"""

CLASS_BALANCE = f"""
SELECT count(*) FILTER (late_delivery = 1) AS positives, count(*) FILTER (late_delivery = 0) AS negatives,
       avg(late_delivery) AS positive_rate, greatest(1, negatives / greatest(1, positives)) AS positive_weight
FROM ({ORDER_TIMING}) JOIN ({ORDERS_TIME_SPLIT}) USING (order_id)
WHERE data_split = 'train'
"""

_FEATURE_IMPUTATION_CTES = f"""
WITH features AS (
    SELECT * EXCLUDE (order_purchase_timestamp, late_delivery, position)
    FROM ({DELIVERY_FEATURES}) JOIN ({ORDERS_TIME_SPLIT}) USING (order_id)
),
numbers AS (
    FROM (SELECT order_id, data_split, COLUMNS(* EXCLUDE (order_id, data_split, {_CATEGORICAL}))::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (order_id, data_split))))
),
texts AS (
    SELECT *, count(text) OVER (PARTITION BY data_split, feature, text) AS frequency
    FROM (SELECT order_id, data_split, {_CATEGORICAL} FROM features)
    UNPIVOT INCLUDE NULLS (text FOR feature IN ({_CATEGORICAL}))
),
fills AS (
    SELECT feature, 'numeric' AS role, count(*) - count(number) AS missing_count, median(number) AS fill_number,
           NULL::VARCHAR AS fill_text
    FROM numbers WHERE data_split = 'train' GROUP BY feature
    UNION ALL
    SELECT feature, 'categorical', count(*) - count(text), NULL, first(text ORDER BY frequency DESC, text)
    FROM texts WHERE data_split = 'train' GROUP BY feature
)
"""

FEATURE_FILL_VALUES = f"{_FEATURE_IMPUTATION_CTES} SELECT * FROM fills"

FEATURE_MATRIX = f"""
{_FEATURE_IMPUTATION_CTES}
SELECT order_id, feature, data_split, coalesce(number, fill_number) AS value
FROM numbers JOIN fills USING (feature)
WHERE fill_number IS NOT NULL
UNION ALL
SELECT order_id, own.feature || '=' || coalesce(text, fill_text), data_split, 1
FROM texts own JOIN fills USING (feature)
WHERE coalesce(text, fill_text) IN (SELECT text FROM texts WHERE data_split = 'train' AND feature = own.feature)
"""

RISK_FACET_VALUES = f"""
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value) AS position
FROM (SELECT DISTINCT facet, value FROM ({DELIVERY_FEATURES}) UNPIVOT (value FOR facet IN ({_CATEGORICAL})))
"""

ORDERS_SAMPLE = """
SELECT order_id, order_purchase_timestamp,
       row_number() OVER (ORDER BY md5('42:' || order_id), order_id)::INT AS position
FROM shop_orders
WHERE order_status = 'delivered'
QUALIFY position <= 500
"""
