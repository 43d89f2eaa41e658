"""The order and seller queries in DuckDB SQL, over views named after the input tables."""

from tallyworks.plans.delivery.orders import TIMESTAMP_STRING_COLUMNS

# A timestamp string is valid if it round-trips unchanged through parsing and formatting.
_PARSED_TIMESTAMPS = ", ".join(
    f"""CASE WHEN strftime(try_cast({name} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {name}
        THEN try_cast({name} AS TIMESTAMP) END AS {name}"""
    for name in TIMESTAMP_STRING_COLUMNS
)
_NON_NULL_TIMESTAMP_COUNT = " + ".join(
    f"({name} IS NOT NULL)::INT" for name in TIMESTAMP_STRING_COLUMNS
)

TYPED_ORDERS = f"""
SELECT * EXCLUDE (texts), texts - ({_NON_NULL_TIMESTAMP_COUNT}) AS unreadable_times
FROM (SELECT order_id, order_status, order_purchase_timestamp, {_NON_NULL_TIMESTAMP_COUNT} AS texts, {_PARSED_TIMESTAMPS} FROM shop_orders)
"""

_IS_LATE = "coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INT"

ORDER_TIMING = f"""
SELECT order_id, order_purchase_timestamp, (isodow(order_purchase_timestamp) - 1)::INT AS order_weekday,
       month(order_purchase_timestamp)::INT AS order_month, (order_weekday >= 5)::INT AS is_weekend_purchase,
       (order_month = 12)::INT AS is_holiday_period,
       (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS sla_days,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 86400e6 AS approval_delay_days,
       {_IS_LATE} AS late_delivery
FROM ({TYPED_ORDERS})
WHERE order_status = 'delivered'
"""

BASKET_FEATURES = """
WITH lines AS (
    SELECT *, count(product_category_name) OVER (PARTITION BY order_id, product_category_name) AS category_lines,
           count(seller_state) OVER (PARTITION BY order_id, seller_state) AS state_lines
    FROM order_lines
    LEFT JOIN products USING (product_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN shop_orders USING (order_id)
)
SELECT order_id, count(*) AS n_items, count(DISTINCT seller_id) AS n_sellers,
       coalesce(sum(price) FILTER (NOT isnan(price)), 0) AS total_price,
       coalesce(sum(freight_value) FILTER (NOT isnan(freight_value)), 0) AS total_freight,
       avg(product_weight_g) FILTER (NOT isnan(product_weight_g)) AS avg_product_weight_g,
       avg(product_length_cm) FILTER (NOT isnan(product_length_cm))
           * avg(product_height_cm) FILTER (NOT isnan(product_height_cm))
           * avg(product_width_cm) FILTER (NOT isnan(product_width_cm)) AS avg_product_volume_cm3,
       first(product_category_name ORDER BY category_lines DESC, product_category_name) AS product_category_mode,
       first(seller_state ORDER BY state_lines DESC, seller_state) AS seller_state_mode,
       avg((epoch_us(shipping_limit_date) - epoch_us(order_purchase_timestamp)) / 86400e6)
           AS avg_shipping_limit_gap_days
FROM lines
GROUP BY order_id
"""

ZIP_CENTROIDS = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS lat,
       avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS lng
FROM geo_points
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY ALL
"""

ORDER_DISTANCE = f"""
WITH centroids AS ({ZIP_CENTROIDS}),
origins AS (
    SELECT order_id, count(DISTINCT seller_id) AS n_sellers, min(seller_state) AS state,
           avg(lat) AS lat, avg(lng) AS lng
    FROM order_lines
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN centroids ON zip_code_prefix = seller_zip_code_prefix
    GROUP BY order_id
),
routes AS (
    SELECT order_id, customer_state, CASE WHEN n_sellers = 1 THEN state ELSE 'MULTI' END AS seller_state,
           2 * 6371 * asin(sqrt(sin(radians(o.lat - c.lat) / 2) ** 2
               + cos(radians(o.lat)) * cos(radians(c.lat)) * sin(radians(o.lng - c.lng) / 2) ** 2)) AS km
    FROM shop_orders
    LEFT JOIN origins o USING (order_id)
    LEFT JOIN centroids c ON zip_code_prefix = customer_zip_code_prefix
    WHERE order_status = 'delivered'
)
SELECT order_id, customer_state, seller_state, coalesce(customer_state = seller_state, false)::INT AS same_state,
       CASE WHEN km < 1e-6 THEN 0 ELSE km END AS geo_distance_km
FROM routes
"""

_ORDER_SELLERS = (
    "(SELECT DISTINCT order_id, seller_id FROM order_lines WHERE seller_id IS NOT NULL)"
)

SELLER_DELAY_HISTORY = f"""
SELECT order_id, seller_id, count(*) OVER earlier AS prior_orders,
       coalesce(avg(late_delivery) OVER earlier, 0) AS delay_rate
FROM ({ORDER_TIMING}) JOIN {_ORDER_SELLERS} USING (order_id)
WINDOW earlier AS (PARTITION BY seller_id ORDER BY order_purchase_timestamp, order_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

SELLER_DELAY_KNOWN = f"""
WITH pairs AS (SELECT *, {_IS_LATE} AS late FROM ({TYPED_ORDERS}) JOIN {_ORDER_SELLERS} USING (order_id))
SELECT own.order_id, own.seller_id, count(other.late) AS known_orders, coalesce(avg(other.late), 0) AS delay_rate
FROM pairs own
LEFT JOIN pairs other
    ON other.seller_id = own.seller_id AND other.order_id <> own.order_id AND other.order_status = 'delivered'
    AND other.order_delivered_customer_date <= own.order_purchase_timestamp
GROUP BY ALL
"""

SELLER_REVIEW_HISTORY = f"""
SELECT seller_id, review_no, review_id, order_id, review_creation_date,
       coalesce(avg(review_score) OVER earlier, 0) AS prior_avg_score,
       coalesce(avg((review_score <= 2)::INT) OVER earlier, 0) AS prior_bad_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY review_creation_date, review_id, order_id) AS review_no
    FROM order_reviews JOIN {_ORDER_SELLERS} USING (order_id)
)
WINDOW earlier AS (PARTITION BY seller_id ORDER BY review_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

SELLER_REVIEWS_AS_OF = f"""
SELECT order_id, avg(score) AS avg_review_score_hist, avg(bad_rate) AS bad_review_rate_hist
FROM (
    SELECT o.order_id, s.seller_id, coalesce(arg_max(prior_avg_score, review_no), 0) AS score,
           coalesce(arg_max(prior_bad_rate, review_no), 0) AS bad_rate
    FROM shop_orders o
    JOIN {_ORDER_SELLERS} s USING (order_id)
    LEFT JOIN ({SELLER_REVIEW_HISTORY}) h
        ON h.seller_id = s.seller_id AND review_creation_date <= order_purchase_timestamp
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
GROUP BY order_id
"""

DELIVERY_FEATURES = f"""
SELECT order_id, order_purchase_timestamp, order_weekday, order_month, sla_days, approval_delay_days, n_items,
       n_sellers, total_price, total_freight, avg_shipping_limit_gap_days, customer_state, seller_state, same_state,
       geo_distance_km, avg_product_weight_g, avg_product_volume_cm3, product_category_mode, seller_delay_rate_hist,
       avg_review_score_hist, bad_review_rate_hist, is_weekend_purchase, is_holiday_period, late_delivery
FROM ({ORDER_TIMING})
JOIN ({ORDER_DISTANCE}) USING (order_id)
LEFT JOIN ({BASKET_FEATURES}) USING (order_id)
LEFT JOIN ({SELLER_REVIEWS_AS_OF}) USING (order_id)
LEFT JOIN (SELECT order_id, avg(delay_rate) AS seller_delay_rate_hist FROM ({SELLER_DELAY_HISTORY}) GROUP BY ALL)
    USING (order_id)
"""
