"""DuckDB SQL versions of the sales queries, run against views named after the input tables."""

_HOLIDAY_FLAG = "coalesce(regexp_full_match(lower(trim(is_holiday, ' ')), 'true|[+-]?[0-9]*[1-9][0-9]*'), false)"
_MARKDOWNS = [f"markdown{number}" for number in range(1, 6)]
_STORE_FEATURE_COLUMNS = [
    "temperature",
    "fuel_price",
    *_MARKDOWNS,
    "cpi",
    "unemployment",
]

TYPED_SALES = f"""
SELECT store, dept, week_date, if(isnan(weekly_sales), NULL, weekly_sales) AS weekly_sales,
       {_HOLIDAY_FLAG} AS is_holiday, data_split
FROM dept_sales
"""

SALES_MERGE = f"""
WITH conditions AS (
    SELECT DISTINCT store, week_date, {_HOLIDAY_FLAG} AS is_holiday,
           {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _STORE_FEATURE_COLUMNS)}
    FROM store_features
)
SELECT s.data_split, s.store, s.dept, s.week_date, s.weekly_sales, s.is_holiday AS sales_holiday,
       store_type, store_size, temperature, fuel_price,
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in _MARKDOWNS)},
       coalesce(last_value(cpi IGNORE NULLS) OVER earlier, first_value(cpi IGNORE NULLS) OVER later) AS cpi,
       coalesce(last_value(unemployment IGNORE NULLS) OVER earlier,
                first_value(unemployment IGNORE NULLS) OVER later) AS unemployment,
       coalesce(c.is_holiday, false) AS feature_holiday,
       year(s.week_date)::INT AS year, weekofyear(s.week_date)::INT AS week
FROM ({TYPED_SALES}) s
LEFT JOIN stores ON stores.store = s.store
LEFT JOIN conditions c ON c.store = s.store AND c.week_date = s.week_date
WINDOW earlier AS (PARTITION BY s.store, s.data_split ORDER BY s.week_date ROWS UNBOUNDED PRECEDING),
       later AS (PARTITION BY s.store, s.data_split ORDER BY s.week_date
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

SALES_FINALIZE = f"""
SELECT data_split, store, dept, week_date, CASE WHEN data_split <> 'test' THEN weekly_sales END AS weekly_sales,
       sales_holiday OR feature_holiday AS is_holiday, store_type, store_size, temperature, fuel_price, cpi,
       unemployment, {" + ".join(_MARKDOWNS)} AS promo_intensity, {", ".join(_MARKDOWNS)}, year, week
FROM ({SALES_MERGE})
"""

_TYPED_TRAIN_SALES = f"(SELECT * FROM ({TYPED_SALES}) WHERE data_split = 'train')"
_FINALIZED_TRAIN_SALES = (
    f"(SELECT * FROM ({SALES_FINALIZE}) WHERE data_split = 'train')"
)
_TOTAL_SALES = "coalesce(sum(weekly_sales), 0) AS total_sales"
_MEASURES = f"count(weekly_sales) AS sales_count, {_TOTAL_SALES}, avg(weekly_sales) AS avg_weekly_sales"

SALES_MERGE_AUDIT = """
SELECT data_split, count(*) AS input_rows, sum(greatest(matches, 1))::BIGINT AS joined_rows,
       count(*) FILTER (NOT listed) AS rows_without_store, count(*) FILTER (matches = 0) AS rows_without_features,
       count(*) FILTER (copy_no > 1) AS duplicate_keys
FROM (
    SELECT data_split, row_number() OVER (PARTITION BY data_split, store, dept, week_date) AS copy_no,
           EXISTS (SELECT 1 FROM stores WHERE stores.store = s.store) AS listed,
           (SELECT count(*) FROM store_features f WHERE f.store = s.store AND f.week_date = s.week_date) AS matches
    FROM dept_sales s
)
GROUP BY data_split
"""

_MERGED_TYPES = {
    **dict.fromkeys(["store", "dept", "store_size"], "bigint"),
    **dict.fromkeys(["weekly_sales", *_STORE_FEATURE_COLUMNS], "double"),
    **dict.fromkeys(["sales_holiday", "feature_holiday"], "boolean"),
    **dict.fromkeys(["year", "week"], "int"),
    "week_date": "date",
    "store_type": "string",
}
_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) - count({name}) AS null_count FROM train"
    for name, dtype in _MERGED_TYPES.items()
)

SALES_NULL_PROFILE = f"""
WITH train AS (SELECT * FROM ({SALES_MERGE}) WHERE data_split = 'train')
SELECT *, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS position
FROM ({_NULL_COUNTS})
QUALIFY position <= 12
"""

WEEKLY_TOTAL_SALES = (
    f"SELECT week_date, {_TOTAL_SALES} FROM {_TYPED_TRAIN_SALES} GROUP BY week_date"
)

STORE_DEPT_WEEKLY = f"""
SELECT store, dept, week_date, {_TOTAL_SALES} FROM {_TYPED_TRAIN_SALES} WHERE store IS NOT NULL AND dept IS NOT NULL GROUP BY ALL
"""

HOLIDAY_VS_REGULAR = (
    f"SELECT is_holiday, {_MEASURES} FROM {_FINALIZED_TRAIN_SALES} GROUP BY ALL"
)

PROMO_IMPACT = f"SELECT promo_intensity > 0 AS has_promo, {_MEASURES} FROM {_FINALIZED_TRAIN_SALES} GROUP BY ALL"

STORE_TOTALS = f"""
SELECT *, row_number() OVER (ORDER BY round(total_sales, 2) DESC, store) AS position
FROM (SELECT store, {_TOTAL_SALES} FROM {_TYPED_TRAIN_SALES} WHERE store IS NOT NULL GROUP BY store)
"""

DEPARTMENT_TOTALS = f"""
SELECT *, row_number() OVER (ORDER BY round(total_sales, 2) DESC, dept) AS position
FROM (SELECT dept, {_TOTAL_SALES} FROM {_TYPED_TRAIN_SALES} WHERE dept IS NOT NULL GROUP BY dept)
"""

AVG_SALES_BY_TYPE = f"""
SELECT store_type, avg(weekly_sales) AS avg_weekly_sales FROM {_FINALIZED_TRAIN_SALES} WHERE store_type IS NOT NULL GROUP BY ALL
"""

AVG_SALES_BY_SIZE = f"""
SELECT size_bin, position, avg(weekly_sales) AS avg_weekly_sales
FROM (VALUES ('Small', 1, 0, 80000), ('Medium', 2, 80001, 140000), ('Large', 3, 140001, 300000))
     bins(size_bin, position, smallest, largest)
LEFT JOIN {_FINALIZED_TRAIN_SALES} ON store_size BETWEEN smallest AND largest
GROUP BY ALL
"""

INVENTORY_POLICY = f"""
SELECT *, coalesce(1.6448536269514722 * demand_std * sqrt(2), 0) AS safety_stock,
       2 * demand_avg + safety_stock AS reorder_point
FROM (
    SELECT store, dept, avg(weekly_sales) AS demand_avg, stddev_samp(weekly_sales) AS demand_std
    FROM {_TYPED_TRAIN_SALES} WHERE store IS NOT NULL AND dept IS NOT NULL GROUP BY ALL
)
"""

SALES_REPORTS_MANIFEST = f"""
SELECT 'weekly_total_sales' AS report, count(*) AS row_count, coalesce(sum(total_sales), 0) AS total_sales
FROM ({WEEKLY_TOTAL_SALES})
UNION ALL SELECT 'store_dept_weekly', count(*), coalesce(sum(total_sales), 0) FROM ({STORE_DEPT_WEEKLY})
UNION ALL SELECT 'holiday_vs_regular', count(*), coalesce(sum(total_sales), 0) FROM ({HOLIDAY_VS_REGULAR})
UNION ALL SELECT 'promo_impact', count(*), coalesce(sum(total_sales), 0) FROM ({PROMO_IMPACT})
UNION ALL SELECT 'store_totals', count(*), coalesce(sum(total_sales), 0) FROM ({STORE_TOTALS})
UNION ALL SELECT 'department_totals', count(*), coalesce(sum(total_sales), 0) FROM ({DEPARTMENT_TOTALS})
UNION ALL SELECT 'avg_sales_by_type', count(*), NULL FROM ({AVG_SALES_BY_TYPE})
UNION ALL SELECT 'avg_sales_by_size', count(*), NULL FROM ({AVG_SALES_BY_SIZE})
UNION ALL SELECT 'inventory_policy', count(*), NULL FROM ({INVENTORY_POLICY})
"""

SALES_DASHBOARD = f"""
SELECT 'trend' AS panel, label, row_number() OVER (ORDER BY label) AS position, total_sales AS value
FROM (SELECT (week_date - dayofweek(week_date)::INT)::VARCHAR AS label, {_TOTAL_SALES} FROM {_FINALIZED_TRAIN_SALES} GROUP BY ALL)
UNION ALL SELECT 'top_stores', store::VARCHAR, position, total_sales FROM ({STORE_TOTALS}) WHERE position <= 10
UNION ALL SELECT 'top_departments', dept::VARCHAR, position, total_sales
          FROM ({DEPARTMENT_TOTALS}) WHERE position <= 10
UNION ALL SELECT 'holiday', is_holiday::VARCHAR, row_number() OVER (ORDER BY is_holiday), avg_weekly_sales
          FROM ({HOLIDAY_VS_REGULAR})
UNION ALL SELECT 'promotion', has_promo::VARCHAR, row_number() OVER (ORDER BY has_promo), avg_weekly_sales
          FROM ({PROMO_IMPACT})
UNION ALL SELECT 'store_type', store_type, row_number() OVER (ORDER BY store_type), avg_weekly_sales
          FROM ({AVG_SALES_BY_TYPE})
UNION ALL SELECT 'store_size', size_bin, position, avg_weekly_sales FROM ({AVG_SALES_BY_SIZE})
"""
