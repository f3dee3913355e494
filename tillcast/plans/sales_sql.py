"""DuckDB SQL equivalents of the aggregations in `tillcast.plans.sales`."""

from tillcast.plans.inputs_sql import BASE_SALES, SALES_OF_RUNS

_WEEK_TOTALS = """
SELECT week_end_dt, corp_yr_num, corp_pd_num, corp_qtr_num, sum(amt)::DOUBLE AS sales,
       corp_yr_num + corp_pd_num / 13 AS year_period, corp_yr_num + corp_qtr_num / 4 AS year_quarter
FROM base"""

MARKET_WEEKLY_SALES = f"""
WITH {BASE_SALES}
{_WEEK_TOTALS}
WHERE cust_grp = 'Market' AND mch_2_desc = 'Grocery'
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
"""

DISCOUNT_WEEKLY_SALES = f"""
WITH {BASE_SALES}
{_WEEK_TOTALS}
WHERE cust_grp = 'Discount'
  AND mch_3_desc IN ('Bakery', 'Deli', 'Ancillary', 'Centre of Store', 'HMR', 'Cosmetics')
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
"""

ARTICLE_WEEKLY_SALES = f"""
WITH {BASE_SALES}
SELECT article_num, week_end_dt, sum(amt)::DOUBLE AS sales,
       count(DISTINCT site_num) AS n_sites, count(DISTINCT trans_dt) AS n_days
FROM base GROUP BY ALL
"""

FISCAL_PERIOD_SALES = f"""
WITH {BASE_SALES},
periods AS (
    SELECT banner, mch_3_desc, corp_yr_num, corp_qtr_num, corp_pd_num, sum(amt)::DOUBLE AS sales,
           (sum(sum(amt)) OVER (PARTITION BY banner, mch_3_desc, corp_yr_num, corp_qtr_num))::DOUBLE
               AS quarter_sales,
           count(DISTINCT week_end_dt) AS n_weeks
    FROM base
    WHERE banner IS NOT NULL AND mch_3_desc IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (n_weeks), sales / nullif(quarter_sales, 0) AS quarter_share, n_weeks FROM periods
"""

WEEKLY_SALES_RESTATEMENT = f"""
WITH runs AS (SELECT unnest([DATE '2022-01-01', DATE '2022-03-16']) AS as_of),{SALES_OF_RUNS},
totals AS (
    SELECT as_of, cust_grp, mch_2_desc, week_end_dt, sum(amt) AS sales
    FROM base
    WHERE cust_grp IS NOT NULL AND mch_2_desc IS NOT NULL
      AND (as_of = DATE '2022-03-16' OR posted_ts < TIMESTAMPTZ '2022-01-02 00:00:00+00')
    GROUP BY ALL
)
SELECT cust_grp, mch_2_desc, week_end_dt, o.sales::DOUBLE AS sales_old, n.sales::DOUBLE AS sales_new,
       (coalesce(n.sales, 0) - coalesce(o.sales, 0))::DOUBLE AS difference,
       CASE WHEN o.as_of IS NULL THEN 'added' WHEN n.as_of IS NULL THEN 'removed'
            WHEN difference = 0 THEN 'same' ELSE 'changed' END AS status
FROM (FROM totals WHERE as_of = DATE '2022-01-01') o
FULL JOIN (FROM totals WHERE as_of = DATE '2022-03-16') n USING (cust_grp, mch_2_desc, week_end_dt)
"""

EXACT_SERIES_COUNTS = f"""
WITH {BASE_SALES},
series AS (
    SELECT cal_yr_num, week_end_dt,
           unnest(['site', 'site_department', 'article', 'site_article']) AS grain,
           unnest([[site_num], [site_num, mch_2_desc], [article_num::TEXT], [site_num, article_num::TEXT]]) AS id
    FROM base WHERE mch_2_desc IS NOT NULL
)
SELECT grain, cal_yr_num, count(*) AS n_rows,
       count(DISTINCT id) AS n_series, count(DISTINCT (id, week_end_dt)) AS n_series_weeks
FROM series GROUP BY ALL
"""
