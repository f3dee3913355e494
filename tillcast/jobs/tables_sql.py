"""DuckDB reference queries for the job outputs that can be expressed in SQL. Tests compare the jobs against them."""

from tillcast.plans.inputs_sql import (
    BASE_SALES,
    CODED_SALES,
    GRID,
    OUTSIDE_SURGE,
    TREND_FORECASTS,
)

SALES_ENRICHED = f"""
WITH {CODED_SALES}
SELECT coded.scan_cd, site_num, trans_dt, amt, scan_num, cal_wk_end_dt AS week_end_dt,
       article_num, mch_2_desc, mch_3_desc, banner, cust_grp
FROM coded
LEFT JOIN corp_calendar ON cal_dt = trans_dt
LEFT JOIN article ON article.scan_cd = scan_num
LEFT JOIN mch_hierarchy USING (mch_0_cd)
LEFT JOIN site_hierarchy USING (site_num)
"""

WEEKLY_SALES_BY_SERIES = f"""
WITH {BASE_SALES}
SELECT cust_grp, mch_2_desc, week_end_dt, sum(amt)::DOUBLE AS sales, count(*) AS n_rows
FROM base WHERE cust_grp IS NOT NULL AND mch_2_desc IS NOT NULL GROUP BY ALL
"""

WEEKLY_SALES_AFTER_MERGES = f"""
WITH {BASE_SALES}
SELECT cust_grp, mch_2_desc, week_end_dt, sum(amt)::DOUBLE AS sales, count(*) AS n_rows,
       (sum(amt) FILTER (is_early))::DOUBLE AS sales_before,
       CASE WHEN bool_and(is_early) THEN 'unchanged' WHEN bool_or(is_early) THEN 'updated'
            ELSE 'inserted' END AS status
FROM (SELECT *, posted_ts < TIMESTAMPTZ '2022-01-01 00:00:00+00' AS is_early FROM base)
WHERE cust_grp IS NOT NULL AND mch_2_desc IS NOT NULL GROUP BY ALL
"""

REGULAR_WEEKS = f"WITH {GRID} SELECT series_id, ts, pos, y, is_gap FROM grid"

MARKET_ERROR_REPORTS = f"""
WITH {BASE_SALES},
weekly AS (
    SELECT 'market' AS series_id, week_end_dt AS ts, sum(amt)::DOUBLE AS y
    FROM base WHERE cust_grp = 'Market' AND mch_2_desc = 'Grocery' GROUP BY week_end_dt
),
spans AS (
    SELECT series_id, min(ts) AS first_ts, (max(ts) - min(ts)) // 7 + 1 AS n_weeks FROM weekly GROUP BY series_id
),
adjusted AS (
    SELECT series_id, ts, pos, CASE WHEN {OUTSIDE_SURGE} THEN y END AS y_adj
    FROM (SELECT *, first_ts + 7 * pos AS ts FROM (SELECT *, unnest(range(n_weeks))::INT AS pos FROM spans))
    LEFT JOIN weekly USING (series_id, ts)
),{TREND_FORECASTS},
sums AS (
    SELECT split_num, report, bucket, train_end_date, sum(actual) AS actual, sum(forecast) AS forecast
    FROM (
        SELECT *, unnest(['step', 'period', 'horizon']) AS report,
               unnest([forecast_step, (forecast_step - 1) // 4, 0]) AS bucket
        FROM forecasts
    )
    GROUP BY ALL
)
SELECT *, actual - forecast AS e, (actual - forecast) / nullif(actual, 0) AS pe FROM sums
"""
