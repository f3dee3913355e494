"""DuckDB reference queries for the reports in `tillcast.plans.audits`."""

from tillcast.plans.inputs_sql import (
    ADJUSTED_GRID,
    BASE_SALES,
    CODED_SALES,
    IS_EXCLUDED_SITE,
)

SITE_SCOPE_SALES = f"""
WITH open_rows AS (
    FROM site_hierarchy WHERE opn_dt < DATE '2022-03-16' AND (cls_dt IS NULL OR cls_dt > DATE '2022-03-16')
),
stores AS (
    SELECT DISTINCT site_num,
           CASE WHEN {IS_EXCLUDED_SITE} THEN 'excluded'
                WHEN site_num IN (SELECT site_num FROM open_rows JOIN banner_profiles USING (banner, profile))
                THEN 'eligible'
                WHEN site_num IN (SELECT site_num FROM open_rows) THEN 'unlisted'
                ELSE 'not_open' END AS status
    FROM site_hierarchy
)
SELECT site_num, status, count(trans_dt) AS n_rows, sum(amt)::DOUBLE AS sales
FROM stores LEFT JOIN sales_daily USING (site_num) GROUP BY ALL
"""

SALES_FILTER_FUNNEL = f"""
WITH {BASE_SALES},
judged AS (
    SELECT year(trans_dt)::INT AS trans_year, amt,
           CASE WHEN cal_dt IS NULL THEN 'no_calendar'
                WHEN cal_yr_num <= 2017 THEN 'too_early'
                WHEN cal_yr_num = 2022 AND coalesce(corp_wk_num = (SELECT running_wk_num FROM running), true)
                THEN 'running_week'
                WHEN (site_num IN (SELECT site_num FROM eligible)) IS NOT TRUE THEN 'site_not_eligible'
                WHEN (scan_num IN (SELECT article.scan_cd FROM article)) IS NOT TRUE THEN 'no_article'
                WHEN (scan_num IN (SELECT article.scan_cd FROM article JOIN mch_hierarchy USING (mch_0_cd)
                                   WHERE mch_2_desc = 'Grocery')) IS NOT TRUE THEN 'not_grocery'
                WHEN site_num NOT IN (SELECT site_num FROM site_hierarchy WHERE cust_grp = 'Market')
                THEN 'not_market'
                ELSE 'kept' END AS outcome
    FROM coded LEFT JOIN corp_calendar ON cal_dt = trans_dt
)
SELECT trans_year, outcome, count(*) AS n_rows, sum(amt)::DOUBLE AS amount FROM judged GROUP BY ALL
"""

UNMATCHED_SALES_KEYS = f"""
WITH {CODED_SALES},
problems AS (
    SELECT 'unknown_date' AS problem, strftime(trans_dt, '%Y-%m-%d') AS key_value, amt
    FROM coded ANTI JOIN corp_calendar ON cal_dt = trans_dt
    UNION ALL
    SELECT 'unknown_site', site_num, amt FROM coded ANTI JOIN site_hierarchy USING (site_num)
    UNION ALL
    SELECT 'bad_code', scan_cd, amt FROM coded WHERE scan_num IS NULL
    UNION ALL
    SELECT 'unknown_code', scan_num::TEXT, amt
    FROM coded ANTI JOIN article ON article.scan_cd = scan_num WHERE scan_num IS NOT NULL
    UNION ALL
    SELECT 'no_class', scan_num::TEXT, amt
    FROM coded SEMI JOIN article ON article.scan_cd = scan_num
    ANTI JOIN (FROM article JOIN mch_hierarchy USING (mch_0_cd)) classed ON classed.scan_cd = scan_num
)
SELECT problem, key_value, count(*) AS n_rows, sum(amt)::DOUBLE AS amount FROM problems GROUP BY ALL
"""

DUPLICATE_DIM_KEYS = f"""
WITH {CODED_SALES},
repeated AS (
    SELECT table_name, key_value, count(*) AS n_dim_rows
    FROM (
        SELECT 'article' AS table_name, scan_cd::TEXT AS key_value FROM article
        UNION ALL SELECT 'mch_hierarchy', mch_0_cd FROM mch_hierarchy
        UNION ALL SELECT 'site_hierarchy', site_num FROM site_hierarchy
    )
    WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
reached AS (
    SELECT 'article' AS table_name, scan_num::TEXT AS key_value, trans_dt, amt FROM coded
    UNION ALL SELECT 'site_hierarchy', site_num, trans_dt, amt FROM coded
    UNION ALL SELECT 'mch_hierarchy', mch_0_cd, trans_dt, amt
    FROM coded JOIN (SELECT DISTINCT scan_cd AS scan_num, mch_0_cd FROM article) USING (scan_num)
)
SELECT table_name, key_value, n_dim_rows, count(trans_dt) AS n_sales_rows,
       coalesce(sum(amt), 0)::DOUBLE * (n_dim_rows - 1) AS extra_amount
FROM repeated LEFT JOIN reached USING (table_name, key_value) GROUP BY 1, 2, 3
"""

DUPLICATE_WEEKS = """
WITH repeated AS (
    SELECT series_id, ts, count(*) AS n_rows, count(DISTINCT loaded_ts) AS n_loads,
           first(CASE WHEN isfinite(y) THEN y END ORDER BY loaded_ts) AS first_y,
           last(CASE WHEN isfinite(y) THEN y END ORDER BY loaded_ts) AS last_y
    FROM weekly_series GROUP BY ALL HAVING count(*) > 1
)
SELECT *, last_y - first_y AS revision, first_y IS DISTINCT FROM last_y AS is_restated FROM repeated
"""

OFF_GRID_DATES = """
WITH dated AS (
    SELECT 'holiday_events' AS table_name, event_name AS owner, event_date AS off_date FROM holiday_events
    UNION ALL SELECT 'weekly_series', series_id::TEXT, ts FROM weekly_series
),
off_grid AS (
    SELECT *, off_date + (6 - dayofweek(off_date))::INT AS week_end_dt, count(*) AS n_rows
    FROM dated WHERE dayofweek(off_date) <> 6 GROUP BY ALL
)
SELECT *, EXISTS (FROM dated d WHERE d.table_name = o.table_name AND d.owner = o.owner
                                 AND d.off_date = o.week_end_dt) AS week_present
FROM off_grid o
"""

SERIES_READINESS = f"""
WITH {ADJUSTED_GRID},
holes AS (
    SELECT series_id, max(n) AS longest
    FROM (
        SELECT series_id, hole, count(*) AS n
        FROM (SELECT series_id, pos - row_number() OVER (PARTITION BY series_id ORDER BY pos) AS hole
              FROM adjusted WHERE y_adj IS NULL)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::INT AS n_weeks,
       (count(*) - count(y))::INT AS n_missing, (count(y) - count(y_adj))::INT AS n_masked,
       count(y_adj)::INT AS n_usable, (count(*) FILTER (y_adj <= 0))::INT AS n_nonpositive,
       coalesce(max(longest), 0)::INT AS longest_hole,
       CASE WHEN count(*) < 140 THEN 0 ELSE least(18, (count(*) - 140) // 3 + 1) END::INT AS n_splits
FROM adjusted LEFT JOIN holes USING (series_id) GROUP BY series_id
"""
