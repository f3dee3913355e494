"""DuckDB common table expressions (CTEs) for the preprocessed inputs.

The `_sql` modules are simple reference implementations of each query and are not optimised for scale. The tests
compare the Spark results against them.
"""

CODED_SALES = """
coded AS (
    SELECT *, CASE WHEN regexp_full_match(trim(scan_cd, ' '), '[0-9]+')
                   THEN TRY_CAST(trim(scan_cd, ' ') AS BIGINT) END AS scan_num
    FROM sales_daily
)"""

IS_EXCLUDED_SITE = """
site_num IN ('4549', '4913', '4914', '4934', '4982', '4983', '4984', '4987', '4988', '4989', '4990', '4991')"""

# Requires a `runs` table of as-of dates; `base` contains the in-scope sales for each date.
SALES_OF_RUNS = f"""{CODED_SALES},
eligible AS (
    SELECT DISTINCT as_of, site_num
    FROM site_hierarchy
    JOIN banner_profiles USING (banner, profile)
    JOIN runs ON opn_dt < as_of AND (cls_dt IS NULL OR cls_dt > as_of)
    WHERE NOT {IS_EXCLUDED_SITE}
),
running AS (
    SELECT as_of, corp_wk_num AS running_wk_num FROM runs LEFT JOIN corp_calendar ON cal_dt = as_of
),
base AS (
    SELECT as_of, site_num, trans_dt, amt, posted_ts, cal_wk_end_dt AS week_end_dt, cal_yr_num,
           corp_yr_num, corp_pd_num, corp_qtr_num, article_num, mch_2_desc, mch_3_desc, banner, cust_grp
    FROM coded
    JOIN corp_calendar ON cal_dt = trans_dt
    JOIN article ON article.scan_cd = scan_num
    JOIN mch_hierarchy USING (mch_0_cd)
    JOIN site_hierarchy USING (site_num)
    JOIN eligible USING (site_num)
    JOIN running USING (as_of)
    WHERE cal_yr_num > 2017 AND (cal_yr_num <> year(as_of) OR corp_wk_num <> running_wk_num)
)"""

BASE_SALES = f"runs AS (SELECT DATE '2022-03-16' AS as_of),{SALES_OF_RUNS}"

OUTSIDE_SURGE = "ts NOT BETWEEN DATE '2020-03-14' AND DATE '2020-05-23'"

GRID = """
latest AS (
    SELECT series_id, ts, CASE WHEN isfinite(y) THEN y END AS y, loaded_ts
    FROM weekly_series
    WHERE dayofweek(ts) = 6
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY loaded_ts DESC) = 1
),
spans AS (
    SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, (max(ts) - min(ts)) // 7 + 1 AS n_weeks
    FROM latest GROUP BY series_id
),
grid AS (
    SELECT series_id, ts, pos, y, loaded_ts IS NULL AS is_gap, first_ts, last_ts
    FROM (SELECT *, first_ts + 7 * pos AS ts FROM (SELECT *, unnest(range(n_weeks))::INT AS pos FROM spans))
    LEFT JOIN latest USING (series_id, ts)
)"""

ADJUSTED_GRID = f"""{GRID},
adjusted AS (
    SELECT g.series_id, ts, pos, y, count(start_date)::INT AS n_windows,
           CASE WHEN count(start_date) = count(*) FILTER (isfinite(adjustment_delta))
                THEN y + coalesce(sum(adjustment_delta), 0) END AS y_adj
    FROM grid g
    LEFT JOIN (SELECT * FROM anomaly_windows WHERE coalesce(metric, 'sales') = 'sales') w
        ON ts BETWEEN start_date AND end_date AND coalesce(w.series_id, g.series_id) = g.series_id
    GROUP BY g.series_id, ts, pos, y
)"""

# Requires the `spans` CTE.
SPLITS = """
splits AS (
    SELECT series_id, horizon, split_num, (n_weeks - horizon - 3 * (k - 1 - split_num))::INT AS train_n,
           first_ts + 7 * (train_n - 1) AS train_end_date
    FROM (
        SELECT *, unnest(range(k))::INT AS split_num
        FROM (
            SELECT *, least(18, (n_weeks - 128 - horizon) // 3 + 1) AS k
            FROM (SELECT *, unnest([12, 8]) AS horizon FROM spans)
            WHERE n_weeks >= 128 + horizon
        )
    )
)"""

# Requires the `spans` and `adjusted` CTEs.
TREND_FORECASTS = f"""{SPLITS},
lines AS (
    SELECT series_id, split_num, train_n, train_end_date, count(y_adj)::INT AS n_train,
           CASE WHEN n_train > 1 THEN regr_intercept(y_adj, pos * 7 / 365.25) END AS intercept,
           CASE WHEN n_train > 1 THEN regr_slope(y_adj, pos * 7 / 365.25) END AS slope,
           CASE WHEN min(y_adj) < max(y_adj) THEN regr_r2(y_adj, pos * 7 / 365.25) END AS r_squared
    FROM splits JOIN adjusted USING (series_id)
    WHERE horizon = 12 AND pos < train_n
    GROUP BY series_id, split_num, train_n, train_end_date
),
forecasts AS (
    SELECT series_id, split_num, (pos - train_n + 1)::INT AS forecast_step, train_end_date, ts, y_adj AS actual,
           CASE WHEN n_train > 1 THEN greatest(intercept + slope * pos * 7 / 365.25, 0) END AS forecast
    FROM lines JOIN adjusted USING (series_id)
    WHERE pos >= train_n AND pos < train_n + 12
)"""

PARSED_LINES = r"""
fields AS (
    SELECT *, len(string_split(line_text, ',')) AS n_fields,
           trim(string_split(line_text, ',')[1], ' "') AS date_text,
           trim(string_split(line_text, ',')[2], ' "') AS value_text
    FROM csv_lines
),
parsed AS (
    SELECT file_id, line_no, TRY_CAST(value_text AS DOUBLE) AS y,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_text, '%Y-%m-%d')
                WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(date_text, '%m/%d/%Y')
           END AS ts,
           CASE WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
                WHEN n_fields = 2 AND year(ts) > 0 AND regexp_full_match(value_text, '(-?\d+(\.\d+)?)?')
                THEN 'good'
                ELSE 'rejected'
           END AS kind
    FROM fields
)"""
