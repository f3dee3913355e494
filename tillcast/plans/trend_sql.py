"""DuckDB SQL equivalents of the queries that use only the trend model. The other models cannot be fitted in SQL."""

from tillcast.plans.inputs_sql import (
    ADJUSTED_GRID,
    BASE_SALES,
    OUTSIDE_SURGE,
    SPLITS,
    TREND_FORECASTS,
)

TREND_FITS = f"""
WITH {ADJUSTED_GRID},{TREND_FORECASTS}
SELECT series_id, split_num, train_end_date, n_train, intercept, slope, r_squared FROM lines
"""

TREND_BACKTEST = f"WITH {ADJUSTED_GRID},{TREND_FORECASTS} SELECT * FROM forecasts"

EXTRA_FOLD_METRICS = f"""
WITH {ADJUSTED_GRID},{TREND_FORECASTS},
errors AS (SELECT *, abs(actual - forecast) AS miss, abs(miss / nullif(actual, 0)) AS share FROM forecasts)
SELECT series_id, split_num, avg(miss) AS mae, median(miss) AS medae, 100 * median(share) AS medape,
       avg((share > 0.01)::INT) AS outside_tolerance
FROM errors GROUP BY ALL
"""

FUTURE_TREND_FORECASTS = f"""
WITH {ADJUSTED_GRID},
lines AS (
    SELECT series_id, max(ts) AS train_end_date, max(pos) AS last_pos, count(y_adj)::INT AS n_weeks,
           regr_intercept(y_adj, pos) AS intercept, regr_slope(y_adj, pos) AS slope
    FROM adjusted GROUP BY series_id HAVING count(y_adj) > 1
)
SELECT series_id, forecast_step, train_end_date + 7 * forecast_step AS ts, train_end_date, n_weeks,
       greatest(intercept + slope * (last_pos + forecast_step), 0) AS forecast
FROM (SELECT *, unnest(range(1, 13))::INT AS forecast_step FROM lines)
"""

SITE_DEPARTMENT_FORECASTS = f"""
WITH {BASE_SALES},
weekly AS (
    SELECT site_num, mch_2_desc, week_end_dt AS ts, sum(amt)::DOUBLE AS y
    FROM base WHERE mch_2_desc IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT site_num, mch_2_desc, count(y)::INT AS n_weeks,
           regr_intercept(y, ts - DATE '2022-03-12') AS intercept, regr_slope(y, ts - DATE '2022-03-12') AS slope
    FROM weekly WHERE {OUTSIDE_SURGE} AND ts <= DATE '2022-03-12'
    GROUP BY ALL HAVING count(y) > 1
)
SELECT site_num, mch_2_desc, forecast_step, DATE '2022-03-12' + 7 * forecast_step AS ts, n_weeks,
       greatest(intercept + slope * 7 * forecast_step, 0) AS forecast
FROM (SELECT *, unnest(range(1, 13))::INT AS forecast_step FROM lines)
"""

DIRECT_AND_BOTTOM_UP = f"""
WITH {BASE_SALES},
weekly AS (
    SELECT [cust_grp, mch_2_desc] AS series_id, site_num, week_end_dt AS ts, sum(amt)::DOUBLE AS y
    FROM base WHERE cust_grp IS NOT NULL AND mch_2_desc IS NOT NULL
    GROUP BY GROUPING SETS ((series_id, site_num, ts), (series_id, ts))
),
spans AS (
    SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, (max(ts) - min(ts)) // 7 + 1 AS n_weeks
    FROM weekly GROUP BY series_id
),{SPLITS},
filled AS (
    SELECT g.*, coalesce(y, 0) AS y
    FROM (
        SELECT series_id, site_num, opened + 7 * unnest(range((last_ts - opened) // 7 + 1))::INT AS ts
        FROM (SELECT series_id, site_num, min(ts) AS opened FROM weekly GROUP BY ALL) JOIN spans USING (series_id)
    ) g
    LEFT JOIN weekly w ON w.series_id = g.series_id AND w.ts = g.ts AND w.site_num IS NOT DISTINCT FROM g.site_num
),
lines AS (
    SELECT series_id, site_num, split_num, train_end_date,
           sum(y) FILTER (days > 0) AS actual, count(trained) AS n_train,
           regr_intercept(trained, days) AS intercept, regr_slope(trained, days) AS slope
    FROM (
        SELECT *, ts - train_end_date AS days, CASE WHEN days <= 0 AND {OUTSIDE_SURGE} THEN y END AS trained
        FROM filled JOIN splits USING (series_id) WHERE horizon = 12 AND ts <= train_end_date + 84
    )
    GROUP BY ALL
),
sums AS (
    SELECT *, CASE WHEN n_train < 2 THEN 0
                   ELSE list_sum([greatest(intercept + slope * 7 * k, 0) FOR k IN range(1, 13)]) END AS forecast
    FROM lines
)
SELECT series_id[1] AS cust_grp, series_id[2] AS mch_2_desc, split_num, train_end_date,
       sum(actual) FILTER (site_num IS NULL) AS actual, sum(forecast) FILTER (site_num IS NULL) AS direct,
       sum(forecast) FILTER (site_num IS NOT NULL) AS bottom_up
FROM sums GROUP BY ALL
"""
