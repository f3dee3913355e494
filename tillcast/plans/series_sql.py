"""DuckDB SQL equivalents of the series and feature queries in `tillcast.plans.series`."""

from tillcast.plans.inputs_sql import ADJUSTED_GRID, GRID, PARSED_LINES, SPLITS

CSV_SERIES_PREVIEW = f"""
WITH {PARSED_LINES}
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no))::INT AS row_num, line_no, ts, y
FROM parsed WHERE kind = 'good' QUALIFY row_num <= 100
"""

SEVEN_DAY_MEANS = f"""
WITH {PARSED_LINES},
points AS (
    SELECT file_id, y, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY file_id) AS first_day
    FROM parsed WHERE kind = 'good'
)
SELECT file_id, ((day - first_day) // 7)::INT AS bin_num,
       first_day + 7 * ((day - first_day) // 7)::INT AS bin_start, count(y) AS n_values, avg(y) AS y_mean
FROM points GROUP BY 1, 2, 3
"""

ADJUSTED_WEEKS = (
    f"WITH {ADJUSTED_GRID} SELECT series_id, ts, y, y_adj, n_windows FROM adjusted"
)

SCALED_WEEKS = f"""
WITH {GRID}
SELECT series_id, ts, max(y) OVER (PARTITION BY series_id) AS scale, y / nullif(scale, 0) AS y_scaled FROM grid
"""

LAG_MEANS = f"""
WITH {ADJUSTED_GRID}
SELECT a.series_id, a.ts, count(b.y_adj)::INT AS n_lags, CASE WHEN a.pos >= 4 THEN avg(b.y_adj) END AS lag_mean
FROM adjusted a LEFT JOIN adjusted b ON b.series_id = a.series_id AND b.ts BETWEEN a.ts - 28 AND a.ts - 7
GROUP BY a.series_id, a.ts, a.pos
"""

EVENT_FLAGS = f"""
WITH {GRID},
easters AS (SELECT event_date FROM holiday_events WHERE event_name = 'easter'),
thanksgivings AS (SELECT event_date FROM holiday_events WHERE event_name = 'thanksgiving')
SELECT series_id, ts,
       (ts + 7 IN (FROM easters))::INT AS easter_before,
       (ts IN (FROM easters))::INT AS easter,
       (ts - 7 IN (FROM easters))::INT AS easter_after,
       (ts + 7 IN (FROM thanksgivings))::INT AS thanksgiving_before,
       (ts IN (FROM thanksgivings))::INT AS thanksgiving,
       (ts - 7 IN (FROM thanksgivings))::INT AS thanksgiving_after
FROM grid
"""

FEATURE_VECTORS = f"""
WITH {GRID},
weeks AS (
    SELECT *, 2 * pi() * (dayofyear(ts) - 1) / dayofyear(make_date(year(ts), 12, 31)) AS angle,
           coalesce(names, []) AS events
    FROM grid
    LEFT JOIN (SELECT event_date AS ts, list(event_name) AS names FROM holiday_events GROUP BY 1) USING (ts)
)
SELECT series_id, ts,
       [1::DOUBLE, round((ts - first_ts) / 365.25, 9)]
       || [list_contains(events, e)::DOUBLE FOR e IN ['easter', 'easterlead', 'thanksgiving', 'thanksgivinglead']]
       || flatten([[round(sin(k * angle), 9), round(cos(k * angle), 9)] FOR k IN range(1, 26)]) AS features
FROM weeks
"""

CHANGEPOINT_HINGES = f"""
WITH {GRID},
candidates AS (
    SELECT series_id, [first_ts + n::INT FOR n IN range(14, last_ts - first_ts - 180 + 1, 14)] AS dates FROM spans
)
SELECT series_id, ts, len(dates)::INT AS n_candidates, dates[-1] AS last_candidate,
       [greatest(ts - knot, 0) / 365.25 FOR knot IN dates] AS hinges
FROM grid JOIN candidates USING (series_id)
"""

ROLLING_SPLITS = f"""
WITH {GRID},{SPLITS}
SELECT *, train_end_date + 7 AS test_start_date, train_end_date + 7 * horizon AS test_end_date FROM splits
"""
