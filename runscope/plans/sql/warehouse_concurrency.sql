-- Hourly load of each warehouse: the peak is the greatest number of queries running as one of them starts.
WITH queries AS (
    SELECT workspace_id, query_id, warehouse_id, query_start_time_ms AS started, query_end_time_ms AS ended,
           coalesce(metrics['overloading_queue_start_timestamp'] > 0, false) AS queued
    FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, query_id
                                     ORDER BY query_end_time_ms DESC, coalesce(is_final, false) DESC) AS rn
        FROM query_history
        WHERE status IN ('FINISHED', 'FAILED', 'CANCELED') AND query_end_time_ms IS NOT NULL
    )
    WHERE rn = 1 AND warehouse_id IS NOT NULL AND query_start_time_ms <> 0 AND query_end_time_ms <> 0
      AND query_start_time_ms < query_end_time_ms
),
parts AS (
    SELECT * EXCLUDE (started, ended), greatest(started, hour * 3600000) AS lo, least(ended, (hour + 1) * 3600000) AS hi
    FROM (SELECT *, unnest(generate_series(started // 3600000, (ended - 1) // 3600000)) AS hour FROM queries)
),
peaks AS (
    SELECT workspace_id, warehouse_id, hour, max(running) AS peak_queries
    FROM (
        SELECT a.workspace_id, a.warehouse_id, a.hour, a.query_id, count(*) AS running
        FROM parts a
        JOIN parts b
              ON a.workspace_id = b.workspace_id AND a.warehouse_id = b.warehouse_id AND a.hour = b.hour AND b.lo <= a.lo AND a.lo < b.hi
        GROUP BY ALL
    )
    GROUP BY ALL
),
uncovered AS (
    SELECT *, greatest(lo, coalesce(max(hi) OVER (PARTITION BY workspace_id, warehouse_id, hour ORDER BY lo, hi, query_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS new_from
    FROM parts
)
SELECT workspace_id, warehouse_id, to_timestamp(hour * 3600) AS hour, count(*) AS queries, any_value(peak_queries) AS peak_queries,
       sum(greatest(hi - new_from, 0)) / 1000 AS busy_seconds, sum(hi - lo) / 1000 AS query_seconds, count(*) FILTER (queued) AS overload_queued
FROM uncovered JOIN peaks USING (workspace_id, warehouse_id, hour)
GROUP BY workspace_id, warehouse_id, hour
