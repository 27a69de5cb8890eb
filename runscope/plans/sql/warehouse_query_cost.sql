-- Cost of each warehouse's billed periods split among the queries that overlap them, and unused periods.
WITH queries AS (
    SELECT workspace_id, warehouse_id, query_id, status,
           to_timestamp(nullif(query_start_time_ms, 0) / 1000.0) AS start_time, to_timestamp(nullif(query_end_time_ms, 0) / 1000.0) AS end_time
    FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, query_id
                                     ORDER BY query_end_time_ms DESC, coalesce(is_final, false) DESC) AS rn
        FROM query_history
        WHERE status IN ('FINISHED', 'FAILED', 'CANCELED') AND query_end_time_ms IS NOT NULL
    )
    WHERE rn = 1
),
records AS (
    SELECT row_number() OVER () AS n, u.workspace_id, u.usage_metadata['warehouse_id'] AS warehouse_id, u.usage_start_time, u.usage_end_time,
           coalesce(CAST(CAST(u.usage_quantity AS DECIMAL(19,6)) * p.pricing['default'] AS DOUBLE), 0) AS cost
    FROM billing_usage u
    JOIN list_prices p
          ON u.cloud = p.cloud AND u.sku_name = p.sku_name
         AND u.usage_start_time >= p.price_start_time
         AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
    WHERE u.usage_metadata['warehouse_id'] IS NOT NULL
),
uses AS (
    SELECT r.*, q.query_id, q.status,
           epoch_us(least(q.end_time, r.usage_end_time)) - epoch_us(greatest(q.start_time, r.usage_start_time)) AS overlap
    FROM records r
    LEFT JOIN queries q
          ON r.workspace_id = q.workspace_id AND r.warehouse_id = q.warehouse_id AND q.start_time < q.end_time
         AND q.start_time < r.usage_end_time AND q.end_time > r.usage_start_time
)
SELECT workspace_id, warehouse_id, query_id, status, sum(share) AS list_cost
FROM (SELECT *, CASE WHEN query_id IS NULL THEN cost ELSE cost * overlap / sum(overlap) OVER (PARTITION BY n) END AS share FROM uses)
GROUP BY 1, 2, 3, 4
