-- Percentage of failed queries per one-minute bucket of end time.
WITH final AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, query_id
                                     ORDER BY query_end_time_ms DESC, coalesce(is_final, false) DESC) AS rn
        FROM query_history
        WHERE status IN ('FINISHED', 'FAILED', 'CANCELED') AND query_end_time_ms IS NOT NULL
    )
    WHERE rn = 1
)
SELECT to_timestamp(floor(query_end_time_ms / 60000) * 60) AS bucket_start, count(*) AS queries,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       100.0 * count(*) FILTER (WHERE status = 'FAILED') / count(*) AS error_percent
FROM final
GROUP BY 1
