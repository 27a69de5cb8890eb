-- Per-poll increments of cumulative executor counters; a fall counts as a restart.
WITH samples AS (
    SELECT app_id, observed_at, e.id AS executor_id,
           coalesce(e.completedTasks, 0) AS completed_task_count,
           coalesce(e.failedTasks, 0) AS failed_task_count,
           coalesce(e.totalTasks, 0) AS task_count,
           coalesce(e.totalDuration, 0) AS task_duration,
           coalesce(e.totalGCTime, 0) AS gc_duration,
           coalesce(e.totalInputBytes, 0) AS input_bytes,
           coalesce(e.totalShuffleRead, 0) AS shuffle_read_bytes,
           coalesce(e.totalShuffleWrite, 0) AS shuffle_write_bytes
    FROM (SELECT app_id, observed_at, unnest(executors) AS e FROM spark_app_polls)
),
prev AS (
    SELECT *,
        lag(completed_task_count) OVER w AS p1, lag(failed_task_count) OVER w AS p2,
        lag(task_count) OVER w AS p3, lag(task_duration) OVER w AS p4,
        lag(gc_duration) OVER w AS p5, lag(input_bytes) OVER w AS p6,
        lag(shuffle_read_bytes) OVER w AS p7, lag(shuffle_write_bytes) OVER w AS p8
    FROM samples
    WINDOW w AS (PARTITION BY app_id, executor_id ORDER BY observed_at)
)
SELECT app_id, executor_id, observed_at,
    CASE WHEN p1 IS NULL OR completed_task_count < p1 THEN completed_task_count ELSE completed_task_count - p1 END AS completed_task_count_delta,
    CASE WHEN p2 IS NULL OR failed_task_count < p2 THEN failed_task_count ELSE failed_task_count - p2 END AS failed_task_count_delta,
    CASE WHEN p3 IS NULL OR task_count < p3 THEN task_count ELSE task_count - p3 END AS task_count_delta,
    CASE WHEN p4 IS NULL OR task_duration < p4 THEN task_duration ELSE task_duration - p4 END AS task_duration_delta,
    CASE WHEN p5 IS NULL OR gc_duration < p5 THEN gc_duration ELSE gc_duration - p5 END AS gc_duration_delta,
    CASE WHEN p6 IS NULL OR input_bytes < p6 THEN input_bytes ELSE input_bytes - p6 END AS input_bytes_delta,
    CASE WHEN p7 IS NULL OR shuffle_read_bytes < p7 THEN shuffle_read_bytes ELSE shuffle_read_bytes - p7 END AS shuffle_read_bytes_delta,
    CASE WHEN p8 IS NULL OR shuffle_write_bytes < p8 THEN shuffle_write_bytes ELSE shuffle_write_bytes - p8 END AS shuffle_write_bytes_delta
FROM prev
