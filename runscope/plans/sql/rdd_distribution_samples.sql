-- One row per data-distribution entry of each RDD per poll, with its 0-based index.
SELECT app_id, observed_at, rdd_id, rdd_name, CAST(idx - 1 AS INTEGER) AS distribution_index,
       coalesce(d.memoryUsed, 0) AS memory_used_bytes,
       coalesce(d.memoryRemaining, 0) AS memory_free_bytes,
       coalesce(d.diskUsed, 0) AS disk_used_bytes
FROM (
    SELECT app_id, observed_at, r.id AS rdd_id, r.name AS rdd_name,
           unnest(r.dataDistribution) AS d, generate_subscripts(r.dataDistribution, 1) AS idx
    FROM (SELECT app_id, observed_at, unnest(rdds) AS r FROM spark_app_polls)
)
