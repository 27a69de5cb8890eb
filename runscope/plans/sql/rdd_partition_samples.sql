-- One row per cached RDD block per poll, executors joined by commas.
SELECT app_id, observed_at, rdd_id, rdd_name, p.blockName AS block_name,
       p.storageLevel AS storage_level, coalesce(p.memoryUsed, 0) AS memory_used_bytes,
       coalesce(p.diskUsed, 0) AS disk_used_bytes,
       coalesce(array_to_string(p.executors, ','), '') AS executor_ids
FROM (
    SELECT app_id, observed_at, r.id AS rdd_id, r.name AS rdd_name, unnest(r.partitions) AS p
    FROM (SELECT app_id, observed_at, unnest(rdds) AS r FROM spark_app_polls)
)
