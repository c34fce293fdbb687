SELECT bucket_name, action, count(*) AS objects, coalesce(sum(copy_size), 0)::BIGINT AS copy_bytes
FROM ${objects/object_sync_plan}
GROUP BY bucket_name, action
