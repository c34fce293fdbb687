SELECT * FROM storage_objects QUALIFY revision = max(revision) OVER (PARTITION BY site, bucket_name, object_path)
