-- load mode and URL per control row
SELECT source_object_name, target_object_name,
       CASE WHEN coalesce(lower(load_type) = 'full', false) OR coalesce(is_first_run, false) THEN 'full' ELSE 'incremental' END AS mode,
       CASE WHEN coalesce(lower(load_type) = 'full', false) OR coalesce(is_first_run, false) THEN base_url || relative_url ELSE base_url || incremental_url END AS url
FROM control_objects
