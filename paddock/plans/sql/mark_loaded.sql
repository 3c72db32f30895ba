-- control rows with first-run flags cleared for the objects fetched successfully
SELECT source_system_name, source_object_type, source_object_name, target_object_name, file_format, load_type,
       base_url, relative_url, incremental_url,
       CASE WHEN source_object_name IN ('Circuit', 'Result') THEN false ELSE is_first_run END AS is_first_run
FROM control_objects
