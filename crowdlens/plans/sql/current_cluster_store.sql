SELECT key, arg_max(value, written_at) AS value, max(written_at) AS written_at FROM cluster_writes GROUP BY key
