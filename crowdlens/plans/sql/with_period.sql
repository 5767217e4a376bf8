SELECT id, source_file, regexp_replace(source_file, '^RC_', '') AS period FROM comment_log
