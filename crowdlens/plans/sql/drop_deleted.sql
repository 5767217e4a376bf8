SELECT * FROM comment_log WHERE author IS NOT NULL AND author <> '[deleted]'
