"""Table writers: append, overwrite, truncate, typed creation, partition
replacement and clustered layout."""
