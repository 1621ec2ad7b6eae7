"""Jobs taking (spark, data_dir): each reads the feed tables it needs and returns its result."""
