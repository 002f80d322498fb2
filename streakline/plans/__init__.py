"""Jobs of the workflow; each public function of (spark, source_dir) returns one result DataFrame."""
