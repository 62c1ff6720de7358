"""Query-level jobs: each public function takes (spark, data_dir)."""
