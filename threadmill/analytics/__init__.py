"""Data quality checks for a loaded dump, and reports on its sites, questions, authors and tags."""
