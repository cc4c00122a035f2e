"""End-to-end jobs that turn stored pages, archives and XML files into manifests, tables and CSV exports."""
