"""User and tag graph analytics. Every algorithm processes all sites at once using joins and aggregations."""
