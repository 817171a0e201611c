"""Statistical models of lateness, prices, volumes and stores, fitted with Spark aggregations."""
