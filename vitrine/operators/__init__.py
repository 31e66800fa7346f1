"""DataFrame transformations used by the loads and the analytic jobs."""
