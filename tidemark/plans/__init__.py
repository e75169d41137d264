"""End-to-end plans: the table specs, loading, pipeline runs and the named jobs."""
