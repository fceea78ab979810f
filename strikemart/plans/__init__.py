"""End-to-end jobs: the mart builds, the scheduled run, the backlog load and the named queries."""
