"""Pipeline wiring, whole jobs and the named queries."""
