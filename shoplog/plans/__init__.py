"""Whole jobs (daily counts, per-user counts, warehouse load, marts, the
analysis job, the quality gate and the nightly run) and the named queries."""
