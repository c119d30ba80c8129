"""Multi-step batch jobs: imports, merges, exports and view layers."""
