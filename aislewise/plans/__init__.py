"""Multi-step batch jobs that persist their results to an output directory."""
