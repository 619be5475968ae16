"""Restartable batch jobs that persist their stages and results in a workspace directory."""
