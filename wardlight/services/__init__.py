"""Idempotent batch jobs that load raw input into a warehouse. Reruns do not duplicate rows."""
