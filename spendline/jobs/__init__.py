"""Batch jobs that update or query warehouse tables. All are safe to rerun."""
