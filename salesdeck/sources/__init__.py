"""Typed scans of the warehouse tables and writers of job outputs."""
