"""Analytic, quality, loading and account jobs."""
