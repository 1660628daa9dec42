"""Reusable DataFrame operators shared by reports and jobs."""
