"""Multi-step refresh and merge jobs that validate and publish their results."""
