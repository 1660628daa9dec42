"""Structured Streaming jobs that update published tables as files arrive.

No watermarks are used, because stores send corrections weeks late and no row may be dropped. Each
job matches its batch counterpart regardless of micro-batch boundaries, arrival order or restarts.
"""
