"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Out-of-order and late data is always accepted, so there are no watermarks. Each job resumes from its
checkpoint in the warehouse and commits every micro-batch exactly once.
"""
