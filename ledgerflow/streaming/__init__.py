"""Structured Streaming jobs: incremental landing ingest and stateful ledger streams.

Each job runs with ``trigger(availableNow=True)``: it processes whatever has arrived since
its checkpoint and stops, so a scheduler can run it as often as files land, and a stopped
job resumes from its checkpoint without loading any file twice.
"""
