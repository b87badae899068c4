"""Structured Streaming jobs: incremental merges of landed pulls, live web counts and a
pull-health monitor.  All run with checkpoints in the shared folder, so a stopped or
failed query resumes where it left off, and every sink write is an idempotent merge.
"""
