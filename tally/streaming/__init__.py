"""Structured Streaming versions of the analyses.

Each stream reads its input table as a stream of files and keeps its aggregate in Spark's
checkpointed state store, so a stopped query resumes from its checkpoint without counting any
row twice. Once the input is drained, each result equals its batch twin.
"""
