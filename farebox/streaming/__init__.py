"""Structured Streaming versions of the trip and governed command jobs.

Each job watches a landing folder for files matching a name pattern, keeps
its progress in a checkpoint folder (so a restart resumes without loss or
repetition) and writes to a sink whose final content equals the batch job
over all files read.
"""
