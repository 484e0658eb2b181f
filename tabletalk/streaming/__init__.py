"""Structured Streaming jobs over the raw post feed.

The feed is read as a stream of landing files in arrival order.  Each job
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off without losing or repeating a line.
"""
