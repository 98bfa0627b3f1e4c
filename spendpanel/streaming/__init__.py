"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive years late and must not be dropped, so there are no watermarks. Unbounded state
is kept in stored tables rather than executor memory. A job interrupted at any point resumes from
its checkpoint when restarted with the same output directory.
"""
