"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

The jobs reuse the batch cleaning, validation and scoring logic. None uses a watermark: reports
can arrive months late and must still be included, so per-key state is kept on disk indefinitely.
"""
