"""Structured Streaming jobs. Each incrementally updates a stored table and can be stopped and resumed at any point.

Payments, scores and verdicts are processed however late they arrive, so no job uses a watermark.
The ``stream_*`` functions process all available data in a data directory and return the job's table.
Rerunning with the same ``output_dir`` resumes where the previous run stopped.
"""
