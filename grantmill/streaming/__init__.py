"""Streaming jobs that incrementally update stored tables as extract files arrive.

Rows can arrive months late and must never be dropped, so no job uses a watermark. State is stored in
Parquet files next to the job's output, never in executor memory. Results are independent of duplicates,
arrival order and batch boundaries. Jobs accept
``grantmill.streaming.feed.FeedOptions`` and resume from their checkpoint when restarted with the same ``output_dir``.
"""
