"""Streaming jobs that update stored tables as files, staged rows or facts arrive.

Sales can arrive months late and must still be counted, so no job sets a watermark. Streaming state
is stored on disk in RocksDB, distributed across the executors.
"""
