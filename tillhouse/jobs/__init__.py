"""Entry points for scheduled jobs, each taking an input and an output location.

A `source` is a table store, a directory of Parquet extracts or a `Database`. A `target` is the
location of a table store. Every job is safe to interrupt and rerun: readers of a store see the
previous tables until the new ones are fully written.
"""
