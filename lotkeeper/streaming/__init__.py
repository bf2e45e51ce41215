"""Structured Streaming jobs that incrementally update a warehouse.

Each job takes a warehouse and a streaming DataFrame and returns a ``DataStreamWriter`` whose
checkpoint is stored in the warehouse. The caller sets the trigger and starts the query.
"""
