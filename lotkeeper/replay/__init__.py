"""Replay all six feeds, interleaved with the scheduled jobs, in a fixed number of Spark passes.

Each change affects at most one product. A product keeps its current lot until a cleanup deletes all
of its lots, and is never assigned another. Replay can therefore run in three stages instead of
iterating per change or per month:

- ``journal`` merges the feeds into a single ordered event log;
- ``timelines`` replays the events as if no cleanup ever ran;
- ``cleanups`` finds the first cleanup that affects each product. The product's timeline is exact up
  to that point, and later outcomes do not depend on stock levels.
"""
