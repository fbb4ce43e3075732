"""Structured Streaming jobs.  Each runs a query to the end of its input
(``trigger(availableNow=True)``), writing through a checkpoint so a stop and
restart continues where it left off, and returns the result as a batch
DataFrame over what the query wrote."""
