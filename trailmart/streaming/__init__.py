"""Tables maintained incrementally with Structured Streaming.

Deliveries can arrive weeks late, so these jobs set no watermark and never drop late data. Results
are independent of micro-batch boundaries, arrival order and restarts.
"""
