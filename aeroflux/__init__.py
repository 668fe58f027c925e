"""aeroflux: airline on-time data processing on Spark.

Batch correction of raw flight records into UTC flight events, an event feed
with delivery delays routed by event type, and per-airport sliding-window delay
statistics computed in batch or as a Structured Streaming job.
"""
