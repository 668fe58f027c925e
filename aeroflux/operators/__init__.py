"""DataFrame-to-DataFrame operators: spatial join, airport dimension, flight
correction, events, feed, messages, window statistics, reports, graphs, models."""
