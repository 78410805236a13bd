"""The jobs run continuously with Structured Streaming.

Each stream keeps its progress in a checkpoint folder, so a stopped stream restarted with
the same checkpoint neither skips nor repeats input files. Appending streams write through
Spark's file sink, whose commit log makes every batch visible exactly once to readers.
By default a stream processes everything that has landed and stops (``availableNow``);
pass ``processing_time`` to keep it running.
"""
