"""End-to-end batch jobs. Each module has a ``main`` for ``spark-submit`` with source and
target locations as arguments."""
