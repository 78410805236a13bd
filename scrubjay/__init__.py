"""scrubjay: profile, repair and clean messy catalogue, reader and taxi-trip tables on Spark.

The package is a set of plain functions over Spark ``Column`` and ``DataFrame`` objects:

* ``sources``   -- CSV and Parquet readers and writers, object-store access, raw-zone landing.
* ``functions`` -- column expressions: title cleaning, place names, casts, dates.
* ``operators`` -- DataFrame transforms: shifted-row repair, profiling, ranked counts.
* ``plans``     -- end-to-end batch jobs (books, users, trips, whole catalogue) with a CLI.
* ``streaming`` -- the same jobs run continuously over files as they land.
* ``reports``   -- ready-made queries over a folder of raw tables, one function per report.

Everything is built from Spark's own expressions so that Catalyst can prune, push down and
fuse the work into whole-stage generated code; no Python runs per row.
"""

__version__ = "0.1.0"
