"""tessera: build and maintain analytical warehouse tables on Spark.

The library assembles wide tables at a declared grain without multiplying rows,
loads them in full or incrementally (overwrite, append, partition replace,
delete-and-insert, upsert, update-only, and streaming append and upsert), and
checks and profiles the data around each load.  Every job is expressed with the
public DataFrame, SQL and Structured Streaming APIs, so Catalyst plans it and
the work scales out with the cluster.
"""

from tessera.runtime import RunParams, workspace_path

__all__ = ["RunParams", "workspace_path"]
