"""Writers for warehouse targets stored as Parquet folders.

Every mode that changes existing rows computes the next state of the target
as a DataFrame, writes it to a staging folder beside the target, and only then
replaces the target from the stage, because Spark cannot overwrite a path it is
reading.  Partitioned targets rewrite only the partitions a change touches.
The sequence is single-writer and not atomic: run one writer per target.
"""

from tessera.loads.writers import (
    DuplicateSourceKeys, LoadRefused, align_by_name, key_range, load_append, load_delete_insert, load_merge,
    load_overwrite, load_replace_partition, load_update_matched, load_upsert,
    prepare_load, publish_view, read_target, retention_purge, write_bucketed,
)

__all__ = [
    "DuplicateSourceKeys", "LoadRefused", "align_by_name", "key_range", "load_append", "load_delete_insert", "load_merge",
    "load_overwrite", "load_replace_partition", "load_update_matched", "load_upsert",
    "prepare_load", "publish_view", "read_target", "retention_purge", "write_bucketed",
]
