"""Replace directory entries using a write-ahead journal, so a crash at any point is recoverable.

The planned renames are recorded in a small journal file that is published atomically. From then on the swap is
committed, and any job that finds the journal applies the remaining renames.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tillcast.sources import filesystem

_JOURNAL_FILE = "_swap.json"


def swap_paths(
    spark: SparkSession,
    root: str,
    staging_dir: str,
    removed: Sequence[str],
    added: Mapping[str, str],
) -> None:
    """Move the `removed` entries to `<root>/_replaced`, then move each source path in `added` to its target name.

    `staging_dir` is the caller's temporary directory inside `root` that contains those source paths.
    """
    archive_dir = f"_replaced/{staging_dir.rpartition('/')[2]}"
    journal = {
        "kept_in": archive_dir,
        "retired": {
            name: f"{archive_dir}/{name.replace('/', ',')}" for name in removed
        },
        "added": {
            source.removeprefix(f"{root}/"): name for source, name in added.items()
        },
    }
    filesystem.write_text(spark, f"{staging_dir}/{_JOURNAL_FILE}", json.dumps(journal))
    filesystem.move(spark, f"{staging_dir}/{_JOURNAL_FILE}", f"{root}/{_JOURNAL_FILE}")
    complete_pending_swap(spark, root)


def complete_pending_swap(spark: SparkSession, root: str) -> None:
    """Replay the swap journal in `root`, if there is one."""
    if not filesystem.exists(spark, f"{root}/{_JOURNAL_FILE}"):
        return
    journal = json.loads(filesystem.read_text(spark, f"{root}/{_JOURNAL_FILE}"))
    for source, target in journal["retired"].items():
        if not filesystem.exists(spark, f"{root}/{target}"):
            filesystem.move(spark, f"{root}/{source}", f"{root}/{target}")
    for source, target in journal["added"].items():
        if filesystem.exists(spark, f"{root}/{source}"):
            filesystem.move(spark, f"{root}/{source}", f"{root}/{target}")
    filesystem.move(
        spark, f"{root}/{_JOURNAL_FILE}", f"{root}/{journal['kept_in']}/{_JOURNAL_FILE}"
    )
