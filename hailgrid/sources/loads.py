"""File tracking for incremental batch loads."""

import json

from pyspark.sql import SparkSession

from hailgrid.workspace import Folder


def register_file_loads(
    spark: SparkSession, source: str, load_log_dir: str
) -> list[list[str]]:
    """Register new ``source`` files as a load in ``load_log_dir`` and return each load's files, oldest load first.

    Files are identified by fully qualified path, as in a file stream checkpoint. Raises ``ValueError`` if a
    registered file has changed size, because its new rows cannot be distinguished from those already loaded.
    """
    folder = Folder(spark, load_log_dir)
    entry_names = folder.names("load-")
    # Skip entries truncated by a crash, which have no trailing newline.
    loads = [
        json.loads(text)
        for text in map(folder.read_text, entry_names)
        if text.endswith("\n")
    ]
    registered_sizes = {path: size for load in loads for path, size in load.items()}
    current_sizes = dict(
        spark.read.format("binaryFile").load(source).select("path", "length").collect()
    )
    if changed_paths := [
        path
        for path, size in current_sizes.items()
        if registered_sizes.get(path, size) != size
    ]:
        raise ValueError(
            f"{min(changed_paths)} has changed since it was loaded; land new rows in new files"
        )
    if new_files := {
        path: size
        for path, size in current_sizes.items()
        if path not in registered_sizes
    }:
        folder.write_text(f"load-{len(entry_names):010}", json.dumps(new_files) + "\n")
        loads.append(new_files)
    return [list(load) for load in loads]
