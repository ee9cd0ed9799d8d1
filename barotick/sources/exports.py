"""Plain Parquet exports at fixed paths, for tools that cannot read versioned tables."""

import posixpath

from pyspark.sql import DataFrame

from barotick.sources.files import (
    Files,
    new_folder,
    require_atomic_renames,
    unique_name,
    write_folder,
)

EXPORT_MARKER = "_barotick_export"
PREVIOUS_EXPORTS_DIR = "_earlier"


def export(rows: DataFrame, path: str) -> int:
    """Replace the export at ``path`` with ``rows`` and return the row count.

    Files are staged next to ``path`` and renamed into place, so it never holds a partial or mixed export, though it is
    briefly absent between the two renames. Nothing is deleted: the previous export is archived in a sibling
    ``_earlier`` directory. An existing path that is not an export is rejected. An interrupted export is safe to retry.
    """
    require_atomic_renames(rows.sparkSession, path)
    fs, (parent, name) = Files(rows.sparkSession, path), posixpath.split(
        path.rstrip("/")
    )
    if fs.exists(path) and not fs.exists(posixpath.join(path, EXPORT_MARKER)):
        raise FileExistsError(f"{path} is not an earlier export, and is left as it is")
    staging_dir = new_folder(parent, "_draft-")
    row_count = write_folder(rows, staging_dir)
    fs.create_text(posixpath.join(staging_dir, EXPORT_MARKER), "")
    if fs.exists(path):
        fs.make_folder(posixpath.join(parent, PREVIOUS_EXPORTS_DIR))
        fs.move(
            path,
            posixpath.join(parent, PREVIOUS_EXPORTS_DIR, f"{name}-{unique_name()}"),
        )
    fs.move(staging_dir, path)
    return row_count
