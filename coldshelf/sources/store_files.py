"""Load a directory of CSV archives as the DataFrame of files used by the archive store's operators and audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.names import archive_name_pieces
from coldshelf.sources.folders import Folder

# Splits a relative path into directory and archive name. An archive is one CSV file or a directory of part files.
_ARCHIVE_PATH = r"(?s)\A(?:(.*?)/)??([^/]++)(?:/part-[^/]*\.csv)?\z"


def read_archive_store(root: Folder, with_parts: bool = True) -> DataFrame:
    """Return one row per CSV file under ``root``, from any writer. Each file is loaded fully into one task's memory.

    A standalone file's ``file_id`` is its path relative to ``root``. Part files use their archive's name, which is
    its ID in the ledger; they are not opened if ``with_parts`` is false. ``uploaded_at`` is the run timestamp in the
    name when present, since copying a file changes its modification time.
    """
    reader = root.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    files_df = reader.load([root.path] if root.exists() else [])
    relative_path = F.substr("path", F.lit(len(root.qualified().path) + 2))
    folder, name = (
        F.regexp_extract(relative_path, _ARCHIVE_PATH, group) for group in (1, 2)
    )
    is_part = F.col("_metadata.file_name").like("part-%.csv")
    return (files_df if with_parts else files_df.filter(~is_part)).select(
        F.when(is_part, name).otherwise(relative_path).alias("file_id"),
        folder.alias("folder"),
        name.alias("file_name"),
        F.coalesce(archive_name_pieces(name)["named_at"], "modificationTime").alias(
            "uploaded_at"
        ),
        F.col("content").cast("string").alias("csv_text"),
    )
