"""The ledger: an append-only directory with one JSON result document per job invocation."""

import itertools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.sources.folders import Folder


class Ledger:
    """Result documents stored as JSON Lines. Fields that do not apply are omitted, never written as null."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(self, documents: DataFrame) -> None:
        """Append one document per row, using a new batch directory so that concurrent writers cannot conflict."""
        documents.write.json(
            (self.folder / f"batch-{uuid.uuid4().hex}").path, ignoreNullFields=True
        )

    def record(self, trigger_id: str, document: dict) -> dict:
        """Write the document for a trigger's next attempt and return it with its ``invocation`` ID."""
        invocation_id = f"{trigger_id}-{len(self.attempts(trigger_id)) + 1}"
        document = _drop_null_fields({"invocation": invocation_id, **document})
        self.folder.write_note(f"{invocation_id}.json", document)
        return document

    def attempts(self, trigger_id: str) -> list[dict]:
        """Return the documents recorded for a trigger, oldest first, without scanning the ledger."""
        documents = (
            self.folder.read_note(f"{trigger_id}-{attempt}.json")
            for attempt in itertools.count(1)
        )
        return list(itertools.takewhile(bool, documents))

    def read(self) -> DataFrame:
        """Read all documents as ``invocation, site_id, recorded_at, body``, the input schema of the reports."""
        paths = [self.folder.path] if self.folder.exists() else []
        envelope = F.from_json(
            "value", "invocation STRING, siteId BIGINT, recordedAt TIMESTAMP"
        )
        raw_df = self.folder.spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        )
        documents_df = raw_df.withColumn("envelope", envelope).select(
            "envelope.*", "value"
        )
        return documents_df.toDF("invocation", "site_id", "recorded_at", "body")


def _drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: _drop_null_fields(field_value)
            for key, field_value in value.items()
            if field_value is not None
        }
    return (
        [_drop_null_fields(item) for item in value]
        if isinstance(value, list)
        else value
    )
