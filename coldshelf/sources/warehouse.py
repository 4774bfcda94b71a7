"""Storage layout for the retention job."""

from collections.abc import Mapping

from pyspark.sql.types import StructField

from coldshelf.sources.folders import Folder
from coldshelf.sources.ledger import Ledger
from coldshelf.sources.staging import StagingTable
from coldshelf.sources.table import StoredTable


class Warehouse:
    """Source tables, staging tables, archives, the ledger and reports under one root directory.

    ``seeds`` maps source and staging table names to the Parquet paths that hold their initial data.
    """

    def __init__(self, root: Folder, seeds: Mapping[str, str] | None = None):
        self.spark = root.spark
        self.root = root
        self.seeds = dict(seeds or {})
        self.ledger = Ledger(root / "ledger")
        self.outbox = StoredTable(root / "reports")
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def seeded_from(cls, root: Folder, seed_dir: str | None) -> "Warehouse":
        """Create a warehouse in which each ``<name>.parquet`` in ``seed_dir`` seeds the table of that name."""
        file_names = Folder(root.spark, seed_dir).names() if seed_dir else []
        return cls(
            root,
            {
                name.removesuffix(".parquet"): f"{seed_dir}/{name}"
                for name in file_names
            },
        )

    def reopened(self) -> "Warehouse":
        """Return a new instance with no cached state, as another process would see the warehouse."""
        return Warehouse(self.root, self.seeds)

    def table(self, name: str) -> StoredTable:
        """Return the named table, which may not exist yet."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.root / "tables" / name, self.seeds.get(name)
            )
        return self._tables[name]

    def staging(self, name: str, key: StructField | None = None) -> StagingTable:
        """Return the named staging table. ``key`` is the source's key field, by default a BIGINT ``id``."""
        return StagingTable(self.root / "staging" / name, self.seeds.get(name), key)

    def handover(self, name: str) -> Folder:
        """Return the folder for the archived keys of an externally owned table, with one subfolder per run."""
        return self.root / "keys_to_delete" / name

    def destination(self, path: str | None) -> Folder | None:
        """Resolve a policy's archive folder. URIs and absolute paths are used as is; others go under ``archives``."""
        if not path:
            return None
        if ":/" in path or path.startswith("/"):
            return Folder(self.spark, path)
        return self.root / "archives" / path
