"""Stored tables that are replaced while others read them.

A change writes its rows to a folder of its own and then adds an entry to the
table's log; the newest entry names the folders that hold the table.  Nothing
that an entry names is ever overwritten, so a reader that started earlier
finishes with the rows it began with, and a writer that stops half-way leaves
the table as it was.  Two writers never share a log entry: the later one gets
:class:`Conflict` (or, for a whole replacement, the next entry).

    root/log/00000000000000000003     {"schema": ..., "parts": {"2013": "data/5f0c.../part=2013", ...}}
    root/data/5f0c.../part=2013/*.parquet
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climstar.session import COMPRESSION
from climstar.sources.files import list_names, publish_text, read_text, remove_own_folder

_WHOLE = ""  # the name of the only part of a table that is not divided


class Conflict(RuntimeError):
    """Another writer changed the table since this change read it."""


@dataclass(frozen=True)
class Version:
    """One entry of the log: its number, the schema, the folder of each part, and the writer's notes."""
    number: int
    schema: StructType
    parts: dict[str, str]
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A table below ``root``, stored whole or in parts that are replaced one by one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []

    def current(self) -> Version | None:
        """The newest version, or None if nothing was stored yet."""
        numbers = [int(n) for n in list_names(self.spark, f"{self.root}/log") if n.isdigit()]
        return self.version(max(numbers)) if numbers else None

    def version(self, number: int) -> Version:
        entry = json.loads(read_text(self.spark, f"{self.root}/log/{number:020d}"))
        return Version(number, StructType.fromJson(entry["schema"]), entry["parts"], entry["notes"])

    def read(self, version: Version | None = None, parts: list[str] | None = None) -> DataFrame:
        """The rows of a version (the current one by default), or of some of its parts."""
        version = version or self.current()
        if version is None:
            raise LookupError(f"nothing is stored below {self.root}")
        folders = [f"{self.root}/{folder}" for part, folder in version.parts.items() if parts is None or part in parts]
        reader = self.spark.read.schema(version.schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], version.schema)

    def _new_folder(self) -> str:
        self._written.append(f"data/{uuid.uuid4().hex}")
        return self._written[-1]

    def _commit(self, base: int, schema: StructType, parts: dict[str, str], notes: dict) -> Version | None:
        text = json.dumps({"schema": schema.jsonValue(), "parts": parts, "notes": notes})
        if publish_text(self.spark, f"{self.root}/log/{base + 1:020d}", text):
            return Version(base + 1, schema, parts, notes)
        return None

    def replace(self, rows: DataFrame, notes: dict | None = None) -> Version:
        """Make ``rows``, even if there are none, the whole table."""
        folder = self._new_folder()
        rows.write.parquet(f"{self.root}/{folder}")
        while True:  # of writers that replace everything at the same time, the last one wins
            last = self.current()
            stored = self._commit(last.number if last else -1, rows.schema, {_WHOLE: folder}, notes or {})
            if stored:
                return stored

    def replace_parts(self, base: Version | None, rows: DataFrame, part: Column, touched: list[str] | None,
                      notes: dict | None = None, kept: DataFrame | None = None) -> Version:
        """Make ``rows`` the content of the parts ``touched`` (None: of all) and keep all other parts as they are.

        ``part`` gives the part of a row, never null; ``base`` is the version that
        ``rows`` were worked out from.  A touched part without rows disappears.
        ``kept`` are further rows of the touched parts, read from ``base``: they lie by
        part already and are written again from where they lie.
        """
        folder = self._new_folder()
        # Brings the rows of a part together in files of a fair size, however many rows it has.
        placed = rows.withColumn("part", part).hint("rebalance", "part")
        if kept is not None:
            placed = placed.unionByName(kept.withColumn("part", part))
        placed.write.partitionBy("part").parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        written = {n.removeprefix("part=") for n in list_names(self.spark, f"{self.root}/{folder}") if n.startswith("part=")}
        if touched is not None and not written <= set(touched):
            raise ValueError(f"rows for parts that were not to change: {sorted(written - set(touched))}")
        parts = {p: f for p, f in base.parts.items() if p not in touched} if base and touched is not None else {}
        parts |= {p: f"{folder}/part={p}" for p in written}
        stored = self._commit(base.number if base else -1, rows.schema, parts, notes or {})
        if not stored:
            raise Conflict(f"{self.root} changed while version {base.number + 1 if base else 0} was being written")
        return stored

    def discard_before(self, oldest: Version) -> None:
        """Remove the data that only versions before ``oldest`` name, as far as this object wrote it.

        Readers of those versions must have finished.  What earlier runs wrote is
        left to the storage's own rules.
        """
        last = self.current()
        named = {folder.split("/part=")[0] for number in range(oldest.number, last.number + 1)
                 for folder in self.version(number).parts.values()}
        for folder in [f for f in self._written if f not in named]:
            remove_own_folder(self.spark, f"{self.root}/{folder}")
            self._written.remove(folder)
