"""Tables in parts, such as days, whose batches become visible as a whole.

A part is a few folders of files.  One small list names the folders that count, and a rename puts a new
list in force, so readers see a batch wholly or not at all, and files that a stopped write left behind
are never read.  Any number of readers and one writer at a time may use a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.sinks.files import filesystem_for
from sluice.sinks.tables import conform

# A part with so many folders is rewritten as one when the next rows arrive.
FOLDERS = 8


class PartTable:
    """The table below ``folder``; ``part`` names each row's part, by a text that suits a folder name.

    ``fold`` reduces rows that belong together to the one that counts, such as the newest per key.  It is applied
    when a part is rewritten and when it is read, so its result must not depend on how the rows were split.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, part: Column, fold: Callable[[DataFrame], DataFrame] | None = None
    ):
        self.spark, self.folder, self.schema, self.part = spark, folder.rstrip("/"), schema, part
        self.fold = fold or (lambda rows: rows)

    def _names(self, below: str, start: str = "") -> list[str]:
        from pyarrow import fs

        files, path = filesystem_for(f"{self.folder}/{below}")
        found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted(i.base_name for i in found if i.base_name.startswith(start) and not i.base_name.startswith("."))

    def _state(self) -> tuple[int, dict]:
        """The number of the list in force, and its folders per part and last batch per stream."""
        names = self._names("_lists")
        if not names:
            return -1, {"parts": {}, "batches": {}}
        files, path = filesystem_for(f"{self.folder}/_lists/{names[-1]}")
        with files.open_input_stream(path) as data:
            return int(names[-1].removesuffix(".json")), json.loads(data.read())

    def _put_in_force(self, number: int, state: dict) -> None:
        files, path = filesystem_for(f"{self.folder}/_lists")
        files.create_dir(path, recursive=True)
        draft = f"{path}/.{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as out:
            out.write(json.dumps(state).encode())
        files.move(draft, f"{path}/{number:012d}.json")

    def folders(self, parts: Iterable[str] | None = None) -> dict[str, list[str]]:
        """The folders of every part, or of those named."""
        found = self._state()[1]["parts"]
        return found if parts is None else {p: found[p] for p in parts if p in found}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the named parts, or of all; other parts' files are not touched."""
        return self._rows(self.folders(parts))

    def _rows(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.folder}/{f}" for found in folders.values() for f in found]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return self.fold(rows) if any(len(found) > 1 for found in folders.values()) else rows

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` to a new folder per part, in as few files as their size allows."""
        name = f"rows-{uuid.uuid4().hex}"
        rows = conform(rows, self.schema).select("*", self.part.cast("string").alias("__part")).hint("rebalance", F.col("__part"))
        rows.write.partitionBy("__part").parquet(f"{self.folder}/{name}")
        return {found.removeprefix("__part="): f"{name}/{found}" for found in self._names(name, "__part=")}

    def add(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Add ``rows``; parts without new rows stay as they are.

        ``batch`` is a stream's name and batch number; a batch that was added before is skipped.
        """
        number, state = self._state()
        if batch and state["batches"].get(batch[0], -1) >= batch[1]:
            return
        folders, new = state["parts"], self._write(rows)
        for name, found in new.items():
            folders.setdefault(name, []).append(found)
        many = {name: folders[name] for name in new if len(folders[name]) > FOLDERS}
        if many:
            folders |= {name: [found] for name, found in self._write(self._rows(many)).items()}
        if batch:
            state["batches"][batch[0]] = batch[1]
        self._put_in_force(number + 1, state)
