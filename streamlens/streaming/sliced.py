"""Tables that a stream keeps in slices of time.

A micro-batch either adds rows or replaces the rows of some keys, so that a table of
aggregates always holds one row per key. New rows go to a new folder, by slice, and then one
small file is added to the table's log that says which folders hold the slices touched. That
file is the commit: readers follow the log, so folders of a batch that failed midway are
never seen, and nothing relies on renaming folders, which object stores cannot do
atomically. Slices that many batches added to are written anew now and then, so reading a
stretch of time costs about as much in an old table as in a young one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.streaming.sinks import file_system, read_json, write_json

#: Every so many log entries, one lists all slices, so that readers need no older ones.
WHOLE_EVERY = 20
#: Rows are added to a slice without touching its other rows until it has so many folders.
MOST_FOLDERS = 16
SLICE = "_slice"


def time_slice(ts: str, seconds: int = 3600) -> Column:
    """The number of the stretch of ``seconds`` since the epoch that ``ts`` lies in."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


class SlicedTable:
    """A table under ``path`` with one writer, and any number of readers.

    ``slice_of`` gives a row's slice from its key columns. Folders that this object wrote and
    later replaced are removed ``keep_seconds`` after that, so that reads already under way
    can end; what earlier runs left behind stays. A commit may carry a ``memo`` of plain
    values, which takes effect together with its rows; the last one is kept.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, slice_of: Column, keep_seconds: float = 3600):
        self.spark, self.path, self.schema, self.slice_of = spark, path.rstrip("/"), schema, slice_of
        self.keep_seconds, self.mine, self.retired = keep_seconds, set(), {}
        self.version, self.batch, self.slices, self.memo = -1, None, {}, {}
        self._load()

    def _load(self) -> None:
        """Follow the log from its last entry that lists all slices."""
        log, fs = file_system(self.spark, f"{self.path}/_log")
        names = sorted((f.getPath().getName() for f in fs.listStatus(log)), reverse=True) if fs.exists(log) else []
        entries = []
        for name in names:
            if entry := read_json(self.spark, f"{self.path}/_log/{name}"):
                entries.append(entry)
                if entry["whole"]:
                    break
        for entry in reversed(entries):
            self.slices.update(entry["slices"])
            self.version, self.batch, self.memo = entry["version"], entry["batch"], entry["memo"]
        self.slices = {k: v for k, v in self.slices.items() if v}

    def has(self, batch_id: int) -> bool:
        """Whether a micro-batch was committed already."""
        return self.batch is not None and self.batch >= batch_id

    def read(self, slices: list[int] | None = None) -> DataFrame:
        """The current rows, of the given slices only if there are any given."""
        wanted = self.slices if slices is None else {str(s) for s in slices} & self.slices.keys()
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}/{SLICE}={s}" for s in sorted(wanted) for f in self.slices[s]])

    def read_between(self, first: int, last: int) -> DataFrame:
        """The current rows of all slices from ``first`` to ``last``."""
        return self.read([int(s) for s in self.slices if first <= int(s) <= last])

    def _slices_of(self, keys: DataFrame) -> list[int]:
        return [r[0] for r in keys.select(self.slice_of).distinct().collect()]

    def read_near(self, keys: DataFrame) -> DataFrame:
        """The current rows of the slices that ``keys`` lie in."""
        return self.read(self._slices_of(keys))

    def replace(self, keys: DataFrame, rows: DataFrame, batch_id: int, memo: dict | None = None) -> None:
        """Commit micro-batch ``batch_id``: rows that agree with one of ``keys`` go, and
        ``rows`` come, all of which belong to ``keys``. A batch committed before is skipped."""
        if self.has(batch_id):
            return
        touched, changed = self._slices_of(keys), {}
        if touched:
            kept = self.read(touched).join(keys.distinct(), keys.columns, "left_anti")
            changed = dict.fromkeys(map(str, touched), []) | self._write(kept.select(rows.columns).unionByName(rows), batch_id)
        self._commit(changed, batch_id, memo)

    def append(self, rows: DataFrame, batch_id: int, memo: dict | None = None) -> None:
        """Commit micro-batch ``batch_id``, which adds ``rows``, unless it was committed before."""
        if self.has(batch_id):
            return
        touched, changed = self._slices_of(rows), {}
        if touched:
            full = [s for s in touched if len(self.slices.get(str(s), [])) >= MOST_FOLDERS]
            changed = self._write(rows.unionByName(self.read(full).select(rows.columns)) if full else rows, batch_id)
            changed = {s: new if int(s) in full else [*self.slices.get(s, []), *new] for s, new in changed.items()}
        self._commit(changed, batch_id, memo)

    def _write(self, rows: DataFrame, batch_id: int) -> dict[str, list[str]]:
        """Write rows to a new folder, and return which slices it holds."""
        folder = f"{batch_id}-{uuid.uuid4().hex}"
        self.mine.add(folder)
        rows.withColumn(SLICE, self.slice_of).hint("rebalance", F.col(SLICE)).write.partitionBy(SLICE).parquet(f"{self.path}/{folder}")
        at, fs = file_system(self.spark, f"{self.path}/{folder}")
        names = [f.getPath().getName() for f in fs.listStatus(at)]
        return {name.split("=")[1]: [folder] for name in names if name.startswith(SLICE)}

    def _commit(self, changed: dict[str, list[str]], batch_id: int, memo: dict | None = None) -> None:
        slices = {k: v for k, v in {**self.slices, **changed}.items() if v}
        whole = (self.version + 1) % WHOLE_EVERY == 0
        memo = self.memo if memo is None else memo
        entry = {"version": self.version + 1, "batch": batch_id, "memo": memo, "whole": whole, "slices": slices if whole else changed}
        write_json(self.spark, f"{self.path}/_log/{entry['version']:012d}-{uuid.uuid4().hex}.json", entry)
        self.version, self.batch, self.slices, self.memo = entry["version"], batch_id, slices, memo
        self._clean()

    def _clean(self) -> None:
        for folder in self.mine - {f for own in self.slices.values() for f in own} - self.retired.keys():
            self.retired[folder] = time.monotonic()
        for folder in [f for f, since in self.retired.items() if time.monotonic() - since >= self.keep_seconds]:
            at, fs = file_system(self.spark, f"{self.path}/{folder}")
            fs.delete(at, True)
            self.mine.remove(folder)
            del self.retired[folder]
