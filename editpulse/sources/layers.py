"""Additive tables kept as layers.

Each merge writes its rows as a layer of its own and then one commit record,
which makes all parts of the layer visible at once.  Nothing is edited in
place: a merge that failed before its commit left nothing that readers see,
and its retry writes the same layer anew.  A merge runs at most once under its
name, however many others follow.

:meth:`LayeredTable.compact` adds up all layers so far in a base.  From then on a reader
opens the base and the layers after it, so their number stays bounded however
long the table lives.  The base also remembers the names of the merges in it: of names
that count up (``run@7``), only the highest.

A table folder has ``layers/<name>/<part>`` and ``bases/<number>/<part>`` (Parquet), one empty
file per commit, ``commits/<thousands>/<number>.<name>``, and one per base, ``bases/<number>/done``.
One job at a time may add to a table.  Another may compact it meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

NAMES_SCHEMA = "kind string, number bigint"


def split_name(name: str) -> tuple[str, int | None]:
    """``run@7`` is number 7 of ``run``; other names have no number."""
    kind, _, number = name.rpartition("@")
    return (kind, int(number)) if kind and number.isdecimal() else (name, None)


@dataclass
class Snapshot:
    """What is committed at one moment: the base, the layers after it in order, and the last commit's number."""

    base: int
    layers: list[str]
    last: int


class LayeredTable:
    """The layers committed under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _file(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, *folder: str) -> list[str]:
        files, path = self._file(*folder)
        return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []

    def _exists(self, *parts: str) -> bool:
        files, path = self._file(*parts)
        return files.exists(path)

    def snapshot(self) -> Snapshot:
        """The committed layers.  Old commits are not even listed."""
        base = next((int(name) for name in reversed(self._names("bases")) if self._exists("bases", name, "done")), 0)
        thousands = [name for name in self._names("commits") if int(name) >= base // 1000]
        records = [record.split(".", 1) for folder in thousands for record in self._names("commits", folder)]
        later = [(int(number), name) for number, name in records if int(number) > base]
        return Snapshot(base, [name for _, name in later], max([base, *(number for number, _ in later)]))

    def highest(self, snapshot: Snapshot) -> dict[str, int | None]:
        """Per kind of merge the highest number committed; None for names without a number."""
        known = {}
        if snapshot.base:
            known = {row.kind: row.number for row in self.spark.read.schema(NAMES_SCHEMA).parquet(self._base(snapshot.base, "names")).collect()}
        for kind, number in map(split_name, snapshot.layers):
            known[kind] = number if number is None else max(number, known.get(kind) or 0)
        return known

    def holds(self, name: str, snapshot: Snapshot | None = None) -> bool:
        """True if a layer of this name, or a later one of its kind, is committed."""
        kind, number = split_name(name)
        known = self.highest(snapshot or self.snapshot())
        return kind in known and (number is None or number <= known[kind])

    def _base(self, number: int, part: str) -> str:
        return f"{self.path}/bases/{number:012d}/{part}"

    def add(self, name: str, **parts: DataFrame) -> bool:
        """Add a layer with the given parts; False if a layer of this name is committed already."""
        snapshot = self.snapshot()
        if self.holds(name, snapshot):
            return False
        for part, rows in parts.items():
            rows.write.mode("overwrite").parquet(f"{self.path}/layers/{name}/{part}")
        commit = snapshot.last + 1
        self._touch("commits", f"{commit // 1000:09d}", f"{commit:012d}.{name}")
        return True

    def _touch(self, *parts: str) -> None:
        files, record = self._file(*parts)
        files.create(record, False).close()

    def next_name(self, kind: str) -> str:
        """A name for the next merge of a kind; the same again until that merge is committed."""
        return f"{kind}@{1 + (self.highest(self.snapshot()).get(kind) or 0)}"

    def read(self, part: str, schema: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Rows of a part: those of the base and of each layer after it."""
        snapshot = snapshot or self.snapshot()
        paths = [f"layers/{name}/{part}" for name in snapshot.layers] + [f"bases/{snapshot.base:012d}/{part}"]
        paths = [f"{self.path}/{path}" for path in paths if self._exists(path)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_last(self, part: str, schema: str) -> DataFrame:
        """Rows of a part in the newest layer alone, for parts that each layer holds whole."""
        now = self.snapshot()
        return self.read(part, schema, Snapshot(0, now.layers[-1:], now.last) if now.layers else now)

    def compact(self, parts: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]) -> None:
        """Write a new base from all layers so far.

        ``parts`` gives each part's schema and how its rows are added up; others are
        dropped from later reads.  Layers committed meanwhile come after the base, and
        queries that still read older layers go on.
        """
        snapshot = self.snapshot()
        if snapshot.last == snapshot.base:
            return
        for part, (schema, add_up) in parts.items():
            add_up(self.read(part, schema, snapshot)).write.mode("overwrite").parquet(self._base(snapshot.last, part))
        names = self.spark.createDataFrame(list(self.highest(snapshot).items()), NAMES_SCHEMA)
        names.coalesce(1).write.mode("overwrite").parquet(self._base(snapshot.last, "names"))
        self._touch("bases", f"{snapshot.last:012d}", "done")
