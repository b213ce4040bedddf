"""A keyed table kept as committed versions in a shared folder.

Every write goes to a new folder named after its attempt, and nothing is
ever overwritten or removed. A version exists once its commit file
``commits/N`` does; the commit lists the folders that make up the version
(lines ``<TAB>kind<TAB>folder``) and the source files it merged (one per
line). The commit is written last, under a temporary name and then renamed,
so a stop at any point leaves the committed versions intact; folders of an
attempt that never committed are simply never read.

Version kinds: ``delta`` (rows to fold into the table), ``snapshot`` (the
whole table, every ``compact_every`` versions or more, with ``ledger``: every source
file merged so far), and any extra folders a job attaches (a quarantine).
Reading folds the latest snapshot and the later deltas with the table's
``combine`` (a grouped aggregate by key). The ledger is the latest stored
ledger plus the source files of later commits; files found there are
skipped, so merging a file twice changes nothing.

Many pending batches are merged with one pass over their input: one job
writes all their deltas, partitioned by version, and the versions are then
committed in order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sum_by(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine for additive tables: values of equal keys are added."""
    def combine(rows: DataFrame) -> DataFrame:
        types = dict(rows.dtypes)
        return rows.groupBy(*keys).agg(*[F.sum(v).cast(types[v]).alias(v) for v in values])
    return combine


class _Files:
    """Small file-system operations through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.conf), p

    def names(self, folder: str) -> list[str]:
        fs, p = self._fs(folder)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def read_lines(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8").split("\n")[:-1]
        finally:
            stream.close()

    def publish(self, path: str, lines: Sequence[str]) -> bool:
        """Writes ``lines`` under a fresh temporary name and renames it to
        ``path``; False when ``path`` already exists (nothing is replaced)."""
        folder, name = path.rsplit("/", 1)
        fs, tmp = self._fs(f"{folder}/_{name}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray("".join(f"{ln}\n" for ln in lines), "utf-8"))
        out.close()
        _, final = self._fs(path)
        return not fs.exists(final) and fs.rename(tmp, final)


class KeyedTable:
    """Versions of one keyed table below ``path``.

    With a ``schema`` a table without rows reads as an empty one.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 combine: Callable[[DataFrame], DataFrame] | None = None,
                 schema: str | None = None, compact_every: int = 32, spread_versions: int = 8):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.combine = combine
        self.schema = schema
        self.compact_every = compact_every
        self.spread_versions = spread_versions
        self.files = _Files(spark)

    def _attempt(self, kind: str) -> str:
        return f"{self.path}/{kind}/{uuid.uuid4().hex}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        return sorted(int(n) for n in self.files.names(f"{self.path}/commits") if n.isdigit())

    def version(self) -> int:
        """The last committed version, 0 when nothing was committed."""
        return max(self.versions(), default=0)

    def _commit_of(self, version: int) -> tuple[dict[str, str], list[str]]:
        parts, sources = {}, []
        for line in self.files.read_lines(f"{self.path}/commits/{version}"):
            if line.startswith("\t"):
                _, kind, folder = line.split("\t", 2)
                parts[kind] = folder
            elif line:
                sources.append(line)
        return parts, sources

    def _chain(self, kind: str, upto: int | None = None
               ) -> tuple[str | None, list[tuple[int, dict[str, str], list[str]]]]:
        """The latest committed folder of ``kind`` (at or before ``upto``) and
        the commits after it, newest last."""
        later = []
        for v in sorted((v for v in self.versions() if upto is None or v <= upto), reverse=True):
            parts, sources = self._commit_of(v)
            if kind in parts:
                return parts[kind], list(reversed(later))
            later.append((v, parts, sources))
        return None, list(reversed(later))

    def _fold(self, base: str | None, deltas: list[str]) -> DataFrame | None:
        parts = ([base] if base else []) + deltas
        if not parts:
            return None
        rows = self.spark.read.parquet(*parts)
        if not deltas:
            return rows
        if self.combine is None:
            raise ValueError("a table with deltas needs a combine function")
        return self.combine(rows)

    def read(self) -> DataFrame | None:
        base, later = self._chain("snapshot")
        rows = self._fold(base, [p["delta"] for _, p, _ in later if "delta" in p])
        return self.spark.createDataFrame([], self.schema) if rows is None and self.schema else rows

    def attached(self, kind: str) -> DataFrame | None:
        """The union of the extra folders of ``kind`` over all committed versions."""
        folders = [p[kind] for v in self.versions() for p in [self._commit_of(v)[0]] if kind in p]
        return self.spark.read.parquet(*folders) if folders else None

    def ledger(self) -> DataFrame | None:
        """``src_file`` of every merged file."""
        base, later = self._chain("ledger")
        sources = [s for _, _, ss in later for s in ss]
        new = self.spark.createDataFrame([(s,) for s in sources], "src_file string")
        if base is None:
            return new if self.versions() else None
        return self.spark.read.parquet(base).unionByName(new)

    def pending_files(self, files: DataFrame) -> DataFrame:
        """The rows of ``files`` whose ``src_file`` is not merged yet."""
        old = self.ledger()
        return files if old is None else files.join(old.distinct(), "src_file", "left_anti")

    def _commit(self, version: int, parts: dict[str, str], files: Sequence[str],
                compact: bool | None = None) -> int:
        if compact is None:
            compact = version % self.compact_every == 0 and "delta" in parts
        if compact:
            base, later = self._chain("snapshot", version - 1)
            deltas = [p["delta"] for p in [*(p for _, p, _ in later), parts] if "delta" in p]
            snapshot = self._attempt("snapshots")
            self._fold(base, deltas).write.parquet(snapshot)
            old = self.ledger()
            new = self.spark.createDataFrame([(f,) for f in files], "src_file string")
            ledger = self._attempt("ledgers")
            (new if old is None else old.unionByName(new)).distinct().write.parquet(ledger)
            parts = {**parts, "snapshot": snapshot, "ledger": ledger}
        lines = [f"\t{kind}\t{folder}" for kind, folder in parts.items()] + list(files)
        if not self.files.publish(f"{self.path}/commits/{version}", lines):
            raise RuntimeError(f"version {version} of {self.path} was committed meanwhile")
        return version

    def merge(self, delta: DataFrame, files: Sequence[str], version: int | None = None,
              attach: dict[str, str] | None = None) -> int:
        """Commits ``delta`` (rows to fold into the table) as the next version,
        or as ``version``, with extra folders ``attach``; returns the version."""
        target = version if version is not None else self.version() + 1
        folder = self._attempt("deltas")
        delta.write.parquet(folder)
        return self._commit(target, {"delta": folder, **(attach or {})}, files)

    def merge_many(self, deltas: DataFrame, files: dict[int, Sequence[str]]) -> int:
        """Commits several versions at once: ``deltas`` carries a ``version``
        column, ``files`` the source files of each version. One job writes all
        deltas; versions are then committed in ascending order. The table is
        compacted once at most, with the last of them."""
        if not files:
            return self.version()
        folder = self._attempt("deltas")
        # Each version spreads over up to ``spread_versions`` tasks by key hash,
        # so one large batch is not written by a single task, while a version
        # still gets only a few files.
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.spread_versions))
        deltas.repartition("version", bucket).write.partitionBy("version").parquet(folder)
        written = {name for name in self.files.names(folder) if name.startswith("version=")}
        last, before = max(files), min(files) - 1
        due = bool(written) and last // self.compact_every > before // self.compact_every
        for v in sorted(files):
            # A batch without rows has no folder; its files still count as merged.
            name = f"version={v}"
            self._commit(v, {"delta": f"{folder}/{name}"} if name in written else {}, files[v],
                         compact=due and v == last)
        return last

    def replace(self, data: DataFrame, files: Sequence[str], version: int | None = None) -> int:
        """Commits ``data`` as the whole table (a snapshot)."""
        target = version if version is not None else self.version() + 1
        folder = self._attempt("snapshots")
        data.write.parquet(folder)
        lines = [f"\tsnapshot\t{folder}"] + list(files)
        if not self.files.publish(f"{self.path}/commits/{target}", lines):
            raise RuntimeError(f"version {target} of {self.path} was committed meanwhile")
        return target
