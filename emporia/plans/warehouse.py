"""A folder of Parquet tables published together by atomic commits.

Data is always written into fresh segment folders that no reader knows about. A
table is the list of segments named by the newest commit file
``<root>/_commits/commit_<n>.json``; creating that single file publishes every
table staged since the previous commit at once. Readers therefore see the whole
warehouse either before or after a run, never a half-written table or a run that
wrote some of its tables, and a run that dies before its commit leaves nothing
behind that a reader can see. Replacing a table writes one new segment; appending
adds a segment to its list, so tables grow without rewriting old files.

Staging tables and dimensions are changed by appending too: a run adds the new state
of the rows it touched, and readers take the newest row of each key. What a run
writes therefore follows its batch, not the table. ``compact`` merges the segments of
a table from time to time. Appended rows carry the version that added them and whether
they were inserted or updated, which ``changes`` reports.

A commit can carry small metadata (the last stream batch it holds, the run time
of each batch), which makes a replayed micro-batch idempotent.

Files go through the Hadoop FileSystem API, so the same code works on a local
folder, HDFS or an object store given as the session's checkpoint folder.
"""

from __future__ import annotations

import json
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia import schemas
from emporia.functions.ids import packed, unpacked

_COMMIT = re.compile(r"^commit_(\d{10})\.json$")
#: Ids are random text, which this makes about half as large as the default does.
COMPRESSION = "zstd"
_ADDED = [T.StructField("_version", T.LongType(), True), T.StructField("_change", T.StringType(), True)]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, tables: dict | None = None):
        self.spark = spark
        self.tables = tables or {**schemas.ALL_TABLES, **schemas.WAITING_TABLES, **schemas.CORRECTION_TABLES}
        self.root = root.rstrip("/")
        self._jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)
        self._pending: dict[str, list[str]] = {}
        self._pending_meta: dict = {}
        self._began: int | None = None
        self._drafts: list[str] = []

    # ------------------------------------------------------------ files
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()

    def _create_text(self, p: str, text: str) -> bool:
        """Create ``p`` holding ``text``; False if it already exists.

        The text is written under another name and renamed into place, so nobody sees a part of it.
        """
        path, draft = self._path(p), self._path(f"{p}.{uuid.uuid4().hex}.tmp")
        if self._fs.exists(path):
            return False
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text, "utf-8"))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        rename = getattr(hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        try:
            hadoop.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(draft, path, options)
        except Py4JJavaError:
            self._fs.delete(draft, False)
            if self._fs.exists(path):
                return False
            raise
        return True

    def _commits(self) -> list[tuple[int, str]]:
        d = self._path(f"{self.root}/_commits")
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            m = _COMMIT.match(st.getPath().getName())
            if m:
                out.append((int(m.group(1)), st.getPath().toString()))
        return sorted(out)

    def snapshot(self) -> dict:
        """The newest commit: ``{"version", "tables": {name: [segments]}, "meta"}``."""
        cs = self._commits()
        if not cs:
            return {"version": 0, "tables": {}, "meta": {}}
        return json.loads(self._read_text(cs[-1][1]))

    # ------------------------------------------------------------ read
    def schema(self, table: str) -> T.StructType:
        return self.tables[table][0]

    def segments(self, table: str, pending: bool = False) -> list[str]:
        if pending and table in self._pending:
            return self._pending[table]
        return self.snapshot()["tables"].get(table, [])

    def exists(self, table: str) -> bool:
        return bool(self.segments(table))

    def _stored(self, table: str, segs: list[str]) -> DataFrame:
        """All rows of the segments in one scan, with the columns that tell what added them."""
        schema = T.StructType([*self.schema(table).fields, *_ADDED])
        if not segs:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if self.tables[table][2]:
            # the segment is the outer partition column, so that one scan covers them all
            reader = reader.option("basePath", f"{self.root}/{table}")
        return reader.parquet(*segs).select(*schema.fieldNames())

    def _newest(self, table: str, rows: DataFrame) -> DataFrame:
        """The newest row of each key, one per map task in the shuffle. ``rows`` are packed."""
        keys = self.tables[table][1]
        rest = [c for c in self.schema(table).fieldNames() if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.coalesce("_version", F.lit(0))).alias("_row"))
        return unpacked(newest.select(*[F.col(c if c in keys else f"_row.{c}").alias(c) for c in self.schema(table).fieldNames()]))

    def _frame(self, table: str, segs: list[str]) -> DataFrame:
        rows = self._stored(table, segs)
        if table in schemas.CHANGING_TABLES and len(segs) > 1:
            return self._newest(table, packed(rows))
        return rows.select(*self.schema(table).fieldNames())

    def read(self, table: str, pending: bool = False) -> DataFrame:
        """The published table (or, with ``pending``, its content as staged in this run).

        A table that was never written reads as an empty frame of its schema.
        """
        return self._frame(table, self.segments(table, pending))

    def read_or_none(self, table: str, pending: bool = False) -> DataFrame | None:
        segs = self.segments(table, pending)
        return self._frame(table, segs) if segs else None

    def read_matching(self, table: str, wanted: DataFrame, pending: bool = False) -> DataFrame:
        """The table's current rows whose columns of ``wanted`` have one of its values.

        ``wanted`` should be stored (``keep``): its size is then known, and a small one is
        broadcast to the scan, so that only matching rows of the table are shuffled.
        """
        segs = self.segments(table, pending)
        rows = packed(self._stored(table, segs)).join(packed(wanted), wanted.columns, "left_semi")
        if table in schemas.CHANGING_TABLES and len(segs) > 1:
            return self._newest(table, rows)
        return unpacked(rows.select(*self.schema(table).fieldNames()))

    def staged(self, table: str) -> DataFrame:
        """The rows that this run appended last, with ``_change``."""
        return self._stored(table, self._pending[table][-1:]).drop("_version")

    def changes(self, table: str, version: int) -> DataFrame:
        """The rows that a version appended, with ``_change``: insert, update, or same for rows written again unchanged."""
        return self._stored(table, self.segments(table)).where(F.col("_version") == version).drop("_version")

    def meta(self) -> dict:
        return self.snapshot().get("meta", {})

    # ------------------------------------------------------------ write
    def _write(self, table: str, df: DataFrame, sort_by: list[str] | None = None, added: bool = False) -> str:
        schema, _, part = self.tables[table]
        if self._began is None:
            self._began = self.snapshot()["version"]
        seg = f"{self.root}/{table}/segment=s-{uuid.uuid4().hex}"
        columns = [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
        if added:
            change = df["_change"] if "_change" in df.columns else F.lit("insert")
            columns += [F.lit(self._began + 1).cast("bigint").alias("_version"), change.alias("_change")]
        out = df.select(*columns)
        if sort_by:
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        elif part:
            # One shuffle on the partition column; adaptive execution splits a hot
            # date over several tasks and merges small ones, so each date gets a few
            # right-sized files instead of one file per task and date.
            out = unpacked(packed(out).hint("rebalance", part))
        writer = out.write.mode("errorifexists").option("compression", COMPRESSION)
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(seg)
        return seg

    def stage_replace(self, table: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's next content and return it read back from storage.

        Nothing is visible to readers until ``commit``. Reading back cuts the lineage,
        so later steps of the run start from stored files, not from the plan.
        """
        seg = self._write(table, df, sort_by)
        self._pending[table] = [seg]
        return self.read(table, pending=True)

    def stage_append(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as extra rows of the table and return the table's staged content.

        A column ``_change`` tells inserted from updated rows; without it all are inserted.
        """
        seg = self._write(table, df, added=True)
        self._pending[table] = self.segments(table, pending=True) + [seg]
        return self.read(table, pending=True)

    def stage_partitions(self, table: str, df: DataFrame, values: list) -> DataFrame:
        """Replace the partitions of these values by the rows of ``df``; all others keep their files."""
        part, kept = self.tables[table][2], []
        for seg in self.segments(table, pending=True):
            inner = seg.rsplit("/", 1)[1].startswith(f"{part}=")
            folders = [seg] if inner else [f"{seg}/{st.getPath().getName()}" for st in self._fs.listStatus(self._path(seg))]
            kept += [f for f in folders if f"/{part}=" in f and f.rsplit("=", 1)[1] not in {str(v) for v in values}]
        self._pending[table] = [*kept, self._write(table, df)]
        return self.read(table, pending=True)

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` stored for the rest of this run: computed once, of known size, and safe from lost executors."""
        path = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        df.write.option("compression", COMPRESSION).parquet(path)
        self._drafts.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_meta(self, **kv) -> None:
        self._pending_meta.update(kv)

    def commit(self) -> int:
        """Publish every staged table and metadata in one new commit file.

        Refused when another writer has committed since the first table was staged.
        """
        snap = self.snapshot()
        if self._began not in (None, snap["version"]):
            raise RuntimeError(f"another writer committed version {snap['version']} of {self.root}")
        tables = dict(snap["tables"])
        tables.update(self._pending)
        meta = dict(snap.get("meta", {}))
        meta.update(self._pending_meta)
        version = snap["version"] + 1
        body = json.dumps({"version": version, "tables": tables, "meta": meta})
        if not self._create_text(f"{self.root}/_commits/commit_{version:010d}.json", body):
            raise RuntimeError(f"another writer committed version {version} of {self.root}")
        self.rollback()
        return version

    def rollback(self) -> None:
        """Forget staged writes, whose segment folders are never referenced, and delete what this run kept aside."""
        self._pending, self._pending_meta, self._began = {}, {}, None
        while self._drafts:
            self._fs.delete(self._path(self._drafts.pop()), True)

    def compact(self, tables) -> None:
        """Merge the segments of each table into one that holds its current rows."""
        for t in tables:
            if len(self.segments(t)) > 1:
                self.stage_replace(t, self.read(t))
        if self._pending:
            self.commit()

    def replace(self, table: str, df: DataFrame, sort_by: list[str] | None = None) -> None:
        self.stage_replace(table, df, sort_by)
        self.commit()

    def ensure(self, tables) -> None:
        """Create the given tables empty, with their schemas, where they are missing."""
        missing = [t for t in tables if not self.exists(t)]
        for t in missing:
            self.stage_replace(t, self.spark.createDataFrame([], self.schema(t)))
        if missing:
            self.commit()

    # ------------------------------------------------------------ batch intents
    def claim_batch(self, batch_id: int, payload: dict) -> dict:
        """Record what a stream batch will use (such as its run time) before it runs.

        The first claim wins: a replay of the same batch id gets the original payload.
        """
        p = f"{self.root}/_batches/batch_{batch_id:012d}.json"
        if not self._create_text(p, json.dumps(payload)):
            return json.loads(self._read_text(p))
        return payload

    # ------------------------------------------------------------ sizes
    def live_bytes(self, table: str) -> int:
        """Total size of the data files the newest commit names for ``table``."""
        total = 0
        for seg in self.segments(table):
            p = self._path(seg)
            if self._fs.exists(p):
                total += self._fs.getContentSummary(p).getLength()
        return int(total)
