"""Tables that change together.

Spark writes each table as plain Parquet folders that never change. The file
`current.json` names the folders that make up each table; a load writes its new
folders first and then swaps this one file. Readers see all tables of a load or
none, a stopped load leaves the old ones, and nothing is overwritten or deleted.

`current.json` holds, by table, its columns and its folders, each with an SQL
condition where only some of its rows count. So another tool reads a table as
these folders; replicas, marts and reloaded tables are a single folder without
condition. It also holds notes of the loads that are done, which are swapped
together with the tables.

One writer at a time may publish. Folders that `current.json` no longer names can
be removed once no reader uses them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.merge import merge_by_key

POINTER = "current.json"
# A folder of Parquet files: `path` and `schema`, and where they apply `where` (rows
# that count), `dates` (column, first day, day before which it ends), and its layout,
# `by_date` (column) or `key` and `buckets`.
Folder = dict


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        """`buckets` is the number of files of newly keyed tables, by default the
        cluster's parallelism; a large table needs about one per 256 MB."""
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets = buckets or spark.sparkContext.defaultParallelism
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # --- what readers see

    def current(self) -> dict:
        """Tables and notes as last published."""
        path = self._hadoop.Path(f"{self.root}/{POINTER}")
        files = path.getFileSystem(self._conf)
        if not files.exists(path):
            return {"tables": {}, "notes": {}}
        stream = files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def has(self, name: str) -> bool:
        return name in self.current()["tables"]

    def note(self, name: str) -> str | int | None:
        return self.current()["notes"].get(name)

    def folders(self, name: str) -> list[Folder]:
        return self.current()["tables"].get(name, {"folders": []})["folders"]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The rows of a table; none (with `schema`) if it was never published."""
        table = self.current()["tables"].get(name)
        if table:
            return self.rows(table["folders"], table["columns"])
        if schema is None:
            raise KeyError(f"table {name} has never been published")
        return self.spark.createDataFrame([], schema)

    def rows(self, folders: Sequence[Folder], columns: Sequence[str]) -> DataFrame:
        """Rows of `folders` that count. Alike folders are scanned together."""
        scans: list[tuple[dict, list[str]]] = []
        for folder in folders:
            rule = {x: folder.get(x) for x in ("schema", "by_date", "where", "dates")}
            same = next((paths for known, paths in scans if known == rule and folder["path"] not in paths), None)
            if same is None:
                scans.append((rule, [folder["path"]]))
            else:
                same.append(folder["path"])
        parts = []
        for rule, paths in scans:
            base = f"{self.root}/{paths[0].split('/')[0]}"
            rows = self.spark.read.schema(StructType.fromJson(rule["schema"])).option("basePath", base).parquet(
                *(f"{self.root}/{x}" for x in paths))
            if rule["where"]:
                rows = rows.where(rule["where"])
            if rule["dates"]:
                column, first, end = rule["dates"]
                if first:
                    rows = rows.where(F.col(column) >= F.lit(first).cast("date"))
                if end:
                    rows = rows.where(F.col(column).isNull() | (F.col(column) < F.lit(end).cast("date")))
            parts.append(rows.select(*columns))
        return reduce(DataFrame.union, parts)

    # --- loads

    def write(self, name: str, rows: DataFrame, by_date: str | None = None) -> Folder:
        """A new folder for a table, which no reader sees yet; with `by_date`, one
        sub-folder for each date of that column, so that reloads and readers skip
        dates."""
        path = f"{name}/load={uuid.uuid4()}"
        writer = rows.write
        if by_date:
            # By date and then by all columns, so that a date has few files and a
            # large one is still written by several tasks.
            others = [c for c in rows.columns if c != by_date]
            writer = rows.repartitionByRange(by_date, *others).write.partitionBy(by_date)
        writer.parquet(f"{self.root}/{path}")
        return {"path": path, "schema": rows.schema.jsonValue(), **({"by_date": by_date} if by_date else {})}

    def appended(self, name: str, new: Folder) -> list[Folder]:
        """The table with the rows of `new` added, without a check for copies."""
        return [*self.folders(name), new]

    def window_replaced(self, name: str, new: Folder, column: str, start: str) -> list[Folder]:
        """The table without its rows dated on or after `start`, and with those of
        `new`. Rows without a date stay. Nothing stored is read or written: its
        folders just end earlier, and folders written by date are skipped from there."""
        kept, added = [], {**new, "dates": [column, start, None]}
        for folder in self.folders(name):
            _, first, end = folder.get("dates", (column, None, None))
            if folder["path"] == new["path"] and first and first <= start and not end:
                added = folder  # its rows from `start` on are those of `new`
            elif not first or first < start:
                kept.append({**folder, "dates": [column, first, min(end or start, start)]})
        return [*kept, added]

    def upserted(self, name: str, batch: DataFrame, key: str, keep: Sequence[str] = ()) -> list[Folder]:
        """The table with `batch` (one row a key) merged: new keys are added, known
        ones take all columns of the batch but those in `keep`.

        Files are bucketed and sorted by the key. Only the batch is shuffled, to the
        buckets that its rows belong to; each is merged with its stored rows and
        written as a new file."""
        stored = self.folders(name)
        buckets = self.buckets
        if not stored:
            merged = batch.repartition(buckets, key)
        elif len(stored) == 1 and stored[0].get("key") == key:
            buckets = stored[0]["buckets"]
            merged = merge_by_key(self._bucketed(stored[0]), batch, key, keep)
        else:  # laid out by key from now on
            merged = merge_by_key(self.read(name).repartition(buckets, key), batch, key, keep)
        path, table = f"{name}/load={uuid.uuid4()}", f"sluice_{uuid.uuid4().hex}"
        # Only the catalog knows buckets. The entry goes again, the files stay.
        merged.write.bucketBy(buckets, key).sortBy(key).option("path", f"{self.root}/{path}").saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")
        return [{"path": path, "schema": batch.schema.jsonValue(), "key": key, "buckets": buckets}]

    def _bucketed(self, folder: Folder) -> DataFrame:
        """A keyed folder as a scan that knows its layout."""
        fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in StructType.fromJson(folder["schema"]))
        table = f"sluice_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet CLUSTERED BY (`{folder['key']}`) SORTED BY "
                       f"(`{folder['key']}`) INTO {folder['buckets']} BUCKETS LOCATION '{self.root}/{folder['path']}'")
        rows = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return rows

    def publish(self, tables: Mapping[str, Sequence[Folder]], notes: Mapping[str, str | int] | None = None,
                columns: Mapping[str, Sequence[str]] | None = None) -> None:
        """Make all given tables current at once, with notes of the load. A table
        has the columns of its first folder, or those given for it; every folder
        must have them with the same types."""
        now = self.current()
        for name, folders in tables.items():
            fields = [{x["name"]: x["type"] for x in folder["schema"]["fields"]} for folder in folders]
            names = list((columns or {}).get(name) or fields[0])
            if any(x.get(c) != fields[0].get(c) for x in fields for c in names) or None in map(fields[0].get, names):
                raise ValueError(f"rows for table {name} have other columns or types than it")
            now["tables"][name] = {"columns": names, "folders": list(folders)}
        now["notes"] |= notes or {}
        self._swap(json.dumps(now, indent=1))

    def refresh(self, tables: Mapping[str, DataFrame], notes: Mapping[str, str | int] | None = None) -> None:
        """Replace whole tables together; an empty frame empties its table."""
        self.publish({name: [self.write(name, rows)] for name, rows in tables.items()}, notes)

    def _swap(self, text: str) -> None:
        folder = self._hadoop.Path(self.root)
        files = folder.getFileSystem(self._conf)
        new = self._hadoop.Path(f"{self.root}/.{uuid.uuid4().hex}.json")
        out = files.create(new, False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        # This rename replaces the old file in one step.
        rename = self._hadoop.Options.Rename
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(files.makeQualified(folder).toUri(), self._conf).rename(
            files.makeQualified(new), files.makeQualified(self._hadoop.Path(f"{self.root}/{POINTER}")), options)
