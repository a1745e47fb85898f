"""Binary dumps of a document store: BSON documents one after another.

    spark.dataSource.register(DumpSource)
    spark.read.format("bson").schema("_id string, name string").load("/dumps/users.bson")

Files are read in ranges by many tasks. A range that starts inside a document
finds the next one by itself. Strings, ids and times become text, other values
JSON text (extended JSON where JSON lacks a type); columns of another type take
values of just that type. Fields that a document lacks are NULL.

Python tasks open the files, so the path must be one that pyarrow can open: a
shared folder, or an hdfs, s3 or gs address."""

from __future__ import annotations

import base64
import json
import math
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from struct import unpack_from

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, GreaterThan, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluice.sources.collections import CollectionSpec

#: A range of a file, and the format's bound on a document with some room.
RANGE_BYTES, LARGEST_DOCUMENT = 256 << 20, 17 << 20
BATCH_BYTES = 8 << 20
#: A document's length, then its first field, which the store makes the id.
START = re.compile(rb"(?s)(?=....[\x01-\x13]_id\x00)")


def _int(raw: bytes, at: int) -> int:
    return unpack_from("<i", raw, at)[0]


def _decimal(raw: bytes, at: int) -> str:
    bits = int.from_bytes(raw[at:at + 16], "little")
    sign, top = bits >> 127, bits >> 122 & 31
    if top >= 30:
        return "NaN" if top == 31 else "-Infinity" if sign else "Infinity"
    if top >= 24:  # more digits than the format allows count as zero
        return str(Decimal((sign, (0,), (bits >> 111 & 0x3FFF) - 6176)))
    digits = tuple(map(int, str(bits & (1 << 113) - 1)))
    return str(Decimal((sign, digits, (bits >> 113 & 0x3FFF) - 6176)))


def _value(kind: int, raw: bytes, at: int) -> tuple[object, int]:
    """The value at a place, and the place behind it."""
    match kind:
        case 1:
            x = unpack_from("<d", raw, at)[0]
            name = "NaN" if math.isnan(x) else "Infinity" if x > 0 else "-Infinity"
            return x if math.isfinite(x) else {"$numberDouble": name}, at + 8
        case 2 | 13 | 14:
            end = at + 4 + _int(raw, at)
            return raw[at + 4:end - 1].decode("utf-8", "replace"), end
        case 3:
            return document(raw, at)
        case 4:
            fields, end = document(raw, at)
            return list(fields.values()), end
        case 5:
            end = at + 5 + _int(raw, at)
            text = base64.b64encode(raw[at + 5:end]).decode()
            return {"$binary": {"base64": text, "subType": f"{raw[at + 4]:02x}"}}, end
        case 6 | 10:
            return None, at
        case 7:
            return {"$oid": raw[at:at + 12].hex()}, at + 12
        case 8:
            return raw[at] == 1, at + 1
        case 9:
            millis = unpack_from("<q", raw, at)[0]
            try:
                text = (datetime(1970, 1, 1) + timedelta(milliseconds=millis)).isoformat(timespec="milliseconds") + "Z"
            except OverflowError:
                text = {"$numberLong": str(millis)}
            return {"$date": text}, at + 8
        case 11:
            pattern, options = raw.index(b"\0", at), raw.index(b"\0", raw.index(b"\0", at) + 1)
            texts = raw[at:pattern].decode(), raw[pattern + 1:options].decode()
            return {"$regularExpression": dict(zip(("pattern", "options"), texts))}, options + 1
        case 16:
            return _int(raw, at), at + 4
        case 17:
            i, t = unpack_from("<II", raw, at)
            return {"$timestamp": {"t": t, "i": i}}, at + 8
        case 18:
            return unpack_from("<q", raw, at)[0], at + 8
        case 19:
            return {"$numberDecimal": _decimal(raw, at)}, at + 16
        case 127 | 255:
            return {"$maxKey" if kind == 127 else "$minKey": 1}, at
    raise ValueError(f"a document holds a value of unknown type {kind}")


def document(raw: bytes, at: int = 0) -> tuple[dict, int]:
    """The fields of the document at a place, and the place behind it."""
    fields, end = {}, at + _int(raw, at)
    at += 4
    while raw[at]:
        name = raw.index(b"\0", at)
        fields[raw[at + 1:name].decode("utf-8", "replace")], at = _value(raw[at], raw, name + 1)
        # The place behind a value is the next field's type, or the closing zero.
    if at + 1 != end:
        raise ValueError("a document's length doesn't fit its fields")
    return fields, end


def as_text(value: object) -> str | None:
    """Text of strings, ids and times; JSON of anything else."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, dict) and len(value) == 1:
        plain = value.get("$oid", value.get("$date"))
        if isinstance(plain, str):
            return plain
    return json.dumps(value, ensure_ascii=False)


def first_start(raw: bytes) -> int | None:
    """Where the first whole document of a stretch of a file starts.

    What looks like one may lie inside another document, for instance in binary
    data. Then the documents that seem to follow it break off where the outer one
    ends. So a start counts if they go on for longer than any document can be, or
    to the very end."""
    for found in START.finditer(raw):
        at = found.start()
        while at < len(raw) and at - found.start() <= LARGEST_DOCUMENT and START.match(raw, at):
            at += max(_int(raw, at), 5)
        if at == len(raw) or at - found.start() > LARGEST_DOCUMENT:
            return found.start()
    return None


class DumpRange(InputPartition):
    def __init__(self, path: str, start: int, stop: int):
        self.path, self.start, self.stop = path, start, stop


class DumpReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema, self.path = schema, options["path"]
        self.range_bytes = int(options.get("rangeBytes", RANGE_BYTES))
        self.json = set(json.loads(options.get("jsonColumns", "[]")))
        self.after: list[tuple[str, str]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Documents that a text cursor leaves out are skipped before they become
        rows. Spark applies all filters again."""
        for f in filters:
            if isinstance(f, GreaterThan) and len(f.attribute) == 1 and isinstance(f.value, str):
                self.after.append((f.attribute[0], f.value))
            yield f

    def partitions(self) -> list[DumpRange]:
        files, path = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        inside = [found] if found.is_file else files.get_file_info(fs.FileSelector(path))
        return [DumpRange(x.path, at, min(at + self.range_bytes, x.size)) for x in inside
                if x.is_file and x.base_name[0] not in "._" for at in range(0, x.size, self.range_bytes)]

    def _documents(self, part: DumpRange) -> Iterator[bytes]:
        """Documents that start in the range."""
        files, _ = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(part.path) as file:
            at, size = part.start, file.size()
            if at:
                found = first_start(file.read_at(min(2 * LARGEST_DOCUMENT + 9, size - at), at))
                if found is None:
                    return
                at += found
            held, base = b"", at
            while at < part.stop:
                have = base + len(held) - at
                length = _int(held, at - base) if have >= 4 else 4
                if have < max(length, 4):
                    wanted = min(max(length, 1 << 20), size - at)
                    held, base = file.read_at(wanted, at), at
                    if len(held) < max(length, 5):
                        raise ValueError(f"{part.path} ends inside a document")
                    continue
                if length < 5:
                    raise ValueError(f"{part.path} holds no document at byte {at}")
                yield held[at - base:at - base + length]
                at += length

    def read(self, part: DumpRange) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        texts = {x.name for x in schema if pa.types.is_string(x.type) or pa.types.is_large_string(x.type)}
        rows, held = [], 0

        def column(name: str, fields: dict) -> object:
            value = fields.get(name)
            if name in self.json and name in fields:
                return json.dumps(value, ensure_ascii=False)
            return as_text(value) if name in texts else value

        for raw in self._documents(part):
            fields, _ = document(raw)
            if all((as_text(fields.get(name)) or "") > cursor for name, cursor in self.after):
                rows.append({x: column(x, fields) for x in schema.names})
                held += len(raw)
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class DumpSource(DataSource):
    """Options: `path`, a file or folder; `jsonColumns`, a JSON list of columns that
    hold JSON text even of strings; `rangeBytes`, what a task reads."""

    @classmethod
    def name(cls) -> str:
        return "bson"

    def schema(self) -> str:
        return "_id string"

    def reader(self, schema: StructType) -> DumpReader:
        return DumpReader(schema, self.options)


def read_collection_dump(spark: SparkSession, path: str, spec: CollectionSpec, **options: object) -> DataFrame:
    """A collection's dump with the columns of `read_collection`, nested values as
    JSON text. Filters by cursor reach the tasks that read the files, for which this
    turns on the session's filter pushdown to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(DumpSource)
    return (spark.read.format("bson").schema(spec.schema())
            .options(jsonColumns=json.dumps(spec.json_columns), **options).load(path))
