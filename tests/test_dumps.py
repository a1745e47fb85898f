"""Reading binary dumps. The documents are made up for the test."""

import json
from struct import pack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import GreaterThan

from sluice.session import fresh_dir
from sluice.sources import dumps
from sluice.sources.collections import EVENTS, TICKETS


def doc(*fields: tuple[int, str, bytes]) -> bytes:
    body = b"".join(bytes([kind]) + name.encode() + b"\0" + value for kind, name, value in fields)
    return pack("<i", len(body) + 5) + body + b"\0"


def text(value: str) -> bytes:
    raw = value.encode() + b"\0"
    return pack("<i", len(raw)) + raw


def number(value: int) -> bytes:
    return value.to_bytes(12, "big")


EVERY_TYPE = doc(
    (1, "double", pack("<d", 0.5)), (1, "nan", pack("<d", float("nan"))), (2, "text", text("é\0\"")),
    (3, "object", doc((7, "_id", number(7)), (10, "none", b""))), (4, "array", doc((16, "0", pack("<i", -3)), (8, "1", b"\1"))),
    (5, "bytes", pack("<i", 2) + b"\0\xff\xfe"), (9, "time", pack("<q", 1500)), (11, "regex", b"a+\0i\0"),
    (17, "stamp", pack("<II", 2, 1)), (18, "long", pack("<q", 1 << 60)),
    (19, "decimal", ((6176 - 2 << 113) | 1250).to_bytes(16, "little")), (127, "most", b""))


def test_every_type_of_value():
    fields, end = dumps.document(b"???" + EVERY_TYPE, 3)
    assert end == 3 + len(EVERY_TYPE)
    assert fields == {
        "double": 0.5, "nan": {"$numberDouble": "NaN"}, "text": "é\0\"", "object": {"_id": {"$oid": f"{7:024x}"}, "none": None},
        "array": [-3, True], "bytes": {"$binary": {"base64": "//4=", "subType": "00"}},
        "time": {"$date": "1970-01-01T00:00:01.500Z"}, "regex": {"$regularExpression": {"pattern": "a+", "options": "i"}},
        "stamp": {"$timestamp": {"t": 1, "i": 2}}, "long": 1 << 60, "decimal": {"$numberDecimal": "12.50"}, "most": {"$maxKey": 1}}
    assert dumps.as_text(fields["time"]) == "1970-01-01T00:00:01.500Z"
    with pytest.raises(ValueError):
        dumps.document(doc((99, "x", b"")))


def event(i: int) -> bytes:
    # Nested documents with ids, and a dump within binary data, look like documents of the file.
    inner = doc((7, "_id", number(i)), (2, "user_id", text(f"u{i}")))
    return doc((7, "_id", number(i)), (2, "event_id", text(f"e{i}")), (2, "timestamp", text(f"2026-03-{i % 28 + 1:02d}")),
               (4, "details", doc((3, "0", inner), (5, "1", pack("<i", 2 * len(inner)) + b"\0" + inner * 2))), (16, "more", pack("<i", i)))


def test_ranges_start_at_documents(spark, tmp_path):
    (tmp_path / "a.bson").write_bytes(b"".join(map(event, range(200))))
    (tmp_path / "b.bson").write_bytes(event(200))
    (tmp_path / "empty.bson").write_bytes(b"")
    for size in (97, 1000, 1 << 20):
        rows = dumps.read_collection_dump(spark, str(tmp_path), EVENTS, rangeBytes=size)
        found = sorted(rows.collect(), key=lambda r: int(r.event_id[1:]))
        assert [r.event_id for r in found] == [f"e{i}" for i in range(201)], size
        assert found[3]._id == f"{3:024x}" and found[3].event_type is None
        assert json.loads(found[3].details)[0] == {"_id": {"$oid": f"{3:024x}"}, "user_id": "u3"}
    late = rows.where(F.col("timestamp") > "2026-03-20")
    assert late.count() == sum(i % 28 + 1 > 20 for i in range(201))
    reader = dumps.DumpReader(EVENTS.schema(), {"path": str(tmp_path)})
    assert len(list(reader.pushFilters([GreaterThan(("timestamp",), "2026-03-20")]))) == 1  # Spark checks it too
    assert sum(b.num_rows for part in reader.partitions() for b in reader.read(part)) == late.count()


def test_null_and_missing_fields_and_broken_files(spark, tmp_path):
    rows = [doc((7, "_id", number(1)), (10, "messages", b""), (10, "status", b"")), doc((7, "_id", number(2)), (2, "messages", text("x")))]
    path = tmp_path / "tickets.bson"
    path.write_bytes(b"".join(rows))
    found = {r._id[-1]: (r.messages, r.status) for r in dumps.read_collection_dump(spark, str(path), TICKETS).collect()}
    assert found == {"1": ("null", None), "2": ('"x"', None)}
    path.write_bytes(rows[0] + rows[1][:-3])
    with pytest.raises(Exception, match="ends inside a document"):
        dumps.read_collection_dump(spark, str(path), TICKETS).collect()
    with pytest.raises(Exception, match="absent"):
        dumps.read_collection_dump(spark, fresh_dir(spark, "absent"), TICKETS).collect()
