"""Tests for auditing WARC archive replicas. All records and corruption are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest

from ordersieve.llm.warc.merkle import MerkleForest
from ordersieve.llm.warc.records import read_entries


def record(record_id, body=None):
    block = b"page %04d" % record_id if body is None else body
    digest = base64.b32encode(hashlib.sha1(block).digest())
    header = b"WARC/1.0\r\nWARC-Record-ID: %04d\r\nWARC-Block-Digest: sha1:%b\r\n" % (
        record_id,
        digest,
    )
    return header + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)


RECORD_SIZE = len(record(0))


def archive(num_records, **overrides):
    return b"".join(overrides.get(f"at{i}", record(i)) for i in range(num_records))


def build_merkle_forest(spark, base_dir, **replicas):
    for replica, files in replicas.items():
        (base_dir / replica / "sub folder").mkdir(parents=True)
        for name, content in files.items():
            (base_dir / replica / name).write_bytes(content)
    return MerkleForest.build(
        spark, {name: str(base_dir / name) for name in replicas}, (512, 4096)
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_bit_flip_changes_only_the_corrupted_record_entry(pack):
    records = [
        pack(record(0, b"WARC/1.0\r\n" * 5000)),
        pack(record(1)),
        pack(record(2, b"")),
    ]
    baseline = list(read_entries(io.BytesIO(b"".join(records))))
    assert [entry["hash"] for entry in baseline] == [
        hashlib.sha256(r).digest() for r in records
    ]
    assert all(entry["intact"] for entry in baseline)
    for offset in range(len(records[1])):
        content = bytearray(b"".join(records))
        content[len(records[0]) + offset] ^= 4
        first, corrupted, last = read_entries(io.BytesIO(content))
        assert (first, last) == (baseline[0], baseline[2]) and corrupted[
            "hash"
        ] != baseline[1]["hash"]


@pytest.mark.parametrize(
    ("content", "intact"),
    [
        (b"", [False]),
        (b"junk" * 10_000 + archive(1), [False, True]),
        (archive(2)[:-3], [True, False]),
        (gzip.compress(archive(3), mtime=0), [True]),
        (gzip.compress(archive(1), mtime=0)[:-1], [False]),
    ],
    ids=["empty", "junk first", "cut off", "one member", "cut member"],
)
def test_entries_cover_every_byte(content, intact):
    entries = list(read_entries(io.BytesIO(content)))
    assert [entry["intact"] for entry in entries] == intact
    assert sum(entry["length"] for entry in entries) == len(content)


def test_audit_locates_each_type_of_corruption(spark, tmp_path):
    file_names = "same.warc", "sub folder/rot 100%.warc", "edit.warc", "cut.warc"
    intact = dict.fromkeys(file_names, archive(200))
    corrupted = intact | {
        "sub folder/rot 100%.warc": archive(200).replace(b"page 0150", b"pAge 0150"),
        "edit.warc": archive(200, at7=record(7, b"rewritten")),
        "cut.warc": archive(199),
    }
    missing = {"lost.warc": archive(1)}
    saved_forest = build_merkle_forest(
        spark, tmp_path / "a b", a=intact | missing, b=corrupted, c=intact | missing
    )
    forest = MerkleForest.load(spark, saved_forest.path)
    assert sorted(map(tuple, forest.audit().collect())) == [
        ("b", "cut.warc", 199 * RECORD_SIZE, RECORD_SIZE, "0199", None, "missing", "a"),
        ("b", "edit.warc", 7 * RECORD_SIZE, RECORD_SIZE, "0007", None, "outvoted", "a"),
        ("b", "lost.warc", 0, RECORD_SIZE, "0000", None, "missing", "a"),
        (
            "b",
            "sub folder/rot 100%.warc",
            150 * RECORD_SIZE,
            RECORD_SIZE,
            "0150",
            None,
            "damaged",
            "a",
        ),
    ]
    assert forest.suspect_entries().count() < 50 < 2000 < forest.level(0).count()


def test_audit_of_two_replicas_reports_disputed_missing_and_shifted_records(
    spark, tmp_path
):
    replica_a = {"edit.warc": archive(1), "gap.warc": archive(3)}
    replica_b = {"edit.warc": record(0, b"rewritten"), "gap.warc": archive(3, at1=b"")}
    findings_df = build_merkle_forest(spark, tmp_path, a=replica_a, b=replica_b).audit()
    assert sorted(
        map(tuple, findings_df.drop("offset", "length", "target_uri").collect())
    ) == [
        ("a", "edit.warc", "0000", "disputed", None),
        ("a", "gap.warc", "0002", "shifted", None),
        ("b", "edit.warc", "0000", "disputed", None),
        ("b", "gap.warc", "0001", "missing", "a"),
    ]


def test_audit_of_empty_replicas_has_no_findings(spark, tmp_path):
    assert build_merkle_forest(spark, tmp_path, a={}, b={}).audit().isEmpty()
