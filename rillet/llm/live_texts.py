"""Exact copies among documents, by a cuckoo-filter index of the texts that are live.

The digests of all texts are dealt to shards of bounded size. A shard keeps a cuckoo filter,
a short mark per digest in one of two buckets, and each mark leads to the stored entry with
the whole digest. A text without a mark is new, whatever the entries hold; a hit is verified
against the entries of its buckets. Texts can be removed again, and a filter that overflows
is doubled and filled from the stored entries.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rillet.scratch import saved

#: Rows per shard: bounds the memory of the task that holds it.
SHARD_ROWS = 1 << 16
#: A text with more than this share of all rows is joined without a shuffle; so there are fewer than 1 / share.
HOT_SHARE = 0.001
#: Marks per bucket, and moves before a filter counts as full.
BUCKET, MAX_MOVES = 4, 200


class CuckooFilter:
    """Marks of live digests, each with the number of its entry in ``digests``."""

    def __init__(self, digests: list[bytes | None], buckets: int = 1, slots: list[int] | None = None):
        """``slots`` are the places that an earlier filter of so many ``buckets`` gave to the digests."""
        self.digests = digests
        self._clear(buckets)
        if slots is None:
            self._fill()
        else:
            for entry, slot in enumerate(slots):
                self.marks[slot], self.entries[slot] = _mark(digests[entry]), entry

    def find(self, digest: bytes) -> int | None:
        """The slot of a live digest."""
        mark, first = _mark(digest), self._bucket(digest)
        for bucket in (first, self._other(first, mark)):
            for slot in range(bucket * BUCKET, (bucket + 1) * BUCKET):
                if self.marks[slot] == mark and self.digests[self.entries[slot]] == digest:
                    return slot
        return None

    def insert(self, digest: bytes) -> int:
        """Make a digest live that is not; return the number of its entry."""
        self.digests.append(digest)
        entry = len(self.digests) - 1
        if not self._place(digest, entry):
            self._grow()
        return entry

    def delete(self, digest: bytes) -> int | None:
        """Forget a digest; return the number of its former entry, if it was live."""
        slot = self.find(digest)
        if slot is None:
            return None
        entry = self.entries[slot]
        self.marks[slot], self.digests[entry] = 0, None
        return entry

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.marks, self.entries = array("H", bytes(2 * BUCKET * buckets)), array("q", bytes(8 * BUCKET * buckets))

    def _grow(self) -> None:
        self._clear(2 * self.buckets)
        self._fill()

    def _fill(self) -> None:
        for entry, digest in enumerate(self.digests):
            if digest is not None and not self._place(digest, entry):
                return self._grow()

    def _place(self, digest: bytes, entry: int) -> bool:
        mark, bucket = _mark(digest), self._bucket(digest)
        if 0 not in self._marks_of(bucket):
            bucket = self._other(bucket, mark)
        for move in range(MAX_MOVES):
            marks = self._marks_of(bucket)
            slot = bucket * BUCKET + (marks.index(0) if 0 in marks else move % BUCKET)
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            if not mark:
                return True
            bucket = self._other(bucket, mark)
        return False

    def _marks_of(self, bucket: int) -> array:
        return self.marks[bucket * BUCKET : (bucket + 1) * BUCKET]

    def _bucket(self, digest: bytes) -> int:
        return int.from_bytes(digest[8:16]) & (self.buckets - 1)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))


def _mark(digest: bytes) -> int:
    return int.from_bytes(digest[:2]) or 1


@dataclass
class TextIndex:
    """The live texts: one row per distinct text in ``entries``, dealt to ``shards`` shards.

    ``keep_id`` is the largest id among the ``copies`` of a text. To go on in another session,
    write ``entries`` to a table and note ``shards``.
    """

    entries: DataFrame
    shards: int


def _entry_schema(id_type: str) -> str:
    return f"shard int, buckets int, slot int, digest binary, keep_id {id_type}, keep_row string, copies long"


def empty_index(spark: SparkSession, id_type: str = "long") -> TextIndex:
    """An index without texts, for ids of the given Spark SQL type."""
    return TextIndex(spark.createDataFrame([], _entry_schema(id_type)), 1)


def add_texts(index: TextIndex, docs: DataFrame) -> tuple[TextIndex, DataFrame]:
    """Make the texts of ``docs`` live; return the new index, and a report with a row per row of ``docs``.

    The report holds ``doc_id``, ``keep_id`` (the largest ``doc_id`` of all live copies of the text),
    ``group_size`` (their number), ``kept`` (whether this row stays) and ``digest`` (SHA-256 of the text
    with A-Z in lower case). NULL text counts as empty. Exactly one row of a group stays, also among
    repeated rows with one ``doc_id``; a row with a NULL ``doc_id`` only if no copy has an id. Other
    columns are ignored; an empty table gives an empty report.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("doc_id", F.expr("uuid()").alias("row"), "text").mapInArrow(
        _with_digests, f"doc_id {id_type}, row string, digest binary"
    )
    marked, _ = saved(marked, "text-digests")
    index, rows = _changed(index, marked, remove=False)
    return index, _report(marked, index.entries.where("copies > 1"), rows)


def remove_texts(index: TextIndex, docs: DataFrame) -> TextIndex:
    """Forget the texts of ``docs``, each with all its copies; texts that are not live change nothing."""
    id_type = index.entries.schema["keep_id"].dataType.simpleString()
    marked = docs.select(F.lit(None).cast(id_type).alias("doc_id"), F.lit("").alias("row"), "text").mapInArrow(
        _with_digests, f"doc_id {id_type}, row string, digest binary"
    )
    return _changed(index, saved(marked, "text-digests")[0], remove=True)[0]


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [sha256((text or "").encode().lower()).digest() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(digests, pa.binary())], ["doc_id", "row", "digest"]
        )


def _changed(index: TextIndex, marked: DataFrame, remove: bool) -> tuple[TextIndex, int]:
    """The index after adding or removing the rows of ``marked``, and the number of live rows and new ones."""
    live = index.entries.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    new = marked.count()
    shards = max(index.shards, -(-(live[0] + new) // SHARD_ROWS))
    entries = index.entries
    if shards > index.shards:  # filters of other shards are of no use: they are filled from the entries
        entries = entries.withColumn("slot", F.lit(None).cast("int"))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")
    id_type = entries.schema["keep_id"].dataType.simpleString()
    combined = marked.mapInArrow(_combined, f"digest binary, keep_id {id_type}, keep_row string, copies long")
    result = (
        combined.withColumn("shard", shard)
        .groupBy("shard")
        .cogroup(entries.withColumn("shard", shard).groupBy("shard"))
        .applyInArrow(partial(_changed_shard, to_arrow_schema(entries.schema), remove), entries.schema)
    )
    return TextIndex(saved(result, "live-texts")[0], shards), live[1] + new


def _later(a: tuple, b: tuple) -> tuple:
    """The one of two ``(id, row)`` pairs that stays: the larger id, then the larger row; NULL ids come last."""
    return max(a, b, key=lambda pair: (pair[0] is not None, *pair))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct digest of a batch, so that a text with very many copies sends few rows."""
    for batch in batches:
        found: dict[bytes, tuple] = {}
        for doc_id, row, digest in zip(*(column.to_pylist() for column in batch.columns)):
            keep, copies = found.get(digest, ((doc_id, row), 0))
            found[digest] = _later(keep, (doc_id, row)), copies + 1
        keeps = [keep for keep, _ in found.values()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(found, pa.binary()),
                pa.array([doc_id for doc_id, _ in keeps], batch.schema.field("doc_id").type),
                pa.array([row for _, row in keeps], pa.string()),
                pa.array([copies for _, copies in found.values()], pa.int64()),
            ],
            ["digest", "keep_id", "keep_row", "copies"],
        )


def _changed_shard(schema: pa.Schema, remove: bool, changes: pa.Table, stored: pa.Table) -> pa.Table:
    digests = stored.column("digest").to_pylist()
    keeps = list(zip(stored.column("keep_id").to_pylist(), stored.column("keep_row").to_pylist()))
    copies = stored.column("copies").to_pylist()
    slots = stored.column("slot").to_pylist()
    usable = bool(slots) and None not in slots
    live = CuckooFilter(digests, stored.column("buckets")[0].as_py() if usable else 1, slots if usable else None)
    columns = (changes.column(name).to_pylist() for name in ("digest", "keep_id", "keep_row", "copies"))
    for digest, doc_id, row, count in zip(*columns):
        if remove:
            live.delete(digest)
        elif (slot := live.find(digest)) is None:
            live.insert(digest)
            keeps.append((doc_id, row))
            copies.append(count)
        else:
            entry = live.entries[slot]
            keeps[entry] = _later(keeps[entry], (doc_id, row))
            copies[entry] += count
    used = [slot for slot, mark in enumerate(live.marks) if mark]
    entries = [live.entries[slot] for slot in used]
    shard = (changes if len(changes) else stored).column("shard")[0].as_py()
    values = {
        "shard": [shard] * len(used),
        "buckets": [live.buckets] * len(used),
        "slot": used,
        "digest": [digests[entry] for entry in entries],
        "keep_id": [keeps[entry][0] for entry in entries],
        "keep_row": [keeps[entry][1] for entry in entries],
        "copies": [copies[entry] for entry in entries],
    }
    return pa.table([pa.array(values[field.name], field.type) for field in schema], schema=schema)


def _report(marked: DataFrame, groups: DataFrame, rows: int) -> DataFrame:
    """Each row of ``marked`` with its group; rows of texts with very many copies are not shuffled."""
    groups = groups.select("digest", "keep_id", "keep_row", "copies")
    is_hot = F.col("copies") > HOT_SHARE * rows
    hot = F.broadcast(groups.where(is_hot))
    others = marked.join(hot, "digest", "left_anti").join(groups.where(~is_hot), "digest", "left")
    single = F.col("copies").isNull()
    return marked.join(hot, "digest").unionByName(others).select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "digest",
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest ``doc_id``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    _, report = add_texts(empty_index(spark, docs.schema["doc_id"].dataType.simpleString()), docs)
    return report.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
