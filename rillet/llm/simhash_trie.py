"""Near-duplicate documents by SimHash, found with a self-join of the fingerprints' binary trie.

Two documents link when their 64-bit fingerprints differ in few bits. Equal fingerprints
are merged first, so a group of copies of any size costs one fingerprint. The trie's top
is split by a few well-balanced bits into subtrees of bounded size; each pair of subtrees
whose split bits differ within the budget is one Spark group, in which node pairs are
walked down together, differing bits are added up and pairs over the budget are cut off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rillet.llm.batches import with_column
from rillet.operators.graph import component_labels
from rillet.scratch import saved

#: Seed of the shingles' XXH64.
HASH_SEED = 42
#: Distinct fingerprints that one subtree should hold at most.
SUBTREE_SIZE = 1 << 16
#: Split bits at most; with so many, subtrees may grow beyond SUBTREE_SIZE.
MAX_SPLIT_BITS = 16
#: Node pairs walked down at once: bounds a task's memory.
WALK_SIZE = 1 << 18
#: Shingles whose bits are counted at once.
COUNT_SIZE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text: a bit is 1 if set in over half of the shingles' hashes.

    A-Z are lower-cased and words split at ASCII white space. A text of fewer words than a
    shingle is one shingle; a text without words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNT_SIZE):
        octets = hashes[start : start + COUNT_SIZE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """``(id, fingerprint long, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that any chain of links reaches, the row's own
    included. A NULL text counts as empty. Rows with a NULL id get the group of their
    fingerprint, which is NULL if no row with an id shares or links to it. Repeated rows
    stay repeated; other columns are ignored; an empty table gives no rows.
    """
    marked, _ = saved(_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct, _ = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprints")
    labels, _ = component_labels(linked_fingerprints(distinct, max_distance), "first_id", "other_id")
    groups = distinct.join(labels, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("label", "first_id").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its near-duplicate group.

    Rows with a NULL ``doc_id`` are kept: there is no telling which of them is first. Of rows that
    are equal in all columns, one stays.
    """
    groups, _ = saved(near_duplicate_groups(docs, "doc_id", "text", shingle_words, max_distance), "groups")
    later = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.distinct()


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits at most."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield with_column(batch.select(["id"]), "fingerprint", marks, pa.int64())

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {id_type}, fingerprint long")


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(first_id, other_id)`` that join all fingerprints within ``max_distance`` bits.

    ``distinct`` holds each ``fingerprint`` once with its ``first_id``. Links that follow
    from others are left out; what is connected stays connected.
    """
    bits = _split_bits(distinct)
    code = F.lit(0)
    for place, bit in enumerate(bits):
        code = code + F.shiftleft(_bit(bit), place)
    near = [
        sum(1 << place for place in places)
        for size in range(min(max_distance, len(bits)) + 1)
        for places in combinations(range(len(bits)), size)
    ]
    sides = (
        distinct.where(F.col("first_id").isNotNull())
        .withColumn("own", code)
        .withColumn("flip", F.explode(F.array(*map(F.lit, near))))
        .withColumn("other", F.col("own").bitwiseXOR(F.col("flip")))
        .select(
            F.least("own", "other").alias("left"),
            F.greatest("own", "other").alias("right"),
            (F.col("own") > F.col("other")).alias("is_right"),
            "fingerprint",
            "first_id",
        )
    )
    id_type = distinct.schema["first_id"].dataType.simpleString()

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return _links_of_subtrees(rows, max_distance)

    return sides.groupBy("left", "right").applyInPandas(links, f"first_id {id_type}, other_id {id_type}")


def _bit(place: int) -> Column:
    return F.shiftrightunsigned("fingerprint", place).bitwiseAND(F.lit(1)).cast("int")


def _split_bits(distinct: DataFrame) -> list[int]:
    """The fewest of the best-balanced bits that cut the fingerprints into small subtrees."""
    total, *ones = distinct.agg(F.count("*"), *(F.sum(_bit(i)) for i in range(64))).first()
    if total <= SUBTREE_SIZE:
        return []
    order = sorted(range(64), key=lambda i: abs(2 * ones[i] - total))[:MAX_SPLIT_BITS]
    code = sum((F.shiftleft(_bit(bit), place) for place, bit in enumerate(order)), F.lit(0))
    sizes = np.zeros(1 << len(order), np.int64)
    for row in distinct.groupBy(code.alias("code")).count().collect():  # 2 ** MAX_SPLIT_BITS rows at most
        sizes[row["code"]] = row["count"]
    for used in range(1, len(order)):
        if sizes.reshape(-1, 1 << used).sum(axis=0).max() <= SUBTREE_SIZE:
            return order[:used]
    return order


def _links_of_subtrees(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    marks = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
    right = rows["is_right"].to_numpy(bool)
    order = np.lexsort((marks, right))
    marks, ids, cut = marks[order], rows["first_id"].to_numpy()[order], int((~right).sum())
    roots = np.arange(len(marks))
    if rows["left"].iat[0] == rows["right"].iat[0]:
        found = walk_pairs(marks, marks, max_distance, same=True)
        shift = 0
    else:
        found = walk_pairs(marks[:cut], marks[cut:], max_distance, same=False)
        shift = cut
    for i, j in found:
        roots = _merged(roots, i, j + shift)
    moved = np.flatnonzero(roots != np.arange(len(roots)))
    return pd.DataFrame({"first_id": ids[moved], "other_id": ids[roots[moved]]})


def walk_pairs(
    a: np.ndarray, b: np.ndarray, budget: int, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)`` with ``a[i]`` and ``b[j]`` at most ``budget`` bits apart, in blocks.

    ``a`` and ``b`` are sorted and hold no value twice, so a trie node is a range of
    positions. With ``same``, both are one array and each pair comes once.
    """
    if not len(a) or not len(b):
        return
    middle_a, middle_b = _Middles(a), _Middles(b)
    root = tuple(np.array([x], np.int64) for x in (0, len(a), 0, len(b), 0))
    stack = [(63, root)]
    while stack:
        bit, pairs = stack.pop()
        if len(pairs[0]) > WALK_SIZE:
            half = len(pairs[0]) // 2
            stack += [(bit, tuple(x[half:] for x in pairs)), (bit, tuple(x[:half] for x in pairs))]
            continue
        a0, a1, b0, b1, apart = pairs
        am, bm = middle_a.at(bit)[a0], middle_b.at(bit)[b0]
        children = [
            (a0, am, b0, bm, apart),
            (am, a1, bm, b1, apart),
            (a0, am, bm, b1, apart + 1),
            (am, a1, b0, bm, apart + 1),
        ]
        a0, a1, b0, b1, apart = (np.concatenate(x) for x in zip(*children))
        keep = (a0 < a1) & (b0 < b1) & (apart <= budget)
        if same:
            keep &= a0 <= b0
        a0, a1, b0, b1, apart = (x[keep] for x in (a0, a1, b0, b1, apart))
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = np.bitwise_count(a[i] ^ b[j]) <= budget
        if same:
            near &= i != j
        if near.any():
            yield i[near], j[near]
        if bit and not single.all():
            stack.append((bit - 1, tuple(x[~single] for x in (a0, a1, b0, b1, apart))))


class _Middles:
    """For each trie level: where the right child begins, by the node's first position."""

    def __init__(self, marks: np.ndarray):
        self.marks, self.levels = marks, {}

    def at(self, bit: int) -> np.ndarray:
        if bit not in self.levels:
            above = self.marks >> np.uint64(bit) >> np.uint64(1)
            starts = np.flatnonzero(np.r_[True, above[1:] != above[:-1]])
            zeros = np.add.reduceat(((self.marks >> np.uint64(bit)) & np.uint64(1)) == 0, starts, dtype=np.int64)
            middle = np.zeros(len(self.marks), np.int64)
            middle[starts] = starts + zeros
            self.levels[bit] = middle
        return self.levels[bit]


def _merged(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``roots`` after joining the sets of ``i`` and ``j``; a set's root is its first position."""
    while True:
        u, v = roots[i], roots[j]
        apart = u != v
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(u, v)[apart], np.minimum(u, v)[apart])
        while not np.array_equal(further := roots[roots], roots):
            roots = further
