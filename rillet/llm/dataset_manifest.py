"""A Merkle manifest of a dataset, and the check of a copy against it.

Every row is a leaf. The leaves of a source form a tree of runs of three, and the sources' roots
form one more tree above them. A copy is checked in partitions of neighbouring leaves: each works
out the smallest set of nodes that it cannot derive from its own leaves, fetches those once,
derives all shared nodes from them, and then unfolds the proof of every leaf locally.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rillet.operators.ranking import global_positions
from rillet.scratch import saved

#: Columns whose values a leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node; a level's last node may have fewer.
FANOUT = 3
#: Levels built at once, from up to FANOUT ** LEVELS neighbouring nodes; a check proves as many leaves together.
LEVELS = 9
#: Number of the tree above the sources' trees. Those are numbered from 1.
TOP = 0

_NODE = "tree long, level int, place long, size long, digest string"


@dataclass
class Manifest:
    """``leaves`` locates every row, ``nodes`` holds the nodes of all trees, ``sources`` is the number of sources.

    Both tables name a node by its tree, level and place; ``size`` is the number of nodes on its level.
    """

    leaves: DataFrame
    nodes: DataFrame
    sources: int


def digest(parts: Iterable[str]) -> str:
    """SHA-256 of the joined texts, as hexadecimal digits."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: Iterable[str] = COLUMNS) -> Column:
    """SHA-256 of a row: each value led by its length in bytes, ``-`` for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in sized)), 256)


def build_manifest(docs: DataFrame, levels: int = LEVELS) -> Manifest:
    """The manifest of ``docs``, over the columns of ``COLUMNS``; others are not covered.

    Within a source, leaves ascend by ``doc_id``: NULL first, rows that share one by digest.
    Sources ascend in binary order, NULL first. Repeated rows are leaves of their own. An empty
    table gives a manifest without sources.
    """
    placed = global_positions(_leaves(docs), [F.asc("source"), F.asc("doc_id"), F.asc("leaf")], "row")
    trees = placed.groupBy(F.col("source").alias("of")).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    trees, _ = saved(global_positions(trees, [F.asc("first")], "tree"), "trees")
    sources, largest = trees.agg(F.count("*"), F.max("size")).first()
    leaves, _ = saved(
        placed.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
            "source", "doc_id", "repeat", "leaf", "row", "tree", (F.col("row") - F.col("first")).alias("place"), "size"
        ),
        "leaves",
    )
    level_0 = leaves.select("tree", F.lit(0).alias("level"), "place", "size", F.col("leaf").alias("digest"))
    own = reduce(DataFrame.unionByName, [level_0, *_levels(level_0, largest or 0, levels)])
    roots = own.where("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"),
        F.lit(0).alias("level"),
        (F.col("tree") - 1).alias("place"),
        F.lit(sources).cast("long").alias("size"),
        "digest",
    )
    roots, _ = saved(roots, "nodes")
    return Manifest(leaves, reduce(DataFrame.unionByName, [own, roots, *_levels(roots, sources, levels)]), sources)


def check_copy(manifest: Manifest, copy: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Fold each row of ``copy`` with its proof from the manifest, and compare with the manifest's root.

    Gives ``source``, ``doc_id``, ``leaf``, ``subroot`` and ``root`` as in the manifest, ``proof`` (the
    digests beside the row's path, from its run upwards), ``folded_root`` and ``verified``. Rows are
    matched by ``source`` and ``doc_id``; those that share both, in the order of their digests. A row that
    only one side has is listed too and is not verified. Two empty tables give no rows.
    """
    keys = ("source", "doc_id", "repeat")
    claims = _leaves(copy).select(*(F.col(c).alias(f"its_{c}") for c in keys), F.col("leaf").alias("claimed"))
    matched = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in keys]
    rows, _ = saved(
        manifest.leaves.join(claims, matched, "full_outer").withColumn("part", F.expr(f"row div {FANOUT**levels}")),
        "claims",
    )
    known = rows.where("row IS NOT NULL").drop(*(f"its_{c}" for c in keys))
    sources = manifest.sources

    def missing(rows: pa.Table) -> pa.Table:
        return _missing_of_part(sources, rows)

    wanted = known.groupBy("part").applyInArrow(missing, "part long, tree long, level int, place long")
    fetched = saved(wanted, "missing-nodes")[0].join(manifest.nodes, ["tree", "level", "place"])
    id_type = manifest.leaves.schema["doc_id"].dataType.simpleString()
    schema = manifest.leaves.sparkSession.createDataFrame(
        [],
        f"source string, doc_id {id_type}, leaf string, subroot string, root string, proof array<string>, folded_root string",
    ).schema
    proven = (
        known.groupBy("part")
        .cogroup(fetched.groupBy("part"))
        .applyInArrow(partial(_proven_part, sources, to_arrow_schema(schema)), schema)
    )
    unknown = rows.where("row IS NULL").select(
        F.col("its_source").alias("source"),
        F.col("its_doc_id").alias("doc_id"),
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields[2:]),
    )
    return proven.unionByName(unknown).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def _leaves(docs: DataFrame) -> DataFrame:
    """``(source, doc_id, leaf, repeat)``; ``repeat`` numbers the rows that share the first two."""
    leaves, _ = saved(docs.select("source", "doc_id", leaf_digest().alias("leaf")), "leaves")
    return leaves.withColumn("repeat", F.row_number().over(Window.partitionBy("source", "doc_id").orderBy("leaf")))


def _levels(below: DataFrame, largest: int, levels: int) -> Iterator[DataFrame]:
    """All levels above ``below``, several to a table; ``largest`` is the size of its largest level."""
    level, run = 0, FANOUT**levels
    while largest > 1:
        grown = (
            below.where(f"level = {level} AND size > 1")
            .repartition("tree", F.expr(f"place div {run}"))
            .sortWithinPartitions("tree", "place")
            .mapInArrow(partial(_grown, levels), _NODE)
        )
        below, _ = saved(grown, "nodes")
        yield below
        level, largest = level + levels, -(-largest // run)


def _grown(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes above each run of neighbouring nodes, up to ``levels`` higher."""
    run, of = [], None
    for batch in batches:
        for tree, level, place, size, own in zip(*(column.to_pylist() for column in batch.columns)):
            first = place - place % FANOUT**levels
            if of != (tree, first, level, size):
                if run:
                    yield _above(run, levels, *of)
                run, of = [], (tree, first, level, size)
            run.append(own)
    if run:
        yield _above(run, levels, *of)


def _above(nodes: list[str], levels: int, tree: int, place: int, level: int, size: int) -> pa.RecordBatch:
    found = []
    for level in range(level + 1, level + 1 + levels):
        if size == 1:
            break
        nodes = [digest(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        place, size = place // FANOUT, -(-size // FANOUT)
        found += [(tree, level, place + i, size, node) for i, node in enumerate(nodes)]
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
    columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
    return pa.RecordBatch.from_arrays(columns, ["tree", "level", "place", "size", "digest"])


def _path(tree: int, place: int, size: int, sources: int) -> Iterator[tuple[int, int, int, range]]:
    """``(tree, level, place, run)`` of each node from a leaf up to the dataset's root, without the root.

    ``run`` has the places of the node and of those that share its parent.
    """
    for tree, place, size in ((tree, place, size), (TOP, tree - 1, sources)):
        level = 0
        while size > 1:
            first = place - place % FANOUT
            yield tree, level, place, range(first, min(first + FANOUT, size))
            place, size, level = place // FANOUT, -(-size // FANOUT), level + 1


class Multiproof:
    """The nodes that prove many leaves together.

    ``leaves`` has the size and the wanted places of each tree. ``missing`` lists the fewest nodes
    ``(tree, level, place)`` that must be known beside these leaves; all others on their paths follow.
    """

    def __init__(self, leaves: dict[int, tuple[int, set[int]]], sources: int):
        self.missing, self.runs, self.roots, self.sources = [], [], {}, sources
        for tree, (size, places) in leaves.items():
            self.roots[tree] = self._climb(tree, size, places)
        self.below_top = len(self.runs)
        self.root = self._climb(TOP, sources, {tree - 1 for tree in leaves})

    def _climb(self, tree: int, size: int, places: set[int]) -> tuple[int, int, int]:
        level = 0
        while size > 1:
            parents = {place // FANOUT for place in places}
            for parent in parents:
                run = range(parent * FANOUT, min((parent + 1) * FANOUT, size))
                self.missing += [(tree, level, place) for place in run if place not in places]
                self.runs.append((tree, level, parent, run))
            places, size, level = parents, -(-size // FANOUT), level + 1
        return tree, level, 0

    def derive(self, known: dict[tuple[int, int, int], str]) -> None:
        """Add all nodes on the paths to ``known``, which has the leaves and the missing nodes."""
        self._derive(known, self.runs[: self.below_top])
        for tree, root in self.roots.items():
            known[TOP, 0, tree - 1] = known[root]
        self._derive(known, self.runs[self.below_top :])

    @staticmethod
    def _derive(known: dict[tuple[int, int, int], str], runs: list[tuple[int, int, int, range]]) -> None:
        for tree, level, parent, run in runs:
            known[tree, level + 1, parent] = digest(known[tree, level, place] for place in run)


def _multiproof_of(rows: pa.Table, sources: int) -> Multiproof:
    leaves: dict[int, tuple[int, set[int]]] = {}
    for tree, size, place in zip(*(rows.column(c).to_pylist() for c in ("tree", "size", "place"))):
        leaves.setdefault(tree, (size, set()))[1].add(place)
    return Multiproof(leaves, sources)


def _missing_of_part(sources: int, rows: pa.Table) -> pa.Table:
    missing = _multiproof_of(rows, sources).missing
    part = rows.column("part")[0].as_py()
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
    columns = zip(*((part, *node) for node in missing)) if missing else ((),) * 4
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["part", "tree", "level", "place"])


def _proven_part(sources: int, schema: pa.Schema, rows: pa.Table, nodes: pa.Table) -> pa.Table:
    proof = _multiproof_of(rows, sources)
    known = {
        (tree, level, place): node
        for tree, level, place, node in zip(*(nodes.column(c).to_pylist() for c in ("tree", "level", "place", "digest")))
    }
    leaves = list(zip(*(rows.column(c).to_pylist() for c in ("tree", "place", "size", "leaf", "claimed"))))
    for tree, place, _, leaf, _ in leaves:
        known[tree, 0, place] = leaf
    proof.derive(known)
    proofs, folded = [], []
    for tree, place, size, _, node in leaves:
        beside = []
        for of, level, own, run in _path(tree, place, size, sources):
            others = [known[of, level, other] for other in run if other != own]
            if node is not None:
                at = own - run.start
                node = digest([*others[:at], node, *others[at:]])
            beside += others
        proofs.append(beside)
        folded.append(node)
    subroots, root = [known[proof.roots[tree]] for tree, *_ in leaves], [known[proof.root]] * len(leaves)
    proven = rows.select(["source", "doc_id", "leaf"])
    for name, column in (("subroot", subroots), ("root", root), ("proof", proofs), ("folded_root", folded)):
        proven = proven.append_column(name, pa.array(column, schema.field(name).type))
    return proven
