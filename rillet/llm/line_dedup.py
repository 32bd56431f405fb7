"""Drop lines that repeat across documents, keeping each in the first document that holds it.

Most lines of a corpus occur once, and shuffling them all only to find that out is waste.
Two Bloom filters tell them apart beforehand: one of line hashes seen once, one of those
seen twice. Every task fills both for its own documents; merged bit by bit they can name
a single line a suspect, but never miss a repeated one. Only suspects are shuffled, to
confirm the repeats exactly and to choose the document that keeps the line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rillet.llm.batches import unused_name, with_column
from rillet.scratch import saved

#: Lines of fewer code points than this are never dropped.
MIN_CHARS = 10
#: Bits of each filter (16 MB). More lines than bits mean more suspects, not other results.
FILTER_BITS = 1 << 27
#: A line in more than this share of all suspected rows is very common.
HOT_SHARE = 0.001
#: The filters travel in pieces of this many bytes; pieces without a bit are left out.
PIECE_BYTES = 1 << 16


def line_keys(lines: list[bytes], min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """A 16-byte hash per line, equal if lines differ only in A-Z case and outer white space.

    None for lines that are too short to count.
    """
    keys = []
    for line in lines:
        line = line.strip().lower()
        long_enough = len(line) >= min_chars and (
            len(line) >= 4 * min_chars or len(line.decode()) >= min_chars
        )
        keys.append(xxh3_128_digest(line) if long_enough else None)
    return keys


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``n_lines`` and ``n_dropped`` (long).

    A line that at least two documents hold stays only in the one with the smallest
    ``doc_id``, there with all its repeats. NULL text becomes one empty line. Rows with a
    NULL ``doc_id`` keep all their lines and do not count as documents; rows with the same
    ``doc_id`` count as one document. An input column named like one of the two counts is
    replaced. An empty table gives an empty table.
    """
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    suspects, _ = saved(_suspects(texts, min_chars, filter_bits), "suspected-lines")
    holders, _ = saved(
        suspects.groupBy("line")
        .agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"), F.count("*").alias("documents"))
        .where(F.col("holder") < F.col("last")),
        "repeated-lines",
    )
    # The very common lines, fewer than 1 / HOT_SHARE, are joined where the documents are, not in one task each.
    is_hot = F.col("documents") > HOT_SHARE * suspects.count()
    common = F.broadcast(holders.where(is_hot).select("line", "holder"))
    others = suspects.join(common, "line", "left_anti").join(holders.where(~is_hot).select("line", "holder"), "line")
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    drop_col = unused_name(kept, "lines_to_drop")
    to_drop = (
        suspects.join(common, "line")
        .unionByName(others)
        .where(F.col("doc_id") != F.col("holder"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias(drop_col))
    )
    schema = docs.select(*kept).schema.add("n_lines", "long").add("n_dropped", "long")
    joined = docs.select(*kept).join(to_drop, "doc_id", "left").select(*kept, drop_col)
    return joined.mapInArrow(partial(_without_lines, min_chars, drop_col), schema)


def _suspects(texts: DataFrame, min_chars: int, filter_bits: int) -> DataFrame:
    """``(doc_id, line)`` for each document's lines whose hash both merged filters hold."""
    spark = texts.sparkSession
    pieces = (
        texts.select("text")
        .mapInPandas(partial(_own_filters, min_chars, filter_bits), "piece int, once binary, twice binary")
        .repartition("piece")
        .sortWithinPartitions("piece")
        .mapInPandas(_merged_filters, "piece int, twice binary")
    )
    twice = np.zeros(filter_bits // 8, np.uint8)
    for row in pieces.toLocalIterator():  # FILTER_BITS at most, whatever the number of lines
        start = row["piece"] * PIECE_BYTES
        part = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
        twice[start : start + len(part)] = part
    shared = spark.sparkContext.broadcast(twice)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = _distinct_keys(text, min_chars)
                if own:
                    hit = _has_bits(shared.value, _places(own, filter_bits))
                    found = [key for key, is_hit in zip(own, hit) if is_hit]
                    rows += [row] * len(found)
                    lines += found
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(lines, pa.binary())], names=["doc_id", "line"])

    return texts.mapInArrow(of_batches, f"doc_id {id_type}, line binary")


def _distinct_keys(text: str | None, min_chars: int) -> list[bytes]:
    keys = set(line_keys((text or "").encode().split(b"\n"), min_chars))
    keys.discard(None)
    return list(keys)


def _places(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """Two bit positions for each key."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2) % np.uint64(filter_bits)


def _has_bits(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _set_bits(bits: np.ndarray, places: np.ndarray) -> None:
    places = places.ravel()
    np.bitwise_or.at(bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _own_filters(min_chars: int, filter_bits: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The filters of one task's documents, in packed pieces."""
    once, twice = np.zeros(filter_bits // 8, np.uint8), np.zeros(filter_bits // 8, np.uint8)
    for batch in batches:
        keys = [key for text in batch["text"] for key in _distinct_keys(text, min_chars)]
        if not keys:
            continue
        places, counts = np.unique(_places(keys, filter_bits), axis=0, return_counts=True)
        _set_bits(twice, places[(counts > 1) | _has_bits(once, places)])
        _set_bits(once, places)
    for start in range(0, len(once), PIECE_BYTES):
        part = once[start : start + PIECE_BYTES]
        if part.any():
            packed = [zlib.compress(x[start : start + PIECE_BYTES].tobytes(), 1) for x in (once, twice)]
            yield pd.DataFrame({"piece": [start // PIECE_BYTES], "once": packed[:1], "twice": packed[1:]})


def _merged_filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each piece's twice-seen bits over all tasks, from rows sorted by piece."""
    piece, once, twice = None, None, None
    for batch in batches:
        for at, own_once, own_twice in batch.itertuples(index=False):
            own_once, own_twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (own_once, own_twice))
            if at == piece:
                twice = twice | own_twice | (once & own_once)
                once = once | own_once
            else:
                if piece is not None:
                    yield pd.DataFrame({"piece": [piece], "twice": [zlib.compress(twice.tobytes(), 1)]})
                piece, once, twice = at, own_once, own_twice
    if piece is not None:
        yield pd.DataFrame({"piece": [piece], "twice": [zlib.compress(twice.tobytes(), 1)]})


def _without_lines(min_chars: int, drop_col: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        drops = batch.column(drop_col).to_pylist()
        for text, drop in zip(batch.column("text").to_pylist(), drops):
            text = text or ""
            total, dropped = text.count("\n") + 1, 0
            if drop:
                drop, lines = set(drop), text.encode().split(b"\n")
                kept = [line for line, key in zip(lines, line_keys(lines, min_chars)) if key not in drop]
                text, dropped = b"\n".join(kept).decode(), total - len(kept)
            texts.append(text)
            n_lines.append(total)
            n_dropped.append(dropped)
        batch = with_column(batch.drop_columns([drop_col]), "text", texts, pa.string())
        batch = with_column(batch, "n_lines", n_lines, pa.int64())
        yield with_column(batch, "n_dropped", n_dropped, pa.int64())


def document_line_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts of every document and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
