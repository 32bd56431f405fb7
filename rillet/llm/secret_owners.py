"""Find secrets in texts, and tell live-looking credentials from widely copied examples.

Patterns find candidates; the corpus judges them. A key that many owners hold, or that one
owner has in very many repositories, is an example out of some manual, while one that stays
with an owner or two in some repositories looks like a credential in use. Only the candidates' hashes are counted.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rillet.llm.spans import SPAN, count_of, spans_text, with_added_spans
from rillet.scratch import saved

KINDS = ("assign", "access", "hex", "live")
#: Names that credentials are assigned to.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: A value that so many owners hold is an example.
EXAMPLE_OWNERS = 3
#: A value in so many repositories is an example, whoever owns them.
EXAMPLE_REPOSITORIES = 50
#: Least entropy of a live-looking value, as a share of what its length allows, or 16 characters if it is longer.
MIN_ENTROPY = 0.6

_EITHER_CASE = "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
_ASSIGN = re.compile(rf"""({_EITHER_CASE})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")


def secrets_in(text: str) -> list[tuple[int, int, int, int, int]]:
    """``(kind, start, end, value start, value end)`` of each secret; kind is a place in KINDS."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                found.append((0, *m.span(), *m.span(2)))
    if "AKIA" in text:
        found += [(1, *m.span(), *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(2, *m.span(), *m.span()) for m in _HEX.finditer(text)]


def looks_random(value: str) -> bool:
    counts = Counter(value).values()
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    return entropy >= MIN_ENTROPY * math.log2(min(len(value), 16))


def secret_spans(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """``doc_id``, ``base`` (spans by pattern) and ``spans`` (with live-looking values) for every row.

    Each value counts once per repository and owner; NULLs count as one repository or
    owner of their own. Copies in fewer than ``example_repositories`` of one owner leave a
    value live-looking.
    NULL text counts as empty; repeated rows stay; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "text",
        F.xxhash64(repository_col).alias("repository"),
        F.xxhash64(owner_col).alias("owner"),
    )
    schema = (
        f"row long, doc_id {id_type}, repository long, owner long, base array<{SPAN}>, "
        f"candidates array<struct<value:binary,span:{SPAN}>>"
    )
    found, _ = saved(rows.mapInArrow(_candidates, schema), "secrets")
    each = found.select("row", "repository", "owner", F.explode("candidates").alias("c")).select(
        "row", "repository", "owner", "c.value", "c.span"
    )
    live = (
        each.select("value", "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .where((F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
    )
    return with_added_spans(found, each.join(live, "value").select("row", "span")).select("doc_id", "base", "spans")


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        base, candidates = [], []
        for text in batch.column("text").to_pylist():
            found = secrets_in(text or "")
            base.append([{"kind": k, "start": s, "end": e} for k, s, e, _, _ in found])
            candidates.append(
                [
                    {"value": xxh3_128_digest(text[s:e].encode()), "span": {"kind": 3, "start": s, "end": e}}
                    for _, _, _, s, e in found
                    if looks_random(text[s:e])
                ]
            )
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("row", "doc_id", "repository", "owner")),
                pa.array(base, pa.list_(span)),
                pa.array(candidates, pa.list_(pa.struct([("value", pa.binary()), ("span", span)]))),
            ],
            names=["row", "doc_id", "repository", "owner", "base", "candidates"],
        )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document; each document is a repository of its source."""
    found = secret_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "source")
    return found.select(
        "doc_id",
        *(count_of(F.col("base"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])),
        F.sha2(spans_text(F.col("base"), KINDS, by_start=True), 256).alias("base_sha256"),
        spans_text(F.col("spans"), KINDS, by_start=True).alias("spans"),
        count_of(F.col("spans"), 3).alias("n_live"),
    )
