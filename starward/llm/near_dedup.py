"""Near-duplicate documents by SimHash and BK-trees.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word shingles. Documents
whose fingerprints differ in few bits are linked, and linked documents form one component.

How links are found:

* Equal fingerprints are merged first, so thousands of exact copies count as one.
* Two fingerprints within the radius agree on at least ``blocks - radius`` of ``blocks`` equal
  slices. Every choice of slices gives a key, and fingerprints that share a key form a shard. The
  number of slices follows the number of fingerprints, so shards stay small at any size, and no
  link is lost whatever it is.
* A shard is a BK-tree: children hang from their parent by their Hamming distance to it, and a
  search follows only the edges whose distance is within the radius of the query's own.
* A shard of more than ``tree_size`` fingerprints is cut into several trees. Each of them is sent
  to the other pieces of its shard as well, so tasks stay bounded and no pair is missed.
* A search reports each fingerprint's link to the smallest member it reaches, not all pairs.

Null and empty texts, and texts without words, have the fingerprint zero and link like any other.
Repeated rows fall into one component. Other columns of the input aren't used.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starward.llm.common import stored, text_bytes
from starward.operators.graph import connected_components

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def text_fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of one UTF-8 text; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)]
    shingles = list(map(b" ".join, zip(*runs))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype="<u8", count=len(shingles))
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(ones * 2 > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((text_fingerprint(t, shingle_words) for t in batch), dtype=np.uint64, count=len(batch))
            yield pd.Series(found.view(np.int64))

    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), simhash(text_bytes(text_col)).alias("fingerprint"))


class BKTree:
    """Fingerprints by Hamming distance: ``children[d]`` of a node lie at distance ``d`` from it."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = (value, item, {})
            return
        node = self.root
        while True:
            distance = (value ^ node[0]).bit_count()
            child = node[2].get(distance)
            if child is None:
                node[2][distance] = (value, item, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """Items of all values at most ``radius`` bits away."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            node_value, item, children = open_nodes.pop()
            distance = (value ^ node_value).bit_count()
            if distance <= radius:
                found.append(item)
            if children:
                for d in range(distance - radius, distance + radius + 1):
                    if d in children:
                        open_nodes.append(children[d])
        return found


def shard_links(values: list[int], items: list[int], in_tree: list[bool], in_search: list[bool], radius: int) -> list[tuple[int, int]]:
    """Links ``(item, smallest item of its group)`` among the members of one shard.

    Members flagged ``in_tree`` make up the tree, and those flagged ``in_search`` are looked up in
    it. A member with both flags is looked up before it is added.
    """
    head = list(range(len(items)))

    def top(i: int) -> int:
        while head[i] != i:
            head[i] = head[head[i]]
            i = head[i]
        return i

    tree = BKTree()
    order = sorted(range(len(items)), key=lambda i: (not in_tree[i], items[i]))
    for i in order:
        if in_search[i]:
            for j in tree.within(values[i], radius):
                a, b = top(i), top(j)
                if a != b:
                    low, high = (a, b) if items[a] < items[b] else (b, a)
                    head[high] = low
        if in_tree[i]:
            tree.add(values[i], i)
    return [(items[i], items[top(i)]) for i in range(len(items)) if items[top(i)] != items[i]]


def shard_masks(radius: int, fingerprints: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on at least one.

    More slices give longer keys, but more of them. The number of slices is the smallest whose
    keys can tell so many fingerprints apart.
    """
    blocks = radius + 1
    while 64 * (blocks - radius) // blocks < min(40, fingerprints.bit_length() + 2):
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    slices = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(slices, blocks - radius)]


def fingerprint_links(distinct: DataFrame, radius: int, tree_size: int = 1024) -> DataFrame:
    """Links ``src``, ``dst`` between the rows (``fingerprint``, ``item``) of ``distinct``.

    They join the same rows into groups as all pairs within ``radius`` bits would.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in shard_masks(radius, distinct.count())]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("m"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(masks)]))
    members = distinct.select("fingerprint", "item", keys.alias("s")).select("fingerprint", "item", F.xxhash64("s.m", "s.k").alias("shard"))
    sizes = members.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    pieces = F.ceil(F.col("n") / tree_size).cast("int")
    piece = F.pmod(F.xxhash64("item", "shard"), pieces.cast("long")).cast("int")
    placed = members.join(sizes, "shard").select("shard", "fingerprint", "item", piece.alias("own"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("other"))
    # Piece i meets piece j once: the lower one is the tree, the higher one is looked up in it.
    met = placed.groupBy("shard", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.struct("fingerprint", "item", "own")).alias("members")
    )

    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def links(members: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        out = []
        for rows, a, b in zip(members, low, high):
            values = [int(r["fingerprint"]) & (2**64 - 1) for r in rows]
            found = shard_links(values, [int(r["item"]) for r in rows], [r["own"] == a for r in rows], [r["own"] == b for r in rows], radius)
            out.append([{"src": s, "dst": d} for s, d in found])
        return pd.Series(out)

    return met.filter(F.size("members") > 1).select(F.explode(links("members", "low", "high")).alias("l")).select("l.src", "l.dst").distinct()


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2, tree_size: int = 1024
) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id it is linked with."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("item")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, radius, tree_size))
    labels = distinct.join(groups, distinct["item"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "item").alias("component_id")
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The row with the smallest id of each component, with all its columns.

    ``id_col`` tells rows apart; of rows that share an id, all stay or all go.
    """
    found = simhash_components(docs, id_col, text_col, shingle_words, radius)
    first = found.filter("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(first, id_col, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
