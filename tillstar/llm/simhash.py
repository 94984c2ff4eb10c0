"""SimHash near-duplicates: fingerprints and a self-join over their binary trie.

Texts get a 64-bit fingerprint from the hashes of their word shingles. Two
documents are linked when their fingerprints differ in at most ``distance``
bits, and documents linked directly or through others form one component.

The join works on distinct fingerprints, so any number of copies costs one
entry. The trie of all fingerprints is cut into nodes of bounded size. Every
pair of nodes whose prefixes differ in few enough bits is one unit of work: its
two subtrees are traversed together, adding up differing bits and dropping a
pair of branches once it exceeds the budget. A unit returns a spanning forest of
the links it found, not every pair.

Null and empty texts have the fingerprint zero and are linked like any other.
Texts with fewer words than a shingle are hashed whole. Rows with a null id are
left out. Repeated rows of an id are one member of their component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillstar.llm.tables import stored
from tillstar.operators.components import connected_components

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42
# Fingerprints below a trie node before it is cut further: at least NODE_SIZE and
# twice the mean of NODES nodes, at most LARGEST_NODE, whose keys take 128 MB.
NODE_SIZE = 20_000
NODES = 256
LARGEST_NODE = 1 << 24
# Pairs of trie nodes examined at once in a task.
FRONTIER = 1 << 20

_ONE = np.uint64(1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is set when more than half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:runs].tolist(), last.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(runs, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > runs).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return of(text)


def _children(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where each node's range of sorted keys splits into the branches for 0 and 1 at ``bit``."""
    first_one = ((keys[low] >> bit) | _ONE) << bit
    return np.clip(np.searchsorted(keys, first_one), low, high)


def trie_pairs(a: np.ndarray, b: np.ndarray | None, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of keys that differ in at most ``distance`` bits, in blocks.

    ``a`` and ``b`` are sorted and distinct. Without ``b`` the keys of ``a``
    are joined with themselves and every pair comes once.
    """
    own = b is None
    b = a if own else b
    if not len(a) or not len(b):
        return
    start = np.array([[0], [len(a)], [0], [len(b)], [0]], np.int64)
    todo = [(63, start)]
    while todo:
        bit, nodes = todo.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            todo += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        if not nodes.shape[1]:
            continue
        a0, a1, b0, b1, spent = nodes
        small = (a1 - a0) * (b1 - b0) <= 16 if bit >= 0 else np.ones(len(a0), bool)
        if small.any():
            n, m = (a1 - a0)[small], (b1 - b0)[small]
            node = np.repeat(np.arange(len(n)), n * m)
            at = np.arange(len(node)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
            i, j = a0[small][node] + at // m[node], b0[small][node] + at % m[node]
            near = np.bitwise_count(a[i] ^ b[j]) <= distance
            near &= i < j if own else True
            if near.any():
                yield i[near], j[near]
        if small.all():
            continue
        a0, a1, b0, b1, spent = nodes[:, ~small]
        am, bm = _children(a, a0, a1, np.uint64(bit)), _children(b, b0, b1, np.uint64(bit))
        below = []
        for x0, x1, y0, y1, differs in (
            (a0, am, b0, bm, 0), (am, a1, bm, b1, 0), (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)
        ):
            keep = (x0 < x1) & (y0 < y1) & (spent + differs <= distance)
            if own:
                keep &= x0 <= y0
            below.append(np.stack((x0, x1, y0, y1, spent + differs))[:, keep])
        todo.append((bit - 1, np.concatenate(below, axis=1)))


def _forest(size: int, blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest connected index for each of ``size`` nodes."""
    root = np.arange(size)
    for i, j in blocks:
        while True:
            low = np.minimum(root[i], root[j])
            if (root[i] == root[j]).all():
                break
            np.minimum.at(root, root[i], low)
            np.minimum.at(root, root[j], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _cut(prints: DataFrame, node_size: int, step: int = 4) -> list[tuple[int, int]]:
    """Trie nodes that together hold all fingerprints: ``(depth, prefix)``.

    A node over ``node_size`` is cut further, ``step`` bits at a time. Only
    counts of nodes reach the driver, at most ``2 ** step`` per node cut.
    """
    done, heavy, depth = [], [0], 0
    while heavy:
        above = F.shiftrightunsigned("fp", 64 - depth) if depth else F.lit(0).cast("long")
        depth += step
        below = F.shiftrightunsigned("fp", 64 - depth)
        parents = prints.sparkSession.createDataFrame([(p,) for p in heavy], "above long")
        counts = (
            prints.select(above.alias("above"), below.alias("prefix"))
            .join(F.broadcast(parents), "above", "left_semi")
            .groupBy("prefix")
            .count()
            .collect()
        )
        heavy = [r["prefix"] for r in counts if r["count"] > node_size and depth < 64]
        done += [(depth, r["prefix"]) for r in counts if r["count"] <= node_size or depth == 64]
    return done


def _near_nodes(nodes: list[tuple[int, int]], distance: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Lowest key of every node in order, and for each node the later ones (and itself) near enough."""
    nodes = sorted((np.uint64(prefix << (64 - depth)), depth) for depth, prefix in nodes)
    low = np.array([x for x, _ in nodes], np.uint64)
    depth = np.array([d for _, d in nodes], np.uint64)
    near = []
    for k in range(len(low)):
        shared = np.uint64(64) - np.minimum(depth[k], depth[k:])
        differing = np.where(shared < 64, (low[k] ^ low[k:]) >> np.minimum(shared, np.uint64(63)), np.uint64(0))
        near.append(k + np.flatnonzero(np.bitwise_count(differing) <= distance))
    return low, near


def largest_node(prints: int, node_size: int = NODE_SIZE) -> int:
    """Fingerprints that a trie node may hold.

    A fingerprint is sent to every node near its own, and the deeper the nodes,
    the more of them are near. With evenly spread fingerprints up to two
    billion stay at 256 nodes of 8 bits, 37 of which are within two bits.
    """
    return max(node_size, min(2 * prints // NODES, LARGEST_NODE))


def near_links(prints: DataFrame, distance: int = DISTANCE, node_size: int = NODE_SIZE) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits: ``src, dst``.

    ``prints`` has distinct values in ``fp``. The links are a spanning forest
    per unit of work, so they connect exactly what the full set of pairs would.
    """
    low, near = _near_nodes(_cut(prints, largest_node(prints.count(), node_size)), distance)
    partners: list[list[tuple[int, int]]] = [[] for _ in near]
    unit = 0
    for k, others in enumerate(near):
        for other in others.tolist():
            partners[k].append((unit, 0))
            if other != k:
                partners[other].append((unit, 1))
            unit += 1
    width = np.array([len(p) for p in partners], np.int64)
    offset = np.concatenate(([0], np.cumsum(width)))[:-1] if len(width) else width
    units, sides = (np.array([x[f] for p in partners for x in p], np.int64) for f in (0, 1))
    plan = prints.sparkSession.sparkContext.broadcast((low, width, offset, units, sides))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low, width, offset, units, sides = plan.value
        for frame in frames:
            keys = frame["fp"].to_numpy(np.int64)
            node = np.searchsorted(low, keys.view(np.uint64), side="right") - 1
            n = width[node]
            row = np.repeat(np.arange(len(keys)), n)
            at = offset[node][row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            yield pd.DataFrame({"unit": units[at], "side": sides[at].astype(np.int8), "fp": keys[row]})

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        side = frame["side"].to_numpy()
        keys = frame["fp"].to_numpy(np.int64).view(np.uint64)
        a, b = np.sort(keys[side == 0]), np.sort(keys[side == 1])
        if len(b):
            blocks = ((i, j + len(a)) for i, j in trie_pairs(a, b, distance))
        elif (side == 1).any() or not len(a):
            blocks = iter(())
        else:
            blocks = trie_pairs(a, None, distance)
        both = np.concatenate((a, b)).view(np.int64)
        root = _forest(len(both), blocks)
        linked = root != np.arange(len(both))
        return pd.DataFrame({"src": both[linked], "dst": both[root[linked]]})

    return (
        prints.select("fp")
        .mapInPandas(assign, "unit long, side byte, fp long")
        .groupBy("unit")
        .applyInPandas(join, "src long, dst long")
    )


def near_duplicates(
    docs: DataFrame,
    distance: int = DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    id that links lead to, the document's own included.
    """
    printed = stored(
        docs.filter(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp")
        )
    )
    firsts = stored(printed.groupBy("fp").agg(F.min("id").alias("first")))
    linked = connected_components(stored(near_links(firsts, distance)))
    members = firsts.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(members.join(smallest, "component").select("fp", "component_id"))
    return printed.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
