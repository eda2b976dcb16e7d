"""The trie of all conversations: one node for each distinct beginning, with what it would save.

Conversations that begin alike share work: a cache that keeps a node's turns reads them once
instead of once for each conversation through it.

Each turn becomes a 128-bit digest of all turns up to it, so nodes are told apart without text.
Every task goes through its conversations in shards of bounded size. A shard's distinct digests
get the slots of a minimal perfect hash, each checked against the digest that holds it, and
counts are scattered into flat arrays by slot. Sums over subtrees run through an array of parent
slots, deepest nodes first. Nodes met in several shards are added up by digest afterwards, so no
task ever holds all conversations below a popular first turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probe_analytics.llm.wordhash import mixed
from probe_analytics.sources.sinks import write_table

#: Turns in one shard; a longer conversation is a shard by itself (about 100 bytes a turn).
SHARD_TURNS = 200_000
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)


def shards(batches: Iterator[pa.RecordBatch], most: int = SHARD_TURNS) -> Iterator[pa.RecordBatch]:
    """Joins batches, sorted by conv_id, to blocks of about `most` rows with whole conversations."""
    held, n, limit = [], 0, most
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= limit:
            block = pa.concat_batches(held)
            ids = block.column("conv_id").to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))
            if cut:
                yield block.slice(0, cut)
            held, n = [block.slice(cut)], block.num_rows - cut
            limit = max(most, 2 * n)
    if n:
        yield pa.concat_batches(held)


def digests(column: pa.Array) -> np.ndarray:
    """16-byte values as rows of two 64-bit numbers."""
    fixed = column.cast(pa.binary(16))
    return np.frombuffer(fixed.buffers()[1], np.uint64).reshape(-1, 2)[fixed.offset : fixed.offset + len(fixed)]


def slots_of(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot below the number of distinct keys for each key: equal keys share one, others never do.

    Keys are dealt out over a table twice their number. Where all keys at a place are the same, the
    place becomes a slot; the others go on to a smaller table, with another hash.
    """
    slots = np.full(len(keys), -1, np.int64)
    left, taken, level = np.arange(len(keys)), 0, 0
    while len(left):
        size = 2 * len(left) + 1
        at = (mixed(keys[left, 0] ^ mixed(keys[left, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)
        holder = np.zeros(size, np.int64)
        holder[at] = left
        clashes = np.zeros(size, bool)
        clashes[at[(keys[holder[at]] != keys[left]).any(1)]] = True
        placed = ~clashes[at]
        used = np.zeros(size, bool)
        used[at[placed]] = True
        slots[left[placed]] = taken + (np.cumsum(used) - 1)[at[placed]]
        taken, left, level = taken + int(used.sum()), left[~placed], level + 1
    return slots, taken


def prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Columns conv_id, depth, node, parent, words, ends: a row for each beginning of each conversation.

    `node` is the digest of the beginning (of no turn, for the root); `ends` tells the whole
    conversation from its shorter beginnings.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turns = turns.where("conv_id IS NOT NULL")
    rows = turns.select(F.col("conv_id").cast("bigint"), F.lit(1).alias("level"), F.col("turn").cast("bigint"), role.alias("role"), content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    ids = turns.select("conv_id") if conversations is None else conversations.where("conv_id IS NOT NULL").select("conv_id").unionByName(turns.select("conv_id"))
    roots = ids.select(F.col("conv_id").cast("bigint")).distinct().select("conv_id", F.lit(0).alias("level"), F.lit(0).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit(None).cast("binary").alias("content"), F.lit(0).cast("bigint").alias("words"))
    order = ["level", F.asc_nulls_first("turn"), "role", "content"]
    in_conversation = Window.partitionBy("conv_id").orderBy(*order)
    numbered = rows.unionByName(roots).select("conv_id", (F.row_number().over(in_conversation) - 1).cast("bigint").alias("depth"), "content", "words", F.lead("conv_id").over(in_conversation).isNull().alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = ROOT
        for batch in batches:
            nodes, parents = [], []
            for content in batch.column("content").to_pylist():
                parents.append(node if content is not None else None)
                node = hashlib.blake2b(node + content, digest_size=16).digest() if content is not None else ROOT
                nodes.append(node)
            columns = [batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch.column("words"), batch.column("ends")]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "node", "parent", "words", "ends"])

    return numbered.sortWithinPartitions("conv_id", "depth").mapInArrow(run, "conv_id bigint, depth bigint, node binary, parent binary, words bigint, ends boolean")


def count_members(rows: DataFrame) -> DataFrame:
    """Columns node, conv_id (smallest member), depth, parent, words, n_convs: one row for each node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            slots, n = slots_of(digests(shard.column("node")))
            first = np.zeros(n, np.int64)
            first[slots[::-1]] = np.arange(len(slots))[::-1]  # rows are sorted: the first one has the smallest conv_id
            found = shard.take(pa.array(first))
            columns = [found.column(c) for c in ("node", "conv_id", "depth", "parent", "words")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.bincount(slots, minlength=n), pa.int64())], ["node", "conv_id", "depth", "parent", "words", "n_convs"])

    counted = rows.select("conv_id", "depth", "node", "parent", "words").mapInArrow(run, "node binary, conv_id bigint, depth bigint, parent binary, words bigint, n_convs bigint")
    return counted.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("depth", "parent", "words")], F.sum("n_convs").alias("n_convs"))


def sum_subtrees(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Columns node, n_leaves, saved_tokens, summed over each node's subtree.

    A node's own figures are laid on the path of its smallest member, so each counts once wherever
    that conversation is handled, and flow from there to all nodes above.
    """
    own = nodes.select("conv_id", "depth", F.col("n_children").isNull().cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    valued = rows.select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            slots, n = slots_of(digests(shard.column("node")))
            depths = shard.column("depth").to_numpy()
            depth, parent, row = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            depth[slots], row[slots] = depths, np.arange(len(slots))
            below = np.flatnonzero(depths > 0)
            parent[slots[below]] = slots[below - 1]  # a turn follows the one before it
            sums = np.zeros((n, 2), np.int64)
            for i, name in enumerate(("leaves", "saved")):
                np.add.at(sums[:, i], slots, shard.column(name).to_numpy())
            deepest_first = np.argsort(-depth, kind="stable")
            ends = np.flatnonzero(np.diff(depth[deepest_first])) + 1
            for level in np.split(deepest_first, ends)[:-1]:
                np.add.at(sums, parent[level], sums[level])
            columns = [shard.column("node").take(pa.array(row)), pa.array(sums[:, 0]), pa.array(sums[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n_leaves", "saved_tokens"])

    ordered = valued.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    summed = ordered.mapInArrow(run, "node binary, n_leaves bigint, saved_tokens bigint")
    return summed.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def hash_ends(rows: DataFrame) -> DataFrame:
    """Columns node, ends_sha256: a hash of the ids of the conversations that end at a node.

    Tasks with a range of nodes and ids each join ids to long strings, and only these are
    gathered by node, to be hashed one after the other.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = digests(batch.column("node"))
            starts = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1) if len(keys) else []
            ids = batch.column("conv_id").to_pylist()
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            found = batch.take(pa.array(starts, pa.int64()))
            yield pa.RecordBatch.from_arrays([found.column("node"), found.column("conv_id"), pa.array(texts, pa.string())], ["node", "conv_id", "ids"])

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ends = rows.where("ends").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ends.mapInArrow(join_ids, "node binary, conv_id bigint, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(hash_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    Columns: conv_id (smallest member: a conversation that begins so), depth (turns of the
    beginning), parent_conv_id (that of the node one turn shorter), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, which includes its top), saved_tokens (over the
    subtree, the words of each node's last turn times its members but one) and ends_sha256
    (SHA-256 of the ids of members that have no further turn, ascending, joined by commas).

    Turns are ordered by `turn`, null first, then by role and a digest of the content; repeated
    turns count again. A null role or text is empty, turns without a conv_id are left out.
    `conversations` (conv_id) may name more conversations, which have no turns. Without any
    conversation there is no node.
    """
    rows = write_table(prefixes(turns, conversations), "conversation_prefixes")
    nodes = write_table(count_members(rows), "conversation_nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = write_table(nodes.join(children, "node", "left"), "conversation_tree")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sum_subtrees(rows, nodes), "node").join(hash_ends(rows), "node", "left").join(parents, "parent", "left")
    none = F.sha2(F.lit(""), 256)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
