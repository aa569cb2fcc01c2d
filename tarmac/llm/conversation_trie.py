"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Each turn is hashed together with all turns before it, so a prefix of turns has one identifier. Equal conversations
are counted once each, and the distinct ones sorted, which puts those with a common prefix side by side. Shards of
neighbours are built independently. A shard writes its trie as balanced parentheses in preorder: an excess that
rises and falls with them, searched through the smallest excess of every block, finds where a node closes and so
its subtree, and sums over the preorder give what the subtree holds.

Only the first and the last path of a shard can go on in the shards beside it. These spines, with what hangs off
them already summed, are themselves conversations with shared prefixes: they are merged by the same build, in fewer
shards every time, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import WORD_PATTERN
from tarmac.session import run_folder, write_and_read

# Turns that one shard holds in memory, and the fewest paths that are worth a shard of their own.
SHARD_TURNS, SHARD_PATHS = 1 << 17, 16
BLOCK = 64
NO_CONVERSATION = (1 << 63) - 1
ROOT = bytes(16)
IDS_IN_A_ROW = 10_000

# What a path of turns carries for each of its nodes, the root first, from parts of the trie built before:
# conversations, the smallest of their ids, children, leaves and savings; and the digest of those that end there.
PATH = ("nodes array<binary>, words array<long>, n_convs array<long>, conv_id array<long>, n_children array<long>, "
        "n_leaves array<long>, saved array<long>, ends array<string>")
NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


class Parentheses:
    """Balanced parentheses of a tree in preorder, given the depth of every node."""

    def __init__(self, depth: np.ndarray):
        # Before a node opens, as many nodes have opened as precede it, and all but its ancestors have closed.
        self.opens = 2 * np.arange(len(depth)) - depth
        steps = np.full(-(-2 * len(depth) // BLOCK) * BLOCK, -1, np.int64)
        steps[self.opens] = 1
        self._excess = np.cumsum(steps)
        self._least = [self._excess.reshape(-1, BLOCK).min(1)]  # of every block, then of every two, four, ...
        while len(self._least[-1]) > 1:
            level = self._least[-1]
            self._least.append(np.minimum(level[::2], np.append(level[1::2], level[-1])[:(len(level) + 1) // 2]))

    def _scan(self, place: np.ndarray, target: np.ndarray, going: np.ndarray) -> None:
        """Move places ahead to the first excess as low as their target, or to the end of their block."""
        while len(going := going[self._excess[place[going]] > target[going]]):
            place[going] += 1
            going = going[place[going] % BLOCK != 0]

    def _next_block(self, block: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first block from ``block`` on that falls as low as the target."""
        top, level, going = np.zeros_like(block), 0, np.arange(len(block))
        while True:
            least = self._least[level]
            going = going[least[block[going]] > target[going]]
            block[going] += 1
            # What follows a left half is its right half, which is tried too before going up to pairs of blocks.
            right = going[block[going] % 2 == 1]
            found = right[least[block[right]] <= target[right]]
            block[right] += 1
            block[found] -= 1
            going = np.setdiff1d(going, found)
            if not len(going):
                break
            level += 1
            block[going] //= 2
            top[going] = level
        for level in range(int(top.max(initial=0)) - 1, -1, -1):
            down = np.flatnonzero(top > level)
            block[down] *= 2
            block[down] += self._least[level][block[down]] > target[down]
        return block

    def closes(self) -> np.ndarray:
        """Where each node closes: the first place after its opening that lies lower."""
        target, place = self._excess[self.opens] - 1, self.opens + 1
        self._scan(place, target, np.flatnonzero(place % BLOCK))
        far = np.flatnonzero(place % BLOCK == 0)
        place[far] = self._next_block(place[far] // BLOCK, target[far]) * BLOCK
        self._scan(place, target, far)
        return place


class Shard:
    """The trie of neighbouring paths, sorted by their nodes."""

    def __init__(self, paths: pa.Table):
        columns = {name: paths.column(name).combine_chunks() for name in paths.column_names}
        lengths = columns["nodes"].value_lengths().to_numpy().astype(np.int64)
        flat = {name: column.flatten() for name, column in columns.items()}
        self._ends = flat.pop("ends")
        ids = np.frombuffer(b"".join(flat.pop("nodes").to_pylist()), np.uint64).reshape(-1, 2)
        number = {name: column.to_numpy() for name, column in flat.items()}
        starts = np.cumsum(lengths) - lengths
        row, place = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(ids))
        depth = place - starts[row]
        # A node is new unless the path before holds it, at the same depth.
        other = np.where((row > 0) & (depth < lengths[row - 1]), starts[row - 1] + depth, place)
        new = (other == place) | (ids[other] != ids).any(1)
        by_depth = np.argsort(depth, kind="stable")
        latest = by_depth[np.maximum.accumulate(np.where(new[by_depth], place, 0))]
        self.node = np.empty(len(ids), np.int64)
        self.node[by_depth] = (np.cumsum(new) - 1)[latest]

        self.ids, self.depth, self.words = ids[new], depth[new], number["words"][new]
        self.parent = self.node[np.flatnonzero(new) - 1]
        self.parent[0] = 0
        brackets = Parentheses(self.depth)
        self._end = np.arange(len(self.depth)) + (brackets.closes() - brackets.opens + 1) // 2
        self.first, self.last = self.node[:lengths[0]], self.node[starts[-1]:]
        self.given = {name: self._gather(np.add, number[name], 0) for name in ("n_convs", "n_children", "n_leaves", "saved")}
        self.conv_id = self._gather(np.minimum, number["conv_id"], NO_CONVERSATION)
        for nodes in self._levels():
            np.minimum.at(self.conv_id, self.parent[nodes], self.conv_id[nodes])
        self._ended = np.full(len(self.depth), -1)
        held = np.flatnonzero(self._ends.is_valid())
        self._ended[self.node[held]] = held

    def _gather(self, how: np.ufunc, values: np.ndarray, start: int) -> np.ndarray:
        out = np.full(len(self.depth), start, np.int64)
        how.at(out, self.node, values)
        return out

    def _levels(self) -> list[np.ndarray]:
        """Nodes of each depth, the deepest first, without the root."""
        order = np.argsort(-self.depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)[:-1]

    def _subtree(self, values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[self._end] - total[:-1]

    def _digests(self, nodes: np.ndarray) -> pa.Array:
        return self._ends.take(pa.array(self._ended[nodes], mask=self._ended[nodes] < 0))

    def build(self, whole: bool) -> tuple[list, list]:
        """Columns of NODE for the finished nodes, and rows of PATH for those that other shards may hold too.

        If this is the ``whole`` trie, all nodes are finished.
        """
        size, open_ = len(self.depth), np.zeros(len(self.depth), bool)
        if not whole:
            open_[self.first] = open_[self.last] = True
        closed_children = np.bincount(self.parent[1:][~open_[1:]], minlength=size)
        children = self.given["n_children"] + np.bincount(self.parent[1:], minlength=size)
        n_convs = self._subtree(self.given["n_convs"])
        leaf = (self._end - np.arange(size) == 1) & (children == 0)
        n_leaves = self._subtree(self.given["n_leaves"] + (leaf & ~open_))
        saved = self._subtree(self.given["saved"] + np.where(open_, 0, (n_convs - 1) * self.words))
        done, parent = np.flatnonzero(~open_), self.parent[~open_]
        waits, top = open_[parent], done == 0
        nodes = [_binary(self.ids[done]), _binary(self.ids[parent], ~waits), self.conv_id[done], self.depth[done],
                 pa.array(self.conv_id[parent], mask=waits | top), n_convs[done], children[done], n_leaves[done], saved[done],
                 self._digests(done)]
        if whole:
            return nodes, []
        # What an open node carries on is what hangs off it, without its open children.
        sums = {"n_convs": n_convs, "n_leaves": n_leaves, "saved": saved}
        inner = np.flatnonzero(open_)[1:]
        carried = {name: total.copy() for name, total in sums.items()}
        for name, total in sums.items():
            np.subtract.at(carried[name], self.parent[inner], total[inner])
        carried["n_children"] = self.given["n_children"] + closed_children
        paths = []
        for path, seen in [(self.first, 0), (self.last, int(np.isin(self.last, self.first).sum()))]:
            if seen < len(path):
                fresh = np.arange(len(path)) >= seen
                part = {name: np.where(fresh, carried[name][path], 0) for name in carried}
                ends = [d if f else None for d, f in zip(self._digests(path).to_pylist(), fresh)]
                paths.append((_binary(self.ids[path]).to_pylist(), self.words[path], part["n_convs"], self.conv_id[path],
                              part["n_children"], part["n_leaves"], part["saved"], ends))
        return nodes, paths


def _binary(ids: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    whole = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(ids), [None, pa.py_buffer(np.ascontiguousarray(ids))])
    values = whole.cast(pa.binary())
    return values if missing is None else values.take(pa.array(np.arange(len(ids)), mask=missing))


NUMBERS = pa.list_(pa.int64())
PATHS = pa.struct([("nodes", pa.list_(pa.binary())), ("words", NUMBERS), ("n_convs", NUMBERS), ("conv_id", NUMBERS),
                   ("n_children", NUMBERS), ("n_leaves", NUMBERS), ("saved", NUMBERS), ("ends", pa.list_(pa.string()))])
NODES = pa.struct([("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                   ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])


def _build_shards(paths: DataFrame, whole: bool, shard_turns: int) -> DataFrame:
    """Finished nodes (``made``) and the paths left open (``left``) of sorted partitions of paths."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0

        def shard() -> pa.RecordBatch:
            nodes, left = Shard(pa.Table.from_batches(held)).build(whole)
            made = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(nodes, NODES)], fields=list(NODES))
            rows = pa.array([dict(zip(PATHS.names, row)) for row in left], PATHS)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([made, pa.nulls(len(rows), NODES)]), pa.concat_arrays([pa.nulls(len(made), PATHS), rows])],
                names=["made", "left"])

        for batch in (b.slice(i, SHARD_PATHS) for b in batches for i in range(0, b.num_rows, SHARD_PATHS)):
            held.append(batch)
            turns += len(batch.column("nodes").flatten())
            if turns >= shard_turns and not whole:
                yield shard()
                held, turns = [], 0
        if turns:
            yield shard()

    return paths.mapInArrow(build, f"made struct<{_ddl(NODE)}>, left struct<{_ddl(PATH)}>")


def _ddl(columns: str) -> str:
    return ", ".join(":".join(c.split()) for c in columns.split(", "))


def _prefix_ids(turns: pa.Array) -> pa.Array:
    """For each conversation, the root and then a hash of the first one, two, ... turns."""
    out = []
    for conversation in turns.to_pylist():
        path = [ROOT]
        for turn in conversation:
            path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
        out.append(path)
    return pa.array(out, pa.list_(pa.binary()))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` with the ``nodes`` of the trie that it passes and the ``words`` of the turn at each."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256), 1, 32))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    sorted_turns = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    prefixes = F.arrow_udf(_prefix_ids, "array<binary>")
    return sorted_turns.select("conv_id", prefixes("turns.digest").alias("nodes"),
                               F.concat(F.array(F.lit(0).cast("long")), "turns.words").alias("words"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every ``node``.

    However many conversations a node ends, their ids are joined to long rows in many tasks first, and pass
    through the digest as a stream.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, IDS_IN_A_ROW) for b in batches for i in range(0, b.num_rows, IDS_IN_A_ROW)):
            groups: dict[bytes, list[int]] = {}
            for node, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                groups.setdefault(node, []).append(conv_id)
            yield pa.RecordBatch.from_arrays([pa.array(groups.keys(), pa.binary()), pa.array([g[0] for g in groups.values()], pa.int64()),
                                              pa.array([",".join(map(str, g)) for g in groups.values()], pa.string())],
                                             names=["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    running.update(b"," + ids.encode())
                else:
                    done += [] if now is None else [(now, running.hexdigest())]
                    now, running = node, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if now is not None:
            yield _digest_rows([(now, running.hexdigest())])

    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        join, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Each different conversation once, in the form in which paths are merged."""
    end = F.element_at("nodes", -1)
    digests = end_digests(paths.select(end.alias("node"), "conv_id"))
    distinct = paths.groupBy("nodes", "words").agg(F.count("*").alias("n"), F.min("conv_id").alias("least")).withColumn("node", end)

    def at_end(value: Column, elsewhere: Column) -> Column:
        return F.concat(F.array_repeat(elsewhere, F.size("nodes") - 1), F.array(value))

    zero = F.lit(0).cast("long")
    nothing = F.array_repeat(zero, F.size("nodes"))
    return distinct.join(digests, "node").select(
        "nodes", "words", at_end(F.col("n"), zero).alias("n_convs"), at_end(F.col("least"), F.lit(NO_CONVERSATION)).alias("conv_id"),
        nothing.alias("n_children"), nothing.alias("n_leaves"), nothing.alias("saved"),
        at_end(F.col("ends_sha256"), F.lit(None).cast("string")).alias("ends"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one (``depth`` 0) to whole conversations.

    ``turns(conv_id, turn, role, text)``: a conversation's turns in ascending order of ``turn``, NULL first; those
    of equal number follow their role and then their content. A NULL role or text is empty; rows without a
    ``conv_id`` are left out. ``conversations(conv_id)`` may name conversations that have no turn.

    A node's members are the conversations that start with its turns. Columns: ``conv_id``, the smallest member;
    ``depth``; ``parent_conv_id``, the same of the node one turn shorter; ``n_convs``, members; ``n_children``;
    ``n_leaves``, childless nodes in the subtree; ``saved_tokens``, words that need no second pass if every node
    of the subtree is read once instead of once a member; ``ends_sha256``, the digest of the ascending,
    comma-joined ids of the conversations that end there. Without conversations there is no row.
    """
    spark, folder = turns.sparkSession, run_folder(turns.sparkSession, "conversation_trie")
    paths = write_and_read(conversation_paths(turns, conversations), f"{folder}/conversations")
    left, level, whole = _distinct_paths(paths).repartitionByRange("nodes"), 0, False
    while not whole:
        if level:
            n_paths, n_turns = left.agg(F.count("*"), F.coalesce(F.sum(F.size("nodes")), F.lit(0))).first()
            shards = min(n_turns // shard_turns, n_paths // SHARD_PATHS)
            whole = shards < 2
            left = left.repartition(1) if whole else left.repartitionByRange(shards, "nodes")
        built = write_and_read(_build_shards(left.sortWithinPartitions("nodes"), whole, shard_turns), f"{folder}/level={level}")
        left, level = built.filter("left IS NOT NULL").select("left.*"), level + 1
    levels = [spark.read.schema(built.schema).parquet(f"{folder}/level={n}").filter("made IS NOT NULL").select("made.*") for n in range(level)]
    merged = levels[1]
    for nodes in levels[2:]:
        merged = merged.union(nodes)
    # A finished node below an open one learns its parent's smallest member from the level that finished the parent.
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    nothing = hashlib.sha256(b"").hexdigest()
    return levels[0].union(merged).join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
