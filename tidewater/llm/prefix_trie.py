"""The trie of all conversations: what they share from their first turn on.

Conversations are sorted by their turns and cut into shards at sampled ones, the splitters.  A common
beginning whose conversations lie in several shards is the beginning of a splitter, so the splitters' own
trie, which every task gets, tells each shard which nodes it can finish alone.  For the others, the shards
send sums, which are added up.
"""

from __future__ import annotations

from bisect import bisect_right
from hashlib import md5, sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import cut_lineage

#: Characters of a turn in a path: its digest and the bytes of its text, both in hexadecimal.
DIGEST, LENGTH = 32, 8
TURN = DIGEST + LENGTH
#: Sampled conversations for each shard, and characters of splitters that are broadcast at most.
SAMPLES = 32
SPLITTER_CHARACTERS = 1 << 25
#: Ids of conversations that a shard sends in one row, and rows in one batch.
ENDS_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1 << 13

ROOT = bytes(16)
LEAST = -(1 << 63)
PARTS = ("node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_bytes long, ends_sha256 string, n_bytes long, shared boolean, first_end long, ends string")
NODES = PARTS.split(", n_bytes")[0]


def paths(turns: DataFrame, conversations: DataFrame | None, id_column: str, turn_column: str,
          role_column: str, text_column: str) -> DataFrame:
    """``id, path``: every conversation's turns in order, each as its digest and size."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    code = F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), LENGTH, "0"))
    said = turns.select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(turn_column).alias("at"), code.alias("code")).alias("turn"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col(id_column).cast("long").alias("id")), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn.code)
    return said.groupBy("id").agg(F.array_join(ordered, "").alias("path")).where("id IS NOT NULL")


def choose_splitters(sample: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """At most ``shards - 1`` places between sampled conversations, with about equally many turns between them.

    A place is the shortest beginning that tells a conversation from the one before; among copies of one
    conversation it is a whole one with its id.
    """
    sample = sorted(sample)
    share = sum(len(path) + TURN for path, _ in sample) / shards
    places, passed, characters = [], 0, 0
    for (before, _), (path, number) in zip(sample, sample[1:], strict=False):
        passed += len(before) + TURN
        if passed < share * (len(places) + 1):
            continue
        if path != before:
            same = next((at for at in range(0, len(path), TURN) if path[at:at + TURN] != before[at:at + TURN]), 0)
            path, number = path[:same + TURN], LEAST
        characters += len(path)
        if characters <= SPLITTER_CHARACTERS and (path, number) not in places[-1:]:
            places.append((path, number))
    return places


class Node:
    """A beginning that the conversations of a shard share, while they are read."""

    def __init__(self, node: bytes, code: str, depth: int, shared: bool):
        self.node, self.code, self.depth, self.shared = node, code, depth, shared
        self.size = int(code[DIGEST:] or "0", 16)
        self.low, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.digest, self.ends, self.first_end = None, [], None
        #: Finished children, which lack only this node's smallest conversation.
        self.waiting = []

    def add_end(self, number: int) -> None:
        self.members += 1
        self.low = number if self.low is None else min(self.low, number)
        if self.shared:
            self.first_end = number if self.first_end is None else self.first_end
            self.ends.append(str(number))
        elif self.digest is None:
            self.digest = sha256(str(number).encode())
        else:
            self.digest.update(b",%d" % number)


def shard_nodes(rows, skeleton: set[bytes]):
    """Rows of ``PARTS`` for the nodes of sorted ``(path, id)``: finished ones, and shares of those in ``skeleton``."""
    stack = [Node(ROOT, "", 0, True)]

    def share(node: Node, parent: Node | None, *sums: int) -> list:
        row = [node.node, parent and parent.node, node.depth, node.low, None, *sums, None, node.size, True, node.first_end,
               ",".join(node.ends)]
        node.ends, node.first_end = [], None
        return row

    def close():
        node = stack.pop()
        parent = stack[-1] if stack else None
        if parent:
            parent.members += node.members
            parent.low = node.low if parent.low is None else min(parent.low, node.low)
        if node.shared:
            yield share(node, parent, node.members, node.children, node.leaves, node.saved)
            return
        for row in node.waiting:
            row[4] = node.low
            yield row
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.size
        parent.children += 1
        parent.leaves += node.leaves
        parent.saved += node.saved
        row = [node.node, parent.node, node.depth, node.low, None, node.members, node.children, node.leaves, node.saved,
               (node.digest or sha256()).hexdigest(), node.size, False, None, None]
        if parent.shared:
            yield row
        else:
            parent.waiting.append(row)

    for path, number in rows:
        depth = 1
        while depth < len(stack) and stack[depth].code == path[(depth - 1) * TURN:depth * TURN]:
            depth += 1
        while len(stack) > depth:
            yield from close()
        for at in range((depth - 1) * TURN, len(path), TURN):
            code = path[at:at + TURN]
            node = md5(stack[-1].node + code.encode()).digest()
            stack.append(Node(node, code, len(stack), stack[-1].shared and node in skeleton))
        stack[-1].add_end(number)
        if len(stack[-1].ends) == ENDS_AT_ONCE:
            # The node's sums follow when it is closed.
            yield share(stack[-1], stack[-2] if len(stack) > 1 else None, 0, 0, 0, 0)
    if len(stack) > 1 or stack[0].members:
        while stack:
            yield from close()


def merge_shares(rows):
    """Add up the shares of each node, which come together and by ``first_end``."""
    for _, shares in groupby(rows, itemgetter(0)):
        total, digest, gap = None, sha256(), ""
        for share in shares:
            if share[-1]:
                digest.update(f"{gap}{share[-1]}".encode())
                gap = ","
            if total:
                total[3] = min(total[3], share[3])
                total[5:9] = [a + b for a, b in zip(total[5:9], share[5:9], strict=True)]
            else:
                total = share
        total[9], total[-1] = digest.hexdigest(), None
        yield total


def roll_up(rows):
    """Finish the skeleton's nodes, which come deepest first, by what their children in it have."""
    below, done = {}, {}
    for row in rows:
        children, leaves, saved = below.pop(row[0], (0, 0, 0))
        row[6] += children
        row[7] = row[7] + leaves or 1
        row[8] += saved + (row[5] - 1) * row[10]
        children, leaves, saved = below.get(row[1], (0, 0, 0))
        below[row[1]] = children + 1, leaves + row[7], saved + row[8]
        done[row[0]] = row
    for row in done.values():
        row[4] = done[row[1]][3] if row[1] is not None else None
        yield row


def over_rows(function):
    """``function`` over rows as lists, for ``mapInArrow`` from and to tables of ``PARTS``."""

    def run(batches):
        names = [field.split()[0] for field in PARTS.split(", ")]
        types = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
        types = [types[field.split()[1]] for field in PARTS.split(", ")]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        ready = []
        for row in function(list(row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            ready.append(row)
            if len(ready) == ROWS_AT_ONCE:
                yield batch_of(ready)
                ready = []
        if ready:
            yield batch_of(ready)

    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
                shards: int | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one (the root) to whole ones.

    A node is named by the smallest conversation that begins so (``conv_id``) and its number of turns
    (``depth``); ``parent_conv_id`` and one turn less name its parent.  ``n_convs`` conversations begin so, and
    go on in ``n_children`` ways; ``n_leaves`` nodes below or at it have no children.  ``saved_bytes`` is the text
    that need not be stored or computed again if everything from here on is kept once.  ``ends_sha256`` is
    the SHA-256 of the ids of the conversations that end here, ascending and joined by commas.  ``node`` and
    ``parent`` identify both by content, in this and any other trie.

    Turns are ordered by ``turn_column``, null first, and equal ones by their digest; repeated rows are
    repeated turns.  A null role or text is like an empty one.  Ids are integers; rows without one are left out.
    ``conversations`` lists ids that count even without a turn.  A table without conversations has no nodes.
    Other columns aren't read.  Texts are only digested, so their length doesn't matter; a task must hold the
    digests (40 bytes a turn) of one conversation.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = cut_lineage(paths(turns, conversations, id_column, turn_column, role_column, text_column))
    every = held.count() // (SAMPLES * shards) + 1
    sample = held.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("path", "id").collect()
    splitters = choose_splitters([tuple(row) for row in sample], shards)
    skeleton = set()
    for path, _ in splitters:
        node = ROOT
        for at in range(0, len(path), TURN):
            node = md5(node + path[at:at + TURN].encode()).digest()
            skeleton.add(node)
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    def deal(batches):
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([bisect_right(shared.value[0], row) for row in rows], pa.int32())], ["id", "path", "shard"])

    dealt = held.mapInArrow(deal, "id long, path string, shard int").repartitionById(shards, "shard")
    parts = cut_lineage(dealt.sortWithinPartitions("path", "id").select("path", "id")
                        .mapInArrow(over_rows(lambda rows: shard_nodes(rows, shared.value[1])), PARTS))
    sums = parts.where("shared").repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(over_rows(merge_shares), PARTS)
    # The skeleton is no larger than the splitters, which are bounded.
    top = cut_lineage(sums.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(over_rows(roll_up), PARTS))
    parents = F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("above_id")))
    names = [field.split()[0] for field in NODES.split(", ")]
    rest = parts.where("NOT shared").join(parents, F.col("parent") == F.col("above"), "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    return rest.select(*names).unionByName(top.select(*names))
