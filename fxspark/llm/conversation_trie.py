"""The prefix trie of a set of conversations, by burst tries.

Every turn has an id of 16 bytes, so a conversation is a path of ids, and paths
sort like the trie's branches. All paths start in one container under the root.
A container with too many paths bursts: its paths move to containers under the
turn that follows what they all share. The containers that remain are spread
over the tasks, sorted, and swept into nodes; the few nodes above them are summed
up from what each container reports.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.tables import keep

ID = 16
PATHS_PER_CONTAINER = 10_000
IDS_PER_PART = 1 << 16
ROWS_AT_ONCE = 20_000

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SWEPT = (
    "above binary, is_node boolean, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, sizes array<long>"
)
NO_ENDS = hashlib.sha256().hexdigest()


def _prefix(path: Column, turns: Column) -> Column:
    return F.substring(path, F.lit(1), (turns * ID).cast("int"))


def _text(cell: Column) -> Column:
    return F.coalesce(cell, F.lit(""))


def _turn_id(turn: Column) -> Column:
    role = _text(turn["role"])
    return F.md5(F.concat(F.octet_length(role), F.lit(":"), role, _text(turn["text"])).cast("binary"))


def paths(conversations: DataFrame) -> DataFrame:
    """The distinct paths, with the conversations that take each in parts of bounded size."""
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    ids = F.transform(turns, _turn_id)
    taken = conversations.select(
        "conv_id",
        F.unhex(F.array_join(ids, "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(_text(t["text"])).cast("long")).alias("sizes"),
        F.floor(F.col("conv_id") / IDS_PER_PART).alias("part"),
    )
    return taken.groupBy("path", "part").agg(
        F.min("conv_id").alias("first"),
        F.count("*").alias("n"),
        F.any_value("sizes").alias("sizes"),
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"),
    )


def in_containers(found: DataFrame, most: int) -> DataFrame:
    """Add the ``head`` and ``depth`` of the container that each path is in.

    A path that ends above its container's depth belongs to the burst node itself.
    """
    placed = found.withColumns({"head": _prefix(F.col("path"), F.lit(0)), "depth": F.lit(0)})
    turns = F.least(F.octet_length("low"), F.octet_length("high")) / ID
    same = F.filter(F.sequence(F.lit(0), turns.cast("int")), lambda d: _prefix(F.col("low"), d) == _prefix(F.col("high"), d))
    while True:
        held = placed.groupBy("head", "depth").agg(
            F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")
        )
        too_many = held.where((F.col("n") > most) & (F.col("low") != F.col("high")))
        full = keep(too_many.select("head", "depth", F.size(same).alias("next")), "burst")
        if full.isEmpty():
            return placed
        burst = F.col("next").isNotNull()
        placed = placed.join(full, ["head", "depth"], "left").withColumns(
            {
                "head": F.when(burst, _prefix(F.col("path"), F.col("next"))).otherwise(F.col("head")),
                "depth": F.coalesce("next", "depth"),
            }
        ).drop("next")


class _Container:
    """The open container of a sweep: its nodes in preorder, each with its parent's place."""

    def __init__(self, head: bytes, depth: int):
        self.head, self.depth = head, depth
        self.nodes: list[list] = []
        self.open: list[int] = []
        self.path: bytes | None = None
        self.ended: list | None = None

    def add(self, path: bytes, first: int | None, n: int, sizes: list[int], ids: str) -> None:
        """Take the next part of the conversations with one path; paths come in order."""
        turns = len(path) // ID
        if path != self.path:
            same = self.depth
            if self.open:
                same += 1
                while same <= turns and path[(same - 1) * ID : same * ID] == self.path[(same - 1) * ID : same * ID]:
                    same += 1
            del self.open[same - self.depth :]
            for depth in range(same, turns + 1):
                self.open.append(len(self.nodes))
                parent = self.open[-2] if len(self.open) > 1 else -1
                self.nodes.append([parent, depth, None, 0, 0, 0, 0, int(sizes[depth - 1]) if depth else 0, None])
            self.path, self.sizes = path, sizes
            if turns < self.depth:
                self.ended = [-1, turns, None, 0, 0, 0, 0, 0, None]
        node = self.nodes[self.open[-1]] if turns >= self.depth else self.ended
        node[2] = _least(node[2], first)
        node[3] += n
        if ids:
            if node[8] is None:
                node[8] = hashlib.sha256()
            else:
                node[8].update(b",")
            node[8].update(ids.encode())

    def rows(self) -> Iterator[tuple]:
        """Its nodes, and what it adds to the nodes above."""
        for node in reversed(self.nodes):
            parent, _, first, n, children, leaves, saved, size, _ = node
            node[5] = leaves = leaves if children else 1
            node[6] = saved = saved + (n - 1) * size
            if parent >= 0:
                above = self.nodes[parent]
                above[2] = _least(above[2], first)
                above[3] += n
                above[4] += 1
                above[5] += leaves
                above[6] += saved
        for parent, depth, first, n, children, leaves, saved, _, ends in self.nodes:
            above = self.head[:-ID] if parent < 0 and depth else None
            named = self.nodes[parent][2] if parent >= 0 else None
            yield above, True, first, depth, named, n, children, leaves, saved, ends.hexdigest() if ends else NO_ENDS, None
        if self.depth:
            top = self.nodes[0] if self.nodes else self.ended
            above = self.head[:-ID] if self.nodes else self.path
            ends = top[8].hexdigest() if top is self.ended and top[8] else None
            sizes = list(self.sizes[: self.depth - 1])
            yield above, False, top[2], self.depth - 1, None, top[3], len(self.nodes[:1]), top[5], top[6], ends, sizes


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _sweep(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in SWEPT.split(", ")]
    types = {name: "Int64" for name in names if f"{name} long" in SWEPT}
    held, out = None, []
    for batch in batches:
        for head, depth, path, first, n, sizes, ids in batch.itertuples(index=False):
            head, path = bytes(head), bytes(path)
            if held is None or (head, depth) != (held.head, held.depth):
                if held:
                    out += held.rows()
                if len(out) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(out, columns=names).astype(types)
                    out = []
                held = _Container(head, depth)
            held.add(path, None if pd.isna(first) else int(first), n, sizes, ids)
    if held:
        yield pd.DataFrame(out + list(held.rows()), columns=names).astype(types)


def _upper_nodes(reports: DataFrame) -> DataFrame:
    """The nodes above all containers, with their path, from the containers' reports."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = [F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256")]
    nearest = reports.groupBy("above", "depth").agg(*sums, *shared, F.any_value("sizes").alias("sizes"))
    at, last = F.col("at"), F.col("at") == F.col("depth")
    nodes = keep(
        nearest.withColumn("at", F.explode(F.sequence(F.lit(0), "depth")))
        .select(
            _prefix(F.col("above"), at).alias("path"),
            at.alias("depth"),
            F.when(at > 0, F.get("sizes", at - 1)).otherwise(0).alias("size"),
            "conv_id", "n_convs", "n_leaves", "saved_tokens",
            F.when(last, F.col("n_children")).otherwise(0).alias("n_children"),
            F.when(last, F.col("ends_sha256")).alias("ends_sha256"),
        )
        .groupBy("path", "depth", "size")
        .agg(*sums, *shared)
        .withColumn("_own", (F.col("n_convs") - 1) * F.col("size")),
        "upper-nodes",
    )
    below = (
        nodes.where("depth > 0")
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("depth") - 1)))
        .groupBy(_prefix(F.col("path"), at).alias("path"))
        .agg(F.sum("_own").alias("_below"), F.count_if(at == F.col("depth") - 1).alias("_upper"))
    )
    parents = nodes.select(F.col("path").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, _prefix(F.col("path"), F.col("depth") - 1))
    return nodes.join(below, "path", "left").withColumn("_parent", parent).join(parents, "_parent", "left").withColumns(
        {
            "saved_tokens": F.col("saved_tokens") + F.col("_own") + F.coalesce("_below", F.lit(0)),
            "n_children": F.col("n_children") + F.coalesce("_upper", F.lit(0)),
            "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS)),
        }
    )


def prefix_trie(conversations: DataFrame, most: int = PATHS_PER_CONTAINER) -> DataFrame:
    """One row for every distinct beginning of the conversations.

    ``conversations`` has conv_id and ``turns``, an array of structs with role and
    text; other columns are not read. Null turns count as none, and a null role or
    text as empty. A node's members are the conversations that begin with it; rows
    with the same conv_id are conversations of their own, and a null conv_id is
    counted but not named. No conversations give no nodes.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes below or at the node), saved_tokens (the
    bytes of text that sharing saves from the node down) and ends_sha256 (checksum
    of the members that end here, in ascending order, joined by commas).

    One task holds the nodes of a container: at most ``most`` paths, so it needs
    room for that many of the longest conversations' turns.
    """
    placed = in_containers(keep(paths(conversations), "paths"), most)
    swept = keep(
        placed.repartition("head")
        .sortWithinPartitions("head", "depth", "path", "part")
        .select("head", "depth", "path", "first", "n", "sizes", "ids")
        .mapInPandas(_sweep, SWEPT),
        "swept",
    )
    upper = keep(_upper_nodes(swept.where("not is_node")).select("path", *NODE), "upper")
    nodes = swept.where("is_node")
    parents = upper.select(F.col("path").alias("above"), F.col("conv_id").alias("_parent"))
    tops = nodes.where("above is not null").join(parents, "above").withColumn("parent_conv_id", F.col("_parent"))
    found = nodes.where("above is null").select(NODE).union(tops.select(NODE)).union(upper.select(NODE))
    return found.withColumn("depth", F.col("depth").cast("long"))
