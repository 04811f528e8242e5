"""Tree of the beginnings that conversations share, built as a burst trie.

Conversations that start with the same turns share the nodes of those turns. The
tree is split where it is crowded: a beginning with more than ``CONTAINER``
conversations below it becomes a head and bursts by its next turn, so that what is
left are containers of bounded size. Each container is sorted and swept once,
which yields its nodes, and the heads are added up from the containers below them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans.storage import stage
from shelfwise.session import work_folder

CONTAINER = 10_000  # conversations below a node that is not burst
COPIES = 4096  # ids of equal conversations that are joined before they meet
ROWS = 10_000  # in a batch of nodes
WORD = r"[^\x20\x09-\x0D]+"

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def beginnings(turns: pd.Series) -> pd.Series:
    """A digest of each beginning of a list of turns, the shortest first."""
    def digests(keys):
        running, found = hashlib.blake2b(digest_size=16), []
        for key in keys:
            running.update(key)
            found.append(running.digest())
        return found

    return pd.Series([digests(keys) for keys in turns], dtype=object)


class _Node:
    """An open node of the tree: what is known of the conversations that go through it."""

    __slots__ = ("path", "parent", "depth", "words", "first", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, path: bytes, parent: _Node | None, depth: int, words: int):
        self.path, self.parent, self.depth, self.words = path, parent, depth, words
        self.first, self.convs, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, None

    def end(self, first: int, convs: int, ids: str) -> None:
        """Conversations that end here, in the order of their ids."""
        self.convs += convs
        self.first = first if self.first is None else min(first, self.first)
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())

    def close(self) -> None:
        """Adds the finished node to its parent."""
        self.leaves += self.children == 0
        self.saved += (self.convs - 1) * self.words
        up = self.parent
        if up:
            up.convs, up.children, up.leaves, up.saved = up.convs + self.convs, up.children + 1, up.leaves + self.leaves, up.saved + self.saved
            up.first = self.first if up.first is None else min(up.first, self.first)


def _sweep(batches):
    """The nodes of each container, whose conversations come one after another in the order of their paths."""
    nodes, open_nodes, container, found = [], [], None, []

    def finish():
        for node in reversed(nodes):  # a parent comes before its children
            node.close()
        for node in nodes:
            found.append((node.first, node.depth, node.parent.first if node.parent else None, node.convs, node.children, node.leaves,
                          node.saved, (node.ends or hashlib.sha256()).hexdigest(), None if node.parent else heads))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "heads"]
    for batch in batches:
        for key, above, path, words, first, convs, ids in zip(*[batch[c] for c in (
                "container", "n_heads", "path", "words", "first", "convs", "ids")]):
            if key != container:
                finish()
                container, nodes, open_nodes = key, [], []
                # a container of conversations that end at a head holds that head alone
                top = min(above, len(path) - 1)
                heads = [{"path": p, "words": w} for p, w in zip(path[:above], words[:above])]
            at = 0
            while at < len(open_nodes) and top + at < len(path) and open_nodes[at].path == path[top + at]:
                at += 1
            del open_nodes[at:]
            for depth in range(top + at, len(path)):
                open_nodes.append(_Node(path[depth], open_nodes[-1] if open_nodes else None, depth, words[depth]))
                nodes.append(open_nodes[-1])
            open_nodes[-1].end(first, convs, ids)
            if len(found) >= ROWS:
                yield pd.DataFrame(found, columns=columns).astype({"parent_conv_id": "Int64"})
                found = []
    finish()
    yield pd.DataFrame(found, columns=columns).astype({"parent_conv_id": "Int64"})


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Equal conversations together: their path from the root, the words of each turn on it and their ids."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key")
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", key, F.regexp_count(text, F.lit(WORD)).alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    root = F.array(F.lit(b""))
    whole = whole.select("conv_id", F.concat(root, beginnings("said.key")).alias("path"), F.concat(F.array(F.lit(0)), F.col("said.words")).alias("words"))
    share = F.floor(F.col("conv_id") / COPIES).alias("share")
    return whole.groupBy(F.element_at("path", -1).alias("last"), share).agg(
        F.first("path").alias("path"), F.first("words").alias("words"), F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of ``turns`` (conv_id, turn, role, text), the empty one included.

    ``conv_id`` is the smallest conversation that begins so and ``parent_conv_id``
    that of the beginning one turn shorter; ``n_convs`` counts conversations,
    ``n_children`` the different next turns and ``n_leaves`` the endings below
    that nothing continues. ``saved_tokens`` is what storing the tree instead of the
    conversations saves below and at this node, in words, and ``ends_sha256``
    digests the ascending ids of the conversations that end here.

    Turns are ordered by ``turn``, NULL first, and ties by a digest of what is said;
    a repeated row is one more turn. A NULL role or text is an empty one. Turns
    without a conversation id are left out. ``conversations`` may name conversations
    (conv_id) without any turn, which end at the root. Without conversations there
    are no rows. Other columns are ignored.
    """
    spark = turns.sparkSession
    known = stage(_conversations(turns, conversations), work_folder(spark, "conversations"))
    own = ["last", "share"]
    through = known.select(*own, F.posexplode("path").alias("at", "node"))
    crowded = through.groupBy("node").count().where(f"count > {container}").select("node")
    heads = through.where("at > 0").join(crowded, "node", "left_semi").groupBy(*own).agg(F.max("at").alias("deepest"))
    # the root is always a head; a conversation lies in the container below its deepest head
    placed = known.join(heads, own, "left").withColumn("n_heads", F.coalesce("deepest", F.lit(0)) + 1)
    placed = placed.withColumn("container", F.when(F.size("path") > F.col("n_heads"), F.get("path", F.col("n_heads"))).otherwise(
        F.concat(F.lit(b"="), F.element_at("path", -1)))).drop("deepest", "last")
    ordered = placed.repartition("container").sortWithinPartitions("container", "path", "share")
    swept = stage(ordered.mapInPandas(_sweep, f"{NODE}, heads array<struct<path binary, words int>>"), work_folder(spark, "nodes"))

    tops = swept.where("heads IS NOT NULL").withColumn("own", F.col("depth") < F.size("heads"))
    below = tops.select("*", F.posexplode("heads").alias("at", "head")).withColumn("direct", F.col("at") == F.size("heads") - 1)
    head = stage(below.groupBy("head.path").agg(
        F.first(F.expr("transform(slice(heads, 1, at), h -> h.path)")).alias("above"), F.first("head.words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_if(F.expr("direct AND NOT own")).alias("children"),
        F.sum(F.when(~F.col("own"), F.col("n_leaves")).otherwise(0)).alias("leaves"),
        F.sum(F.when(~F.col("own"), F.col("saved_tokens")).otherwise(0)).alias("saved"),
        F.max(F.expr("CASE WHEN direct AND own THEN ends_sha256 END")).alias("ends")), work_folder(spark, "heads"))
    parent = F.try_element_at("above", F.lit(-1))
    inner = head.where("size(above) > 0").groupBy(parent.alias("path")).agg(F.count(F.lit(1)).alias("more"))
    head = head.join(inner, "path", "left").withColumn("n_children", F.col("children") + F.coalesce("more", F.lit(0)))
    gained = head.select(F.explode(F.concat("above", F.array("path"))).alias("path"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("gain")).groupBy("path").agg(F.sum("leaf").alias("leaf"), F.sum("gain").alias("gain"))
    names = head.select(F.col("path").alias("up"), F.col("conv_id").alias("up_conv_id"))
    head = head.join(gained, "path").join(names, parent == F.col("up"), "left").select(
        "conv_id", F.size("above").cast("long").alias("depth"), F.col("up_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved") + F.col("gain")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    first = tops.where("NOT own").withColumn("parent_conv_id", F.lit(None)).drop("parent_conv_id").join(
        names, F.element_at("heads", -1).getField("path") == F.col("up")).withColumnRenamed("up_conv_id", "parent_conv_id")
    rest = swept.where("heads IS NULL")
    return head.unionByName(first.select(head.columns)).unionByName(rest.select(head.columns))
