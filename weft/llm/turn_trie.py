"""The tree of prefixes that conversations share, with totals of every subtree.

Every distinct sequence of first turns is a node, so turns that many conversations
begin with are stored once. Totals over subtrees come from parallel tree
contraction: each round removes half of every unary chain by linking its nodes'
only children to their grandparents, then all leaves by adding them up to their
parents. After a number of rounds that grows with the logarithm of the longest
conversation only the root is left, and the chain nodes are put back in reverse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.digests import run_digests
from weft.session import fresh_dir, ship_package

#: Conversations whose ids are put in order together before a node's ids are hashed.
ID_BLOCK = 4096


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn the 128-bit key of the turns up to it, and that of those before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(text, F.lit("second"), role).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    sofar = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = said.withColumn("depth", F.row_number().over(order).cast("long"))
    own = own.withColumn("x", F.xxhash64("depth", "x")).withColumn("y", F.xxhash64("y", "depth"))
    keyed = own.withColumn("a", F.bit_xor("x").over(sofar)).withColumn("b", F.bit_xor("y").over(sofar)).withColumn("ends", F.lead("depth").over(order).isNull())
    return keyed.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "words", "ends")


def subtree_totals(nodes: DataFrame, values: list[str], folder: str) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over the node and all below it.

    ``nodes`` has ``id`` and ``parent``, structs with a ``depth`` that is larger
    below, and numbers that are not null. The root's parent is null. Tables of
    the rounds are written below ``folder``.
    """
    spark = nodes.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def added(*columns: str) -> list[Column]:
        return [sum((F.coalesce(f"{c}_{v}", F.lit(0)) for c in columns[1:]), F.col(f"{columns[0]}_{v}")).alias(f"{columns[0]}_{v}") for v in values]

    # own: what a node has gathered; via: what removed nodes above it add on the way to its parent
    tree = nodes.select("id", "parent", *(F.col(v).cast("long").alias(f"own_{v}") for v in values), *(F.lit(0).cast("long").alias(f"via_{v}") for v in values))
    bits = max(1, int(nodes.agg(F.max("id.depth")).first()[0] or 0).bit_length())
    done, chains, n = [], [], 0
    while True:
        kids = tree.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"), F.max("id").alias("kid"), *(F.max(f"via_{v}").alias(f"kid_{v}") for v in values))
        tree = stored(tree.join(kids, "id", "left"), f"tree{n}")
        if tree.where("kids is not null").isEmpty():
            done.append(tree)
            break
        # a node leaves a chain only if its parent's depth keeps the parent in
        odd = [F.shiftright(F.col(f"{c}.depth"), n % bits).bitwiseAND(1) for c in ("id", "parent")]
        leaves_chain = F.coalesce((F.col("kids") == 1) & (odd[0] == 1) & (odd[1] == 0), F.lit(False))
        links = tree.where(leaves_chain)
        chains.append(links.select("id", "kid", *added("own", "kid")))
        lifted = links.select(F.col("kid").alias("id"), F.col("parent").alias("above"), *((F.col(f"own_{v}") + F.col(f"via_{v}")).alias(f"up_{v}") for v in values))
        rest = tree.where(~leaves_chain).join(lifted, "id", "left")
        linked = F.col("above").isNotNull()
        rest = stored(
            rest.select("id", F.coalesce("above", "parent").alias("parent"), (F.col("kids").isNull() & ~linked & F.col("parent").isNotNull()).alias("leaf"), *(f"own_{v}" for v in values), *added("via", "up")),
            f"rest{n}",
        )
        leaves = rest.where("leaf")
        done.append(leaves)
        sums = leaves.groupBy(F.col("parent").alias("id")).agg(*(F.sum(F.col(f"own_{v}") + F.col(f"via_{v}")).alias(f"sum_{v}") for v in values))
        tree = rest.where("not leaf").join(sums, "id", "left").select("id", "parent", *added("own", "sum"), *(f"via_{v}" for v in values))
        n += 1

    totals = [F.col(f"own_{v}").alias(v) for v in values]
    known = done[0].select("id", *totals)
    for part in done[1:]:
        known = known.union(part.select("id", *totals))
    for number, links in reversed(list(enumerate(chains))):
        below = known.select(F.col("id").alias("kid"), *values)
        back = links.join(below, "kid").select("id", *((F.col(f"own_{v}") + F.col(v)).alias(v) for v in values))
        known = known.union(stored(back, f"back{number}"))
    return known


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns go by ``turn``, nulls first,
    and null roles and texts are empty. ``conversations`` has each conv_id once,
    also those without turns; a null conv_id takes no part. Other columns are
    ignored. A node is named by its smallest member (conv_id) and its depth.
    Returns also parent_conv_id, n_convs (members), n_children, n_leaves,
    saved_tokens (words that need not be stored again, in the subtree) and
    ends_sha256, a digest of the ids of the conversations that end at the node.
    Without conversations there are no rows.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "prefixes")
    zero = F.lit(0).cast("long")
    start = conversations.select("conv_id").where("conv_id is not null")
    start = start.join(turns.select("conv_id").distinct().withColumn("spoke", F.lit(True)), "conv_id", "left")
    start = start.select("conv_id", *(zero.alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "words")), F.col("spoke").isNull().alias("ends"))
    _prefixes(turns.where("conv_id is not null")).union(start).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    key = ["depth", "a", "b"]
    members.groupBy(key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"), F.first("words").alias("words")).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    parents = named.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))

    def node(conv: str, depth: Column) -> Column:
        return F.struct(F.col(conv).alias("conv"), depth.alias("depth"))

    linked = named.join(parents, ["depth", "up_a", "up_b"], "left").withColumn("id", node("conv_id", F.col("depth")))
    linked.withColumn("parent", F.when(F.col("depth") > 0, node("parent_conv_id", F.col("depth") - 1))).write.parquet(f"{folder}/linked")
    nodes = spark.read.parquet(f"{folder}/linked")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "id", "left").fillna(0, ["n_children"])
    weights = nodes.select("id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(weights, ["n_leaves", "saved_tokens"], f"{folder}/rounds")

    # ids are put together in blocks first, so a node where many conversations end is a few rows
    ends = members.where("ends").groupBy(*key, F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
    blocks = ends.agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    digests = run_digests(blocks.repartition(*key).sortWithinPartitions(*key, "block"), key, "ids", ",")
    return (
        nodes.join(totals, "id")
        .join(digests, key, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
