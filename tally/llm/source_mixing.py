"""Mix a corpus to target weights over a tree of domains, languages and sources.

A token budget is handed down the tree. Siblings share it by their weights; what one of them cannot
fill even with the allowed number of epochs goes to the others, and only what a whole subtree cannot
fill goes to its parent's siblings. Each leaf then takes whole epochs of its documents and the
beginning of one more, in an order drawn from a seed.

Everything runs as DataFrame operations. Only counts per leaf are joined to the documents; texts are
not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.llm.text_columns import column

# Ranges of the seeded order that are summed before any row is ranked.
RANGES = 4096


def token_count(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _allot(leaves: DataFrame, depth: int, weights: list[Column]) -> DataFrame:
    """Add the budget of each leaf, starting from the column ``b0`` of the root."""
    for d in range(depth):
        parent = [f"l{i}" for i in range(d)]
        node = [*parent, f"l{d}"]
        fill = F.col("room") / F.col("weight")
        order = Window.partitionBy(*parent).orderBy(fill, f"l{d}")
        before = F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (
            leaves.groupBy(*node)
            .agg(F.sum("capacity").alias("room"), F.first(f"b{d}").alias("budget"))
            .withColumn("weight", weights[d])
            .withColumn("rate", (F.col("budget") - F.coalesce(before, F.lit(0))) / left)
            .withColumn("rate", F.max("rate").over(Window.partitionBy(*parent)))
            .select(*node, F.least("room", F.col("weight") * F.col("rate")).alias(f"b{d + 1}"))
        )
        leaves = leaves.join(nodes, node)
    return leaves


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str | None, float]],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them, with their ``levels`` and an ``epoch`` (0, 1...).

    ``levels`` name the tree's levels from the top and say how to read them from a document; NULL
    counts as "unknown". ``weights`` give each level's values their share among siblings; those
    not listed have the weight of None, or 1. A weight of 0 leaves that subtree out. The budget is ``budget_share`` times the corpus'
    tokens, or all that ``max_epochs`` passes can give if that is less. A leaf's last epoch stops
    before the document that would exceed its budget, so a leaf falls short by less than one
    document. Order depends on seed and id only; rows with equal ids are taken together. Documents
    without tokens (NULL or empty text) follow their leaf's epochs. Columns of ``docs`` named like a
    level or "epoch" are replaced.
    """
    names = list(levels)
    path = {f"l{i}": F.coalesce(column.cast("string"), F.lit("unknown")) for i, column in enumerate(levels.values())}
    keys = list(path)

    def weight(i: int) -> Column:
        listed = dict(weights.get(names[i], {}))
        out = F.lit(float(listed.pop(None, 1.0)))
        for value, share in listed.items():
            out = F.when(F.col(f"l{i}") == value, F.lit(float(share))).otherwise(out)
        return out

    share = [weight(i) for i in range(len(names))]
    allowed = F.lit(True)
    for s in share:
        allowed = allowed & (s > 0)
    counted = stored(docs.select(F.col(id_column).alias("id"), token_count(F.col(text_column)).alias("tokens"), *[c.alias(k) for k, c in path.items()]), "token_counts")
    leaves = counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens").alias("total"), F.sum(F.when(allowed, F.col("tokens"))).alias("usable")).first()
    root = min(budget_share * (total.total or 0), max_epochs * (total.usable or 0))
    leaves = leaves.where(allowed).withColumn("capacity", F.col("tokens") * max_epochs).withColumn("b0", F.lit(float(root)))
    budget = F.col(f"b{len(names)}")
    full = F.when(F.col("tokens") > 0, F.floor(budget / F.col("tokens") + 1e-9)).otherwise(F.lit(0))
    plan = _allot(leaves, len(names), share).withColumn("full", full.cast("int"))
    plan = stored(plan.select(*keys, "full", (budget - F.col("full") * F.col("tokens")).alias("rest")), "source_budgets")

    order = F.xxhash64(F.lit(seed), "full", "id")
    ranked = counted.join(plan, keys).where("rest > 0").select(*keys, "rest", "tokens", order.alias("place"))
    ranked = ranked.withColumn("range", F.floor(F.col("place") / (2**64 / RANGES)))
    ranges = ranked.groupBy(*keys, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("range"))
    ranges = ranges.withColumn("so_far", so_far).where("so_far > rest").groupBy(*keys).agg(
        F.min_by(F.struct("range", (F.col("so_far") - F.col("tokens")).alias("before")), "range").alias("last")
    )
    last = ranked.join(ranges.select(*keys, "last.*"), [*keys, "range"])
    inside = F.col("before") + F.sum("tokens").over(Window.partitionBy(*keys).orderBy("place"))
    stops = last.withColumn("so_far", inside).where("so_far > rest").groupBy(*keys).agg(F.min("place").alias("stop"))
    plan = plan.join(stops, keys, "left")

    partial = (F.col("rest") > 0) & (F.col("stop").isNull() | (F.xxhash64(F.lit(seed), F.col("full"), F.col("_id")) < F.col("stop")))
    copies = F.col("full") + partial.cast("int")
    others = [c for c in docs.columns if c not in {*names, "epoch"}]
    document = F.struct(*[column(c) for c in others]).alias("_document")
    taken = docs.select(document, column(id_column).alias("_id"), *[c.alias(f"_{k}") for k, c in path.items()])
    plan = plan.withColumnsRenamed({k: f"_{k}" for k in keys})
    return (
        taken.join(plan, [f"_{k}" for k in keys])
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select("_document.*", *[F.col(f"_l{i}").alias(n) for i, n in enumerate(names)], F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("epoch"))
    )
