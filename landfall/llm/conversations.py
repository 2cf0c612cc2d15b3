"""Training conversations from reply trees.

A tree of replies holds one conversation per leaf. Self-joins find the way from every reply to
its root in steps that double, so a thread of n replies takes log n joins. The best-scored
leaves of each tree are chosen, and each chosen path is formatted as one conversation with a
mask over what a model should learn to say. Texts take part only in the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.session import stored

OPEN, CLOSE = "<turn ", "</turn>\n"
#: Strings with a meaning in the format, and how they are written inside texts. A backslash is
#: doubled first, so a single one always marks an escape.
ESCAPES = [("<turn", "<\\turn"), ("</turn", "<\\/turn")]
#: A line break would end a role.
_ROLE_BREAK = ("\n", "<\\n>")


def escaped(text: Column, role: bool = False) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, written in ESCAPES + [_ROLE_BREAK] * role:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column, role: bool = False) -> Column:
    for plain, written in ESCAPES + [_ROLE_BREAK] * role:
        text = F.replace(text, F.lit(written), F.lit(plain))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def _chosen_paths(replies: DataFrame, branches: int) -> DataFrame:
    """(tree, leaf, rank, node, depth): the replies on the best paths, depth 0 at the leaf."""
    links = replies.groupBy("tree", "node").agg(F.min("parent").alias("up"), F.max("score").alias("total"))
    inner = links.select("tree", F.col("up").alias("node")).where("node is not null").distinct()
    steps = [stored(links, "reply-steps")]
    size = steps[0].count()
    # A parent that isn't there makes a root; replies on a circle have none and never end.
    while 1 << len(steps) <= 2 * size and not steps[-1].where("up is not null").isEmpty():
        above = steps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        # Replies that have reached their root stay as they are; only the others take part.
        joined = steps[-1].where("up is not null").join(above, ["tree", "up"], "left")
        joined = joined.select("tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"))
        steps.append(stored(steps[-1].where("up is null").unionByName(joined), "reply-steps"))
    best = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    leaves = steps[-1].where("up is null").join(inner, ["tree", "node"], "left_anti")
    leaves = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    paths = leaves.select("tree", F.col("node").alias("leaf"), "rank", "node", F.lit(0).alias("depth"))
    for k in reversed(range(len(steps))):
        jump = steps[k].where("up is not null").select("tree", "node", "up")
        higher = paths.join(jump, ["tree", "node"]).select("tree", "leaf", "rank", F.col("up").alias("node"), (F.col("depth") + (1 << k)).alias("depth"))
        paths = stored(paths.unionByName(higher), "reply-paths")
    return paths


def formatted_paths(replies: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """(tree, rank, text, loss): the ``branches`` best conversations of every tree.

    ``replies``: tree, node, parent (NULL at a root), role, text, score. A path's score is the
    sum over its replies; ties go to the smallest leaf. ``loss``: (start, length) in characters
    of the texts said by ``learn``.

    NULL roles and texts are empty, a NULL score is 0. Of rows that repeat a node, the one
    with the smallest role and text counts. Rows without tree or node are ignored, as are
    replies whose parents form a circle.
    """
    replies = replies.where("tree is not null and node is not null").withColumn("score", F.coalesce(F.col("score").cast("double"), F.lit(0.0)))
    paths = _chosen_paths(replies.select("tree", "node", "parent", "score"), branches)
    said = replies.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct((-F.col("depth")).alias("place"), "role", "text")
    turns = paths.join(said, ["tree", "node"]).groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    first = F.filter("turns", lambda t, i: (i == 0) | (F.get("turns", i - 1)["place"] != t["place"]))
    written = F.transform(first, lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped(t["role"], role=True), F.lit("\n")).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == learn).alias("learn")
    ))
    turns = turns.select("tree", "rank", written.alias("turns"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss"))

    def add(so_far: Column, t: Column) -> Column:
        start = so_far["at"] + F.length(t["head"])
        span = F.array(F.struct(start.alias("start"), F.length(t["body"]).alias("length")))
        loss = F.when(t["learn"], F.concat(so_far["loss"], span)).otherwise(so_far["loss"])
        return F.struct((start + F.length(t["body"]) + len(CLOSE)).alias("at"), loss.alias("loss"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    return turns.select("tree", "rank", text.alias("text"), F.aggregate("turns", none, add)["loss"].alias("loss"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.filter(F.split(text, CLOSE, -1), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substr(F.substring_index(p, "\n", 1), F.lit(len(OPEN) + 1)), role=True).alias("role"),
        unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
    ))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, joined."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substr(text, s["start"] + 1, s["length"]))), "")
