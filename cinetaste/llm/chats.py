"""Reply trees turned into conversations for training.

Iterated self-joins follow every last reply back to the message that began the tree: each round
doubles the distance that one join covers, so their number follows the logarithm of the longest
branch. The joins carry ids only. Branches are ranked by the mean score of their messages, and
the texts of the chosen ones are put together, marked turn by turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

#: A turn is "### role", a line break, the text and this mark.
END = "</turn>\n"
#: Texts never hold these as they stand: a backslash goes before the last character, one more if there are some.
CONTROLS = [("</turn", ">"), ("###", " ")]
LINKS, TEXTS = ["tree", "id", "parent", "score"], ["tree", "id", "role", "text"]


def escaped(text: Column) -> Column:
    for start, last in CONTROLS:
        text = F.regexp_replace(text, rf"({start}\\*){last}", rf"$1\\{last}")
    return text


def unescaped(text: Column) -> Column:
    for start, last in CONTROLS:
        text = F.regexp_replace(text, rf"({start}\\*)\\{last}", rf"$1{last}")
    return text


def branches(links: DataFrame, keep: int | None = None) -> DataFrame:
    """``tree, leaf, score, ids``: the ``keep`` best branches of every tree, ids from its root on.

    ``links`` has the columns ``tree, id, parent, score``. A message that nothing replies to ends a
    branch. One whose parent is null or missing begins it. Null scores don't count in the mean;
    equal means rank by the last id. Replies in a circle raise an error.
    """
    ids = links.groupBy("tree", "id").agg(F.min("parent").alias("parent"), F.avg("score").alias("score"))
    reply, up = ids.select("tree", "id", "parent", F.lit(True).alias("is_reply")).alias("reply"), ids.alias("up")
    steps = written(up.join(reply, F.expr("up.tree <=> reply.tree and up.id = reply.parent"), "left").select(
        "up.tree", F.col("reply.id").alias("node"), F.col("up.id").alias("up"), "up.score", "is_reply"), "steps")
    jumps, messages = [steps.where("is_reply").drop("is_reply")], steps.count()
    while not jumps[-1].isEmpty():
        if 1 << len(jumps) > 2 * messages:
            raise ValueError("replies run in a circle")
        jumps.append(written(_onward(jumps[-1].alias("a"), jumps[-1].alias("b"), "a.node"), "steps"))
    found = [steps.where("is_reply is null").select("tree", F.col("up").alias("leaf"), "up", "score", F.lit(0).alias("far"))]
    for i, jump in enumerate(jumps[:-1]):
        so_far = reduce(DataFrame.unionByName, found)
        found.append(written(_onward(so_far.alias("a"), jump.alias("b"), "a.leaf", (F.col("a.far") + (1 << i)).alias("far")), "steps"))
    whole = reduce(DataFrame.unionByName, found).groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"), F.sort_array(F.collect_list(F.struct("far", "up")), asc=False)["up"].alias("ids"))
    if keep is None:
        return whole
    best = Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), "leaf")
    return whole.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep).drop("place")


def _onward(a: DataFrame, b: DataFrame, *kept: str | Column) -> DataFrame:
    """Both steps in one: from where ``a`` starts to where ``b`` leads from its end."""
    return a.join(b, F.expr("a.tree <=> b.tree and a.up = b.node")).select("a.tree", *kept, "b.up", "b.score")


def conversations(links: DataFrame, texts: DataFrame, keep: int | None = 1, learned: str = "assistant",
                  gathered: int = 200) -> DataFrame:
    """``tree, leaf, score, chat, loss``: each chosen branch as one text, and the spans to learn.

    ``links`` is as in ``branches``; ``texts`` has ``tree, id, role, text``. One table with all columns
    can serve as both. ``loss`` lists start and length, in code points, of the texts by ``learned``.

    * null texts and roles are empty; null trees and ids are values like others, but nothing replies to a null id;
    * rows with the same id, repeated rows too, follow one another by role and text;
    * an empty table gives an empty result; a conversation must fit into one row.

    The texts of a tree of up to ``gathered`` messages travel once, together. Those of larger trees
    meet each branch that they belong to, so that no task holds such a tree.
    """
    chosen = written(branches(links.select(*LINKS), keep), "branches")
    texts = texts.select("tree", "id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    large = written(texts.groupBy("tree").count().where(F.col("count") > gathered).select("tree"), "large-trees")

    def of(df: DataFrame, how: str) -> DataFrame:
        return df.alias("d").join(large.alias("l"), F.expr("d.tree <=> l.tree"), how)

    trees = of(texts, "left_anti").groupBy("tree").agg(F.sort_array(F.collect_list(F.struct("id", "role", "text"))).alias("all"))
    small = chosen.alias("c").join(trees.alias("t"), F.expr("c.tree <=> t.tree")).select(
        "c.*", F.flatten(F.transform("c.ids", lambda i: F.filter("t.all", lambda m: m["id"].eqNullSafe(i)))).alias("turns"))
    placed = of(chosen, "left_semi").select("tree", "leaf", "score", F.posexplode("ids").alias("at", "id"))
    spread = placed.alias("p").join(texts.alias("t"), F.expr("p.tree <=> t.tree and p.id <=> t.id")).groupBy(
        "p.tree", "leaf", "score").agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns"))
    pair = "transform(turns, t -> struct(t.role, t.text)) as turns"
    both = small.selectExpr("tree", "leaf", "score", pair).unionByName(spread.selectExpr("tree", "leaf", "score", pair))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("### "), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("text"),
        (t["role"] == learned).alias("learned")))
    # Unpacking a list of one keeps the parts from being built again for each of the two columns.
    marked = both.select("tree", "leaf", "score", F.explode(F.array(parts)).alias("parts"))
    return marked.select("tree", "leaf", "score", F.array_join(F.transform(
        "parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("chat"), _spans(F.col("parts")).alias("loss"))


def _spans(parts: Column) -> Column:
    """Start and length of every text to learn."""
    none = F.array().cast("array<struct<start:int,length:int>>")

    def add(done: Column, p: Column) -> Column:
        start, length = done["end"] + F.length(p["head"]), F.length(p["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("end"),
                        F.when(p["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda done: done["spans"])


def turns(chat: Column) -> Column:
    """Role and text of every turn of a formatted conversation."""
    pieces = F.split(chat, END)
    first = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(first, lambda p: F.struct(
        F.url_decode(F.substring_index(F.substr(p, F.lit(5)), "\n", 1)).alias("role"),
        unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def learned_text(chat: Column, loss: Column) -> Column:
    """All text under the spans to learn, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substr(chat, s["start"] + 1, s["length"]))), "")


def turn_links(rows: DataFrame) -> DataFrame:
    """Links of plain conversations with ``tree`` and ``id``: every turn replies to the one before it."""
    before = F.lag("id").over(Window.partitionBy("tree").orderBy("id"))
    return rows.select("tree", "id").distinct().select("tree", "id", before.alias("parent"), F.lit(None).cast("double").alias("score"))
