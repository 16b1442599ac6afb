"""Chat training texts from reply trees: pick the best-scored branches and format each as one conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxonspark.session import materialize, remove_own_outputs

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that a chat model's tokenizer may read as commands. None of them is left whole inside a text.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: Marks what escaping has changed.
ESCAPE = "␛"


def escape(text: Column) -> Column:
    """Break up control strings; ``unescape`` gives back the text exactly."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "0"))
    for c in CONTROLS:
        text = F.replace(text, F.lit(c), F.lit(f"{c[0]}{ESCAPE}1{c[1:]}"))
    return text


def unescape(text: Column) -> Column:
    for mark, was in (("2", "\n"), ("1", ""), ("0", ESCAPE)):
        text = F.replace(text, F.lit(ESCAPE + mark), F.lit(was))
    return text


def replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as reply trees of one branch each.

    Rows with the same turn follow each other by role and text, and those without a turn come last.
    Repeated rows are turns of their own, and rows without a ``conv_id`` are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    number = F.row_number().over(order).cast("long")
    found = conversations.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return found.select("tree_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the ``branches`` best root-to-leaf paths of each tree: ``tree_id, branch, above, role, text``.

    ``messages`` needs ``tree_id, message_id`` (unique together), ``parent_id, role, text, score``. A
    message without a stored parent is a root. Branches rank by their summed score (null: 0), then
    their length, then the smaller leaf id; ``branch`` counts from 1, and ``above`` is the number of
    messages from this one down to the leaf. Messages whose parents run in a circle have no root and are left out.

    Each self-join doubles the steps that a link covers, so the number of joins is the logarithm of the
    deepest tree's depth, and a path is put together from those links without carrying lists of ids.
    Messages with a null ``tree_id`` are one tree.
    """
    spark = messages.sparkSession
    # A null within a struct equals another in joins.
    messages = messages.withColumn("tree_id", F.struct(F.col("tree_id").alias("id")))
    made: list[str] = []
    nodes = messages.select("tree_id", F.col("message_id").alias("node"), "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    stored = nodes.select("tree_id", F.col("node").alias("parent_id"), F.col("node").alias("up"))
    first = nodes.join(stored, ["tree_id", "parent_id"], "left")
    first = materialize(first.select("tree_id", "node", "up", "total", F.lit(1).cast("long").alias("steps")), "replies", made)
    count = first.count()
    leaves = first.join(first.select("tree_id", F.col("up").alias("node")), ["tree_id", "node"], "left_anti").select("tree_id", "node")
    # A message whose sums reach its root is finished; only the others are joined again.
    finished, links = first.where("up is null"), [first.where("up is not null")]
    while 2 ** (len(links) - 1) <= count and not links[-1].isEmpty():
        known = finished.unionAll(links[-1])
        higher = known.select("tree_id", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("total2"), F.col("steps").alias("steps2"))
        total, steps = (F.col(c) + F.col(f"{c}2") for c in ("total", "steps"))
        joined = links[-1].join(higher, ["tree_id", "up"]).select("tree_id", "node", F.col("up2").alias("up"), total.alias("total"), steps.alias("steps"))
        joined = materialize(joined, "replies", made)
        finished = finished.unionAll(joined.where("up is null"))
        links.append(joined.where("up is not null"))

    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("total"), F.desc("steps"), "node"))
    ends = finished.join(leaves, ["tree_id", "node"])
    path = ends.withColumn("branch", rank).where(F.col("branch") <= branches)
    path = path.select("tree_id", "branch", "node", F.lit(1).cast("long").alias("above"))
    for k in reversed(range(len(links))):
        higher = path.join(links[k].select("tree_id", "node", "up"), ["tree_id", "node"])
        # Stored each time, as a plan that holds the one before it twice would double with every step.
        path = materialize(path.unionAll(higher.select("tree_id", "branch", F.col("up").alias("node"), F.col("above") + 2**k)), "replies", made)
    texts = messages.select("tree_id", F.col("message_id").alias("node"), "role", "text")
    out = materialize(path.join(texts, ["tree_id", "node"]).select(F.col("tree_id.id").alias("tree_id"), "branch", "above", "role", "text"), "branches")
    remove_own_outputs(spark, made)
    return out


def format_branches(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One training text per chosen branch: ``tree_id, branch, text, loss_spans``.

    Each turn reads ``<|im_start|>role``, a line feed, the escaped text, ``<|im_end|>`` and a line
    feed. ``loss_spans`` holds ``start, length`` in code points of each text said by ``learn_from``,
    the only parts that a model learns to write. Null roles and texts count as empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ESCAPE + "2"))
    turns = best_branches(messages, branches).select(
        "tree_id", "branch", "above", (F.coalesce("role", F.lit("")) == learn_from).alias("learn"), role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("said")
    )
    turn = F.concat(F.lit(START), "role", F.lit("\n"), "said", F.lit(END + "\n"))
    size = F.length("role") + F.length("said") + len(START) + len(END) + 2
    before = Window.partitionBy("tree_id", "branch").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(size).over(before) - size + F.length("role") + len(START) + 1
    spans = turns.select("tree_id", "branch", F.struct((-F.col("above")).alias("at"), turn.alias("turn"), start.alias("start"), F.length("said").cast("long").alias("length"), "learn").alias("t"))
    whole = spans.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    learned = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return whole.select("tree_id", "branch", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("text"), learned.alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``: what ``format_branches`` was given."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda t: t != "")

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        said = F.substr(turn, F.length(role) + 2)
        return F.struct(unescape(F.substr(role, F.lit(len(START) + 1))).alias("role"), unescape(said).alias("text"))

    return F.transform(turns, read)


def learned_text(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, read back from their texts, to compare with what went in."""
    turns = read_turns(F.col("text"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = learned_text(F.col("text"), F.col("loss_spans"))
    return formatted.select(
        F.col("tree_id").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
