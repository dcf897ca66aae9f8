"""Repair the structure of conversations at the least cost.

A conversation should read as an optional system turn and then user and assistant turns in
strict alternation, or be empty. Turns without text or that repeat an earlier one must go.
Edits have costs, and the cheapest list of edits is wanted for every conversation.

What is best depends only on the signature of a conversation: the role and fault of each turn,
one letter each. Conversations share the ends of their signatures, so all signatures are read
from the end as one automaton. Each of its nodes stands for an ending that many have in common.
The cost of repairing it, and the edit to start with, are found once per node and state of the
grammar, for all conversations that end so. Signatures are sorted by their reverse, which
brings equal endings together: a task holds no more than the nodes of one signature.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.session import stored

#: ASCII white space.
BLANKS = " \t\n\x0b\x0c\r"
#: Costs of edits: relabel a turn as user or assistant, delete it, insert an empty one, leave one cut short.
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: The state after each role that may follow: nothing yet, a system, a user or an assistant turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The turn that may be inserted or relabelled into each state.
FREE = {"u": "user", "a": "assistant"}
NAMES = {2: "user", 3: "assistant"}
#: Per state of the grammar: cost up to the end, first edit and state after it.
Node = list[tuple[float, str, int]]


def inspected(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``place``, its ``fault`` and the ``symbol`` of its role and fault.

    Turns go by ``turn`` (NULL first), then role and text. The fault is ``blank``, ``duplicate``
    (role and text seen earlier), ``truncated`` (no closing mark at the end) or NULL, the first
    that applies. A NULL role or text counts as one blank. ``thread`` wraps ``conv_id``, so that
    turns without one form a conversation too. A conversation streams through one task, sorted
    on disk where it is long.
    """
    def known(column: str) -> F.Column:
        return F.coalesce(F.col(column), F.lit(" ")).alias(column)

    turns = conversations.select(F.struct("conv_id").alias("thread"), "turn", known("role"), known("text"))
    in_order = Window.partitionBy("thread").orderBy("turn", "role", "text")
    alike = Window.partitionBy("thread", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    end = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role))
              .otherwise(role))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    before = F.lag("turn").over(in_order)
    return (turns.withColumns({"place": F.row_number().over(in_order), "illegal": ~pair.isin("su", "ua", "au"),
                               "new_turn": F.col("turn").isNotNull() & (before.isNull() | (before != F.col("turn"))),
                               "fault": fault})
            .withColumn("symbol", symbol))


def with_insertions(node: Node) -> Node:
    """``node`` where an inserted turn comes first wherever that is cheaper."""
    for _ in FOLLOWS:
        for state, roles in enumerate(FOLLOWS):
            after = roles.get("u", roles.get("a"))
            node[state] = min(node[state], (node[after][0] + INSERT, "I", after))
    return node


#: Past the last turn a conversation may end if it is empty or an assistant spoke last.
END = with_insertions([(0, "", 0), (float("inf"), "", 1), (float("inf"), "", 2), (0, "", 3)])


def node_before(symbol: str, after: Node) -> Node:
    """The node for an ending with one more turn in front; of equal costs the edit that sorts first."""
    node = []
    for state, roles in enumerate(FOLLOWS):
        options = [(after[state][0] + DELETE, "D", state)]
        if symbol != "d":
            cost = UNFINISHED if symbol.isupper() else 0
            options += [(after[to][0] + cost, "K", to) for role, to in roles.items() if role == symbol.lower()]
            options += [(after[to][0] + cost + REROLE, "R", to) for role, to in roles.items() if role in FREE]
        node.append(min(options))
    return with_insertions(node)


def best_edits(nodes: list[Node]) -> tuple[str, list[dict]]:
    """The edits of one signature, given the nodes of all its endings from the shortest on.

    Also returns the turns of the repaired conversation: the ``place`` each had (None for an
    inserted one) and its new ``role`` (None where it stays).
    """
    audit, turns, place, state = [], [], 0, 0
    while True:
        _, edit, state = nodes[len(nodes) - 1 - place][state]
        if not edit:
            return "".join(audit), turns
        audit.append(edit)
        place += edit != "I"
        if edit != "D":
            turns.append({"place": None if edit == "I" else place, "role": None if edit == "K" else NAMES[state]})


def repairs(signatures: DataFrame) -> DataFrame:
    """``signature, cost, audit, turns`` for every distinct ``signature``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, nodes = "", [END]
        for batch in batches:
            found = []
            for value in batch.column(0).to_pylist():
                del nodes[len(commonprefix([last, value])) + 1:]
                for symbol in value[len(nodes) - 1:]:
                    nodes.append(node_before(symbol, nodes[-1]))
                last = value
                audit, turns = best_edits(nodes)
                found.append({"signature": value[::-1], "cost": nodes[-1][0][0], "audit": audit, "turns": turns})
            if found:
                yield pa.RecordBatch.from_pylist(found, pa.schema([
                    ("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                    ("turns", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))]))

    backwards = signatures.select(F.reverse("signature").alias("backwards")).distinct()
    return (backwards.repartitionByRange("backwards").sortWithinPartitions("backwards")
            .mapInArrow(search, "signature string, cost bigint, audit string, turns array<struct<place: int, role: string>>"))


def repaired(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and the turns of the repaired ones.

    The audit has ``thread``, the counts ``gaps`` (turn numbers left out), ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbours in a forbidden order), the ``cost``
    and the ``audit``: one letter per edit, Keep, Rerole, Delete or Insert. Repaired turns have
    ``thread, step, role, text``. An empty table gives two empty ones.
    """
    turns = stored(inspected(conversations), "conversations")
    symbols = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    threads = turns.groupBy("thread").agg(
        F.array_join(F.transform(symbols, lambda turn: turn["symbol"]), "").alias("signature"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"))
    audits = stored(threads.join(stored(repairs(threads), "conversations"), "signature"), "conversations")
    steps = (audits.select("thread", F.posexplode("turns").alias("step", "new"))
             .select("thread", "step", F.col("new.place").alias("place"), F.col("new.role").alias("new_role")))
    result = (steps.join(turns.select("thread", "place", "role", "text"), ["thread", "place"], "left")
              .select("thread", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return audits.drop("signature", "turns"), result


def thread_digests(turns: DataFrame) -> DataFrame:
    """``thread, sha256`` of the turns as ``role:text`` lines, read in order without holding them all."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thread, sha = None, None
        schema = None
        for batch in batches:
            schema, done = pa.schema([batch.schema.field("thread"), pa.field("sha256", pa.string())]), []
            for own, line in zip(batch.column("thread").to_pylist(), batch.column("line").to_pylist()):
                if sha and own == thread:
                    sha.update(b"\n")
                else:
                    if sha:
                        done.append({"thread": thread, "sha256": sha.hexdigest()})
                    thread, sha = own, hashlib.sha256()
                sha.update(line.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if sha:
            yield pa.RecordBatch.from_pylist([{"thread": thread, "sha256": sha.hexdigest()}], schema)

    lines = turns.select("thread", "step", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("thread").sortWithinPartitions("thread", "step")
            .mapInArrow(digest, f"thread {lines.schema['thread'].dataType.simpleString()}, sha256 string"))
