"""Recover the speakers of transcripts and render their turns in one form.

A hidden Markov model runs over a conversation's lines: its states are the
roles, and each line shows a speaker marker (or none), whether it asks a question
and how long it is. The most likely roles are found by Viterbi's algorithm. A text
that holds several speakers is first cut into their turns.

A conversation is worked through in parts of bounded length. Each part is first
summed up by the best score between every role before it and every role at its
end; once those are chained, each part knows the roles at its borders and finds
its own. The result is that of one pass over the whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.groups import whole_groups
from linkrank.session import work_dir

ROLES = ("system", "user", "assistant")

#: Words that name a speaker, by role.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "prompter"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "gpt", "model"),
}

#: A speaker's name, perhaps in brackets, and a colon or closing bracket.
NAMED = r"(?:<\|?|\[)?({})(?:\|?>|\])?\s*(?::|(?<=[>\]]))".format("|".join(re.escape(m) for ms in MARKERS.values() for m in ms))

#: A speaker named at the start of a text, perhaps after signs, and the end of a line before one named on the next.
MARKED, NEXT = rf"(?i)\A[\s#>*]*{NAMED}[\s*]*", rf"(?i)\n(?=[ \t#>*]*{NAMED})"

#: Turn numbers in one part of a conversation.
PART = 512


def marker(role: Column, text: Column) -> Column:
    """Number of the role that a turn's declared speaker or its first line names, from 1; 0 for none."""
    name = F.lower(F.trim(F.coalesce(role, F.lit(""))))
    inline = F.lower(F.regexp_extract(F.coalesce(text, F.lit("")), MARKED, 1))

    def number(word: Column) -> Column:
        found = F.lit(0)
        for i, own in enumerate(ROLES):
            found = F.when(word.isin(*MARKERS[own]), i + 1).otherwise(found)
        return found

    return F.when(number(name) > 0, number(name)).otherwise(number(inline))


def segments(role: Column, text: Column) -> Column:
    """The text cut before each line that names a speaker; in one piece where its speaker is declared."""
    cut = F.filter(F.transform(F.split(text, NEXT), lambda part: F.rtrim(part, F.lit(" \t\r\n"))), lambda part: part != "")
    return F.when((marker(role, F.lit("")) == 0) & (F.size(cut) > 1), cut).otherwise(F.array(text))


def style(text: Column) -> Column:
    """Whether the text ends in a question (0 or 4) and which of four lengths it has."""
    length = F.coalesce(F.length(text), F.lit(0))
    size = F.when(length < 80, 0).when(length < 240, 1).when(length < 800, 2).otherwise(3)
    return size + F.when(text.rlike(r"\?\s*\z"), 4).otherwise(0)


@dataclass
class RoleModel:
    """Log scores of a hidden Markov model over ``ROLES``."""

    steps: np.ndarray  # role before (the last row: the start of a conversation), role
    signs: np.ndarray  # marker * 8 + style, role

    def summary(self, seen: np.ndarray) -> np.ndarray:
        """Best score of a part between every role before it and every role at its end."""
        best = self.steps + self.signs[seen[0]]
        for sign in seen[1:]:
            best = (best[:, :, None] + self.steps[:-1]).max(1) + self.signs[sign]
        return best

    def roles(self, seen: np.ndarray, before: int, last: int) -> np.ndarray:
        """The best roles of a part whose borders are known."""
        best, back = self.steps[before] + self.signs[seen[0]], np.zeros((len(seen), len(ROLES)), np.int8)
        for t, sign in enumerate(seen[1:], 1):
            paths = best[:, None] + self.steps[:-1]
            back[t] = paths.argmax(0)
            best = paths.max(0) + self.signs[sign]
        found = np.full(len(seen), last)
        for t in range(len(seen) - 1, 0, -1):
            found[t - 1] = back[t, found[t]]
        return found

    def borders(self, summaries: np.ndarray) -> tuple[list[int], list[int]]:
        """For consecutive parts of one conversation, the role before each and the role at its end."""
        best, back = summaries[0][-1], []
        for part in summaries[1:]:
            paths = best[:, None] + part[:-1]
            back.append(paths.argmax(0))
            best = paths.max(0)
        last = [int(best.argmax())]
        for pointer in reversed(back):
            last.append(int(pointer[last[-1]]))
        last.reverse()
        return [len(ROLES), *last[:-1]], last


def train(turns: DataFrame, unmarked: float = 0.1, wrong: float = 0.01) -> RoleModel:
    """Count over all marked turns which role follows which and how each role writes.

    ``unmarked`` and ``wrong`` are how often a marker is taken to be missing or
    mistaken. Counts start from a few imagined ones, in which user and assistant
    take turns, so that an input without markers works too."""
    order = Window.partitionBy("key").orderBy("turn", "tie")
    rows = turns.withColumn("last", F.lag("marker").over(order)).groupBy("last", "marker", "style", (F.col("part") == 0).alias("first")).count()
    steps = np.array([[0.1, 2, 0.2], [0.1, 0.2, 2], [0.1, 2, 0.2], [0.7, 2, 0.1]])
    styles = np.ones((8, len(ROLES)))
    for row in rows.where("marker > 0").collect():
        styles[row["style"], row["marker"] - 1] += row["count"]
        before = row["last"] if row["last"] is not None else len(ROLES) + 1 if row["first"] else 0
        if before:
            steps[before - 1, row["marker"] - 1] += row["count"]
    marks = np.full((len(ROLES) + 1, len(ROLES)), wrong / (len(ROLES) - 1))
    marks[0], marks[1:][np.eye(len(ROLES), dtype=bool)] = unmarked, 1 - unmarked - wrong
    signs = np.log(marks)[:, None] + np.log(styles / styles.sum(0))
    return RoleModel(np.log(steps / steps.sum(1, keepdims=True)), signs.reshape(-1, len(ROLES)))


def groups_of(table: pa.Table, key: str) -> Iterator[pa.Table]:
    """The table cut where its sorted ``key`` changes."""
    keys = table[key].to_numpy()
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (table.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False))


def rendered_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, turn, role, rendered, segment``: each turn's recovered role and its text in canonical form.

    Turns follow each other by their number, null ones first, and by text where
    numbers are equal. The declared ``role`` and a speaker marker at the start of
    the text are evidence for a turn's role; either may be missing or unknown.
    Where no known role is declared, each line that begins with a speaker marker
    starts a turn of its own; ``segment`` numbers the turns of one text from 0.
    Repeated rows count once. A null text is rendered as an empty one. An empty
    table gives an empty result; other columns are ignored."""
    work_dir(turns.sparkSession)
    names = {"conv_id": conv_id, "turn": turn, "role": role, "text": text}
    rows = turns.select(*[F.col(own).alias(name) for name, own in names.items()]).distinct()
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(0)).cast("long")
    rows = rows.withColumn("part", part).withColumn("key", F.xxhash64("conv_id", "part")).withColumn("tie", F.xxhash64("text", "role"))
    rows = rows.select("*", F.posexplode(segments(F.col("role"), F.col("text"))).alias("segment", "own")).withColumn("text", F.col("own")).drop("own")
    rows = rows.withColumn("tie", F.struct("tie", "segment"))
    rows = rows.withColumn("marker", marker(F.col("role"), F.col("text"))).withColumn("style", style(F.coalesce("text", F.lit("")))).checkpoint()
    model = train(rows)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            parts = list(groups_of(table, "key"))
            scores = [model.summary(p["seen"].to_numpy()).ravel().tolist() for p in parts]
            first = pa.concat_tables(p.slice(0, 1) for p in parts)
            yield from first.select(["conv", "part", "key"]).append_column("scores", pa.array(scores, pa.list_(pa.float64()))).to_batches()

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv"):
            for own in groups_of(table, "conv"):
                before, last = model.borders(np.array(own["scores"].to_pylist()).reshape(len(own), len(ROLES) + 1, len(ROLES)))
                yield pa.RecordBatch.from_arrays([own["key"].combine_chunks(), pa.array(before), pa.array(last)], ["key", "before", "last"])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 2000):
            found = [model.roles(p["seen"].to_numpy(), p["before"][0].as_py(), p["last"][0].as_py()) for p in groups_of(table, "key")]
            yield from table.select(["conv_id", "turn", "segment", "text"]).append_column("state", pa.array(np.concatenate(found))).to_batches()

    seen = (F.col("marker") * 8 + F.col("style")).cast("int").alias("seen")
    signs = rows.select(F.xxhash64("conv_id").alias("conv"), "part", "key", "turn", "tie", seen)
    signs = signs.repartition("key").sortWithinPartitions("key", "turn", "tie").drop("turn", "tie")
    parts = signs.mapInArrow(summaries, "conv long, part long, key long, scores array<double>")
    known = parts.repartition("conv").sortWithinPartitions("conv", "part").mapInArrow(borders, "key long, before long, last long").checkpoint()
    kinds = dict(rows.dtypes)
    full = rows.join(known, "key").select("key", "turn", "tie", "segment", "conv_id", "text", seen, "before", "last")
    found = full.repartition("key").sortWithinPartitions("key", "turn", "tie").mapInArrow(
        decoded, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, segment int, text {kinds['text']}, state long"
    )
    name = F.element_at(F.array(*[F.lit(r) for r in ROLES]), (F.col("state") + 1).cast("int"))
    body = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), MARKED, ""))
    rendered = F.concat(F.lit("<|"), name, F.lit("|>\n"), body, F.lit("\n<|end|>")).alias("rendered")
    return found.select("conv_id", "turn", name.alias("role"), rendered, "segment")
