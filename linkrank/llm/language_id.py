"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads a text's bytes in stretches, forwards and backwards, and gives
every position a probability for each language. The average over all positions
of the text decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.words import WORD_BYTES

#: Bytes read in one stretch, and stretches read at once.
STRETCH, AT_ONCE = 48, 2048
SPACE = 0x20
#: Turns everything but letters (a-z and non-ASCII) into spaces.
LETTERS = bytes(i if WORD_BYTES[i] and not 0x30 <= i < 0x3A else SPACE for i in range(256))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Gated recurrent units for both directions (first axis) and a softmax over ``languages``.

    The last axis of all states is the stretch, so that each step works on long runs of memory."""

    languages: list[str]
    inputs: np.ndarray  # direction, gates, byte
    hidden: np.ndarray  # direction, gates, unit
    bias: np.ndarray  # direction, unit, 1: of the candidate's recurrent part
    output: np.ndarray  # language, units of both directions and a constant

    def forward(self, codes: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States (direction, position, unit, stretch) for ``codes`` (position, stretch); fills ``kept`` for training."""
        size = self.hidden.shape[2]
        state = np.zeros((2, size, codes.shape[1]), np.float32)
        states = np.empty((2, len(codes), size, codes.shape[1]), np.float32)
        for t in range(len(codes)):
            seen = np.stack([self.inputs[0].take(codes[t], 1), self.inputs[1].take(codes[-1 - t], 1)])
            passed = self.hidden @ state
            gates = sigmoid(seen[:, : 2 * size] + passed[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            recurrent = passed[:, 2 * size :] + self.bias
            candidate = np.tanh(seen[:, 2 * size :] + reset * recurrent)
            if kept is not None:
                kept.append((state, update, reset, recurrent, candidate))
            state = candidate + update * (state - candidate)
            states[:, t] = state
        return states

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Position, language, stretch."""
        size = states.shape[2]
        scores = self.output[:, :size] @ states[0] + self.output[:, size:-1] @ states[1][::-1] + self.output[:, -1:]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def gradients(self, codes: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Slopes of the log loss at all letters, by backpropagation through time."""
        kept: list = []
        states = self.forward(codes, kept)
        size, letters = states.shape[2], (codes != SPACE)[:, None]
        error = self.probabilities(states)
        error[:, wanted, np.arange(codes.shape[1])] -= 1
        error = (error * letters / max(letters.sum(), 1)).astype(np.float32)
        over = ([0, 2], [0, 2])
        parts = [np.tensordot(error, states[0], over), np.tensordot(error, states[1][::-1], over), error.sum((0, 2))[:, None]]
        arriving = np.stack([self.output[:, :size].T @ error, (self.output[:, size:-1].T @ error)[::-1]])
        inputs, hidden, bias = (np.zeros_like(w) for w in (self.inputs, self.hidden, self.bias))
        marks, flow = np.eye(256, dtype=np.float32)[codes], np.zeros_like(kept[0][0])
        for t in reversed(range(len(codes))):
            state, update, reset, recurrent, candidate = kept[t]
            flow = flow + arriving[:, t]
            to_candidate = flow * (1 - update) * (1 - candidate**2)
            to_update = flow * (state - candidate) * update * (1 - update)
            to_reset = to_candidate * recurrent * reset * (1 - reset)
            seen = np.concatenate([to_update, to_reset, to_candidate], 1)
            passed = np.concatenate([to_update, to_reset, to_candidate * reset], 1)
            inputs += np.stack([seen[0] @ marks[t], seen[1] @ marks[-1 - t]])
            hidden += passed @ state.transpose(0, 2, 1)
            bias += (to_candidate * reset).sum(2, keepdims=True)
            flow = flow * update + self.hidden.transpose(0, 2, 1) @ passed
        return [inputs, hidden, bias, np.concatenate(parts, 1)]

    def votes(self, texts: Iterator[bytes | None]) -> np.ndarray:
        """Average probability of each language over each text's letters; zeros for a text without any."""
        texts, held, owners = list(texts), [], []
        total_rows, letter_rows = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))

        def read() -> None:
            codes = np.frombuffer(b"".join(held), np.uint8).reshape(-1, STRETCH).T.copy()
            mask = codes != SPACE
            sums = np.einsum("tln,tn->nl", self.probabilities(self.forward(codes)), mask)
            np.add.at(total_rows, owners, sums)
            np.add.at(letter_rows, owners, mask.sum(0))

        for number, text in enumerate(texts):
            for part in stretches(text or b""):
                held.append(part)
                owners.append(number)
                if len(held) == AT_ONCE:
                    read()
                    held, owners = [], []
        if held:
            read()
        return total_rows / np.maximum(letter_rows, 1)[:, None]


def stretches(text: bytes) -> Iterator[bytes]:
    """Lower-cased text cut into stretches of ``STRETCH`` bytes, with one space for anything between letters."""
    text = b" ".join(text.translate(LETTERS).split())
    for at in range(0, len(text), STRETCH):
        yield text[at : at + STRETCH].ljust(STRETCH)


def fit(texts: list[bytes], languages: list[str], size: int = 8, steps: int = 240, batch: int = 256) -> Network:
    """Train on the stretches of labelled texts with Adam."""
    names, draw = sorted(set(languages)), np.random.default_rng(1)
    parts = [(part, names.index(name)) for text, name in zip(texts, languages, strict=True) for part in stretches(text)]
    shapes = [(2, 3 * size, 256), (2, 3 * size, size), (2, size, 1), (max(len(names), 1), 2 * size + 1)]
    weights = [draw.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    if len(names) > 1:
        codes = np.frombuffer(b"".join(p for p, _ in parts), np.uint8).reshape(-1, STRETCH)
        wanted = np.array([n for _, n in parts])
        chance = 1 / np.bincount(wanted)[wanted]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, steps + 1):
            rows = draw.choice(len(codes), batch, p=chance / chance.sum())
            slopes = Network(names, *weights).gradients(codes[rows].T, wanted[rows])
            rate = 0.03 * (1 - step / (steps + 1))
            for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Network(names, *weights)


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 500, length: int = 400) -> Network:
    """Fit on passages of ``length`` characters from at most ``sample`` documents of each language.

    Documents and the places of their passages are chosen by a hash of their id
    and text. Documents are counted by language first, so that only about twice
    the sample of each is ever sorted. Rows without a text or language are left out."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = known.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("size"))  # no more rows than the network has outputs
    rows = known.select(F.xxhash64(doc_id, text).alias("draw"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    share = F.shiftrightunsigned("draw", 11) * 2.0**-53
    rows = rows.join(F.broadcast(sizes), "lang").where(share * F.col("size") < 2 * sample + 50)
    place = F.pmod(F.col("draw"), F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    rows = rows.select("draw", "lang", F.lower(F.substring("text", place, F.lit(length))).alias("text"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = rows.withColumn("turn", turn).where(F.col("turn") <= sample)
    chosen = rows.select("lang", "text").orderBy("lang", "text").collect()
    return fit([r["text"].encode() for r in chosen], [r["lang"] for r in chosen])


def language(text: Column, network: Network, unknown: str = "und") -> Column:
    """``struct<lang, score>``: the language of the whole text and its average probability.

    A null text or one without a letter gives ``unknown`` and 0, as does every
    text when nothing was learned."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        votes = network.votes(t.as_py() for t in texts) if network.languages else np.zeros((len(texts), 1))
        names = np.array([*network.languages, unknown], object)
        best = np.where(votes.max(1) > 0, votes.argmax(1), len(names) - 1)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(votes.max(1).clip(0, 1))], ["lang", "score"])

    readable = F.when(text.rlike(r"\p{L}"), F.lower(text).cast("binary"))
    return identify(readable)
