"""Language identification with a bidirectional gated recurrent network over
the bytes of a text.

Texts are read whole, in segments of a fixed number of bytes. The network labels
every byte from what stands before and after it in the segment; the probabilities
of all bytes are averaged over the document.

It is trained with numpy, by backpropagation through time. A first fit to some
segments of each language gives all tasks the same start. From there, they learn from
every labelled text, read whole, and the mean of their networks is the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.sampling import sample_of_each
from fareline.llm.tables import text_or_empty
from fareline.llm.words import text_bytes, text_slices

UNKNOWN = "und"
UNITS = 8
WAYS = ("forward", "backward")
SEGMENT_BYTES = 64
BATCH_SEGMENTS = 4096
#: What the first fit reads: different texts per language, segments per text.
SAMPLE_DOCUMENTS = 1500
SAMPLE_SEGMENTS = 6
TRAINING_STEPS = 350
TRAINING_BATCH = 256
#: Segments at a time, and the size of steps, when every text is learned from.
LEARNED_SEGMENTS = 1024
LEARNING_RATE = 0.003


def _keep_freed_memory() -> None:
    """Once memory of this size was freed, the C library keeps what later steps
    free for the next ones, as getting it anew from the system takes time."""
    np.empty(2**25 - 2**13, np.uint8)


def _soft(x: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """An activation between -1 and 1 that costs no exponential, in place."""
    np.abs(x, out=spare)
    spare += 1
    x /= spare
    return x


def _soft_slope(y: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Its derivative, from its value."""
    np.subtract(1, np.abs(y, out=out), out=out)
    return np.square(out, out=out)


def _sums_by_byte(segments: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """Sums over all places that hold a byte, as (part, direction, byte, unit), of
    values by step, direction, segment and unit. Padding counts as nothing."""
    places = np.stack([segments, segments[::-1] + np.int16(256)], axis=1).ravel()
    order, ends = np.argsort(places, kind="stable"), np.cumsum(np.bincount(places, minlength=512))
    sums, ones = np.zeros((len(parts), 512, UNITS), parts[0].dtype), np.ones(len(places), parts[0].dtype)
    for part, values in enumerate(parts):
        rows = values.reshape(-1, UNITS).take(order, axis=0)
        for place in np.flatnonzero(np.diff(ends, prepend=0)):
            if place % 256:
                begin, end = ends[place - 1], ends[place]
                sums[part, place] = ones[begin:end] @ rows[begin:end]
    return sums.reshape(len(parts), 2, 256, UNITS)


@dataclass
class Steps:
    """What backpropagation needs of every step, both directions at once: the state
    before the first and after each, the update and the reset gate, the candidate, and
    the state before it as the reset gate lets it through. With fewer steps than a
    segment has bytes, later ones take the place of earlier ones."""

    states: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray

    @classmethod
    def empty(cls, steps: int, segments: int, kind: np.dtype) -> Steps:
        return cls(*(np.empty((*shape, 2, segments, UNITS), kind) for shape in ((steps + 1,), (2, steps), (steps,), (steps,))))


@dataclass
class Network:
    """The languages and the weights: per direction the input table of each
    byte and the recurrent weights of the gates and the candidate, then the
    output layer. Byte 0 pads segments and leaves the state at zero.
    ``learned_bytes`` is the size of all texts read whole to learn from."""

    languages: list[str]
    weights: dict[str, np.ndarray]
    learned_bytes: int = 0

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        weights = {"output": draw(len(languages), 2 * UNITS, scale=0.3), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in WAYS:
            weights[f"{way}_input"] = draw(3 * UNITS, 256, scale=0.5)
            weights[f"{way}_input"][:, 0] = 0
            weights[f"{way}_gates"] = draw(2 * UNITS, UNITS, scale=0.3)
            weights[f"{way}_state"] = draw(UNITS, UNITS, scale=0.3)
        return cls(languages, weights)

    def _both_ways(self, kind: str, parts: int) -> np.ndarray:
        """The weights of a kind as (part, direction, unit, input)."""
        return np.stack([self.weights[f"{way}_{kind}"].reshape(parts, UNITS, -1) for way in WAYS], axis=1)

    def _read(self, segments: np.ndarray, steps: Steps) -> np.ndarray:
        """What each step says of the languages: (step, direction, language,
        segment). Both directions are read at once, the backward one from the last
        byte. ``steps`` keeps what it has room for."""
        (length, count), table = segments.shape, self._both_ways("input", 3).swapaxes(2, 3).reshape(3, 2 * 256, UNITS)
        gates_of, state_of = (np.ascontiguousarray(of.swapaxes(-1, -2)) for of in (self._both_ways("gates", 2), self._both_ways("state", 1)[0]))
        rows = np.concatenate([segments, segments[::-1] + np.intp(256)], axis=1)
        output = np.stack(np.split(self.weights["output"], 2, axis=1))
        scores = np.empty((length, 2, output.shape[1], count), table.dtype)
        steps.states[0] = 0
        given = np.empty((3, 2 * count, UNITS), table.dtype)
        by_gate, by_state = given[:2].reshape(2, 2, count, UNITS), given[2].reshape(2, count, UNITS)
        for step in range(length):  # in place, as new arrays would take most of the time
            before, state = (steps.states[k % len(steps.states)] for k in (step, step + 1))
            at = step % len(steps.candidate)
            gates, candidate, recalled = steps.gates[:, at], steps.candidate[at], steps.recalled[at]
            for part in range(3):
                np.take(table[part], rows[step], axis=0, out=given[part], mode="clip")
            np.matmul(before, gates_of, out=gates)
            gates += by_gate
            _soft(gates, by_gate)
            gates *= 0.5
            gates += 0.5
            np.multiply(gates[1], before, out=recalled)
            np.matmul(recalled, state_of, out=candidate)
            candidate += by_state
            _soft(candidate, by_state)
            np.subtract(before, candidate, out=state)
            state *= gates[0]
            state += candidate
            np.matmul(output, state.swapaxes(1, 2), out=scores[step])
        return scores

    def byte_probabilities(self, segments: np.ndarray, steps: Steps | None = None) -> np.ndarray:
        """Language probabilities of every byte: (byte, language, segment)."""
        by_way = self._read(segments, steps or Steps.empty(1, segments.shape[1], self.weights["output"].dtype))
        scores = by_way[:, 0] + by_way[::-1, 1]
        scores += self.weights["bias"]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, segments: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean loss over all bytes that are not padding, by
        backpropagation through time, and the loss. ``weights`` are those of the
        segments in the gradients, 1 if not given."""
        (length, count), kind = segments.shape, self.weights["output"].dtype
        steps = Steps.empty(length, count, kind)
        error, states = self.byte_probabilities(segments, steps), steps.states
        real = (segments != 0)[:, None]
        loss = -float((np.log(error[:, labels, np.arange(count)] + 1e-9) * real[:, 0]).sum() / real.sum())
        error[:, labels, np.arange(count)] -= 1
        error *= real / kind.type(real.sum())
        if weights is not None:
            error *= weights.astype(kind)
        to_states, by_way = np.empty_like(states[1:]), []
        for way, of in enumerate(np.split(self.weights["output"], 2, axis=1)):
            errors = error[:: 1 - 2 * way]  # in the order of the steps
            by_way.append((errors @ states[1:, way]).sum(0))
            np.matmul(errors.swapaxes(1, 2), of, out=to_states[:, way])
        found = {"output": np.concatenate(by_way, axis=1), "bias": error.sum((0, 2))[:, None]}
        gates_back, state_back = 2 * self._both_ways("gates", 2), self._both_ways("state", 1)[0]
        here, by_recalled, spare = np.zeros((3, 2, count, UNITS), kind)
        back, slopes = np.empty((2, 2, 2, count, UNITS), kind)
        for step in range(length - 1, -1, -1):  # what a step kept gives way to its gradients, the gates' halved
            before, gates, candidate = states[step], steps.gates[:, step], steps.candidate[step]
            here += to_states[step]
            np.subtract(1, gates, out=slopes)
            _soft_slope(candidate, spare)
            np.subtract(before, candidate, out=back[0])
            back[0] *= here
            np.multiply(spare, here, out=candidate)
            candidate *= slopes[0]
            np.matmul(candidate, state_back, out=by_recalled)
            np.multiply(by_recalled, before, out=back[1])
            here *= gates[0]
            by_recalled *= gates[1]
            here += by_recalled
            np.minimum(gates, slopes, out=gates)
            gates *= gates
            gates *= back
            np.matmul(gates, gates_back, out=back)
            here += back[0]
            here += back[1]
        to_gates = 2 * (steps.gates.swapaxes(3, 4) @ states[:-1]).sum(1)
        to_state = (steps.candidate.swapaxes(2, 3) @ steps.recalled).sum(0)
        tables = _sums_by_byte(segments, [*steps.gates, steps.candidate])
        tables[:2] *= 2
        for way, name in enumerate(WAYS):
            table = tables[:, way].swapaxes(1, 2).reshape(3 * UNITS, 256)
            found |= {f"{name}_input": table, f"{name}_gates": to_gates[:, way].reshape(-1, UNITS), f"{name}_state": to_state[way]}
        return found, loss


class Descent:
    """Steps of a network down its gradients, each weight's in proportion to how
    steady its gradient is (Adam)."""

    def __init__(self, network: Network) -> None:
        self.network, self.steps = network, 0
        self.mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in network.weights.items()}

    def step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for k, gradient in gradients.items():
            self.mean[k] += 0.1 * (gradient - self.mean[k])
            self.square[k] += 0.01 * (gradient**2 - self.square[k])
            size = np.sqrt(self.square[k] / (1 - 0.99**self.steps)) + 1e-7
            self.network.weights[k] -= (rate * self.mean[k] / (1 - 0.9**self.steps) / size).astype(np.float32)


def train(segments: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = TRAINING_STEPS, seed: int = 7) -> Network:
    """A network fitted to byte segments (one per row, padded with 0) and the
    numbers of their languages, all languages weighing alike."""
    network, rng = Network.untrained(languages, seed), np.random.default_rng(seed)
    of_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
    descent = Descent(network)
    for step in range(1, steps + 1):
        drawn = rng.integers(0, len(languages), TRAINING_BATCH)
        rows = np.array([rng.choice(of_language[k]) for k in drawn])
        found, _ = network.gradients(np.ascontiguousarray(segments[rows].T), labels[rows])
        descent.step(found, 0.03 * min(1, 2 * (1 - step / (steps + 1))))
    return network


def labelled_texts(docs: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of the documents that can be learned from."""
    text = text_or_empty(docs)
    return docs.filter(docs["lang"].isNotNull() & text.rlike(r"\p{L}")).select(docs["lang"].alias("lang"), text.alias("text"))


def training_segments(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Byte segments of a sample of labelled documents, their language numbers
    and the languages. The sample has up to about ``documents`` different texts
    of each language and segments from all over each text."""
    chosen, counts = sample_of_each(labelled_texts(docs), "lang", documents)
    languages = sorted(counts)
    if not languages:
        return np.zeros((0, SEGMENT_BYTES), np.uint8), np.zeros(0, np.int64), []
    starts = [
        F.substring("text", (F.pmod(F.xxhash64("text", F.lit(k)), F.greatest(F.length("text") - SEGMENT_BYTES, F.lit(1)))).cast("int") + 1, F.lit(SEGMENT_BYTES))
        for k in range(SAMPLE_SEGMENTS)
    ]
    sample = chosen.select("lang", F.explode(F.array_distinct(F.array(*starts))).alias("part")).toPandas()
    pieces = b"".join(part.encode()[:SEGMENT_BYTES].ljust(SEGMENT_BYTES, b"\0") for part in sample["part"])
    return np.frombuffer(pieces, np.uint8).reshape(-1, SEGMENT_BYTES), sample["lang"].map(languages.index).to_numpy(np.int64), languages


def text_segments(texts: pa.Array, at_once: int, mixed: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All segments of whole texts, up to ``at_once`` at a time: the text of each,
    its bytes (one segment per column, padded with 0) and which are not padding.
    They come in the order of the texts, or ``mixed``."""
    raw, bounds = text_bytes(texts)
    segments = -(-np.diff(bounds) // SEGMENT_BYTES)
    of_text = np.repeat(np.arange(len(texts)), segments)
    begin = np.repeat(bounds[:-1], segments) + SEGMENT_BYTES * (np.arange(len(of_text)) - np.repeat(np.cumsum(segments) - segments, segments))
    if mixed:
        order = np.random.default_rng(len(of_text)).permutation(len(of_text))
        of_text, begin = of_text[order], begin[order]
    end = bounds[1:][of_text]
    for at in range(0, len(of_text), at_once):
        places = begin[at : at + at_once] + np.arange(SEGMENT_BYTES)[:, None]
        inside = places < end[at : at + at_once]
        yield of_text[at : at + at_once], np.where(inside, raw[np.minimum(places, len(raw) - 1)], 0), inside


def learn_from_all(docs: DataFrame, network: Network) -> Network:
    """The network after learning from every labelled text, read whole.

    Different texts are dealt to tasks by their hash, so each meets all languages,
    and copies count once. Every task goes on from the given network over its own
    texts. The result is the mean of their networks, weighted by the bytes they
    read. All languages weigh alike.
    """
    texts = labelled_texts(docs)
    sizes = texts.select("lang", F.xxhash64("text").alias("key"), F.octet_length("text").alias("bytes")).distinct()
    of_language = {row["lang"]: row["bytes"] for row in sizes.groupBy("lang").agg(F.sum("bytes").alias("bytes")).collect()}
    languages = network.languages
    balance = np.array([sum(of_language.values()) / len(languages) / of_language[k] for k in languages])

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_freed_memory()
        own, read = Network(languages, {k: w.copy() for k, w in network.weights.items()}), 0
        descent = Descent(own)
        for batch in batches:
            labels = np.array([languages.index(k) for k in batch.column("lang").to_pylist()], np.int64)
            for of_text, segments, inside in text_segments(batch.column("text"), LEARNED_SEGMENTS, mixed=True):
                found, _ = own.gradients(segments, labels[of_text], balance[labels[of_text]])
                descent.step(found, LEARNING_RATE * len(of_text) / LEARNED_SEGMENTS)
                read += int(inside.sum())
        if read:
            values = np.concatenate([w.ravel() for w in own.weights.values()]).astype(float)
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values * read), pa.array(np.full(len(values), read))], names=["place", "value", "bytes"])

    rows = texts.distinct().mapInArrow(learned, "place long, value double, bytes long")
    sums = rows.groupBy("place").agg(F.sum("value").alias("value"), F.sum("bytes").alias("bytes")).toPandas().sort_values("place")  # bounded by the network's size
    values = (sums["value"] / sums["bytes"]).to_numpy(np.float32)
    ends = np.cumsum([w.size for w in network.weights.values()])
    parts = np.split(values, ends[:-1])
    return Network(languages, {k: part.reshape(w.shape) for (k, w), part in zip(network.weights.items(), parts, strict=True)}, int(sums["bytes"].iloc[0]))


def document_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Each text's language probabilities, averaged over all its bytes."""
    sums = np.zeros((len(texts), len(network.languages)))
    for of_text, segments, inside in text_segments(texts, BATCH_SEGMENTS):
        np.add.at(sums, of_text, np.einsum("tln,tn->nl", network.byte_probabilities(segments), inside.astype(np.float32)))
    return sums / np.maximum(np.diff(text_bytes(texts)[1]), 1)[:, None]


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """The documents with ``lang_pred``, the likeliest language, and ``score``,
    its average probability over the text's bytes.

    Null texts and texts without a letter are ``und`` with score 0, and so are
    all texts where the network knows no language. Columns of these names are
    replaced; all others stay.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        _keep_freed_memory()
        found = [document_probabilities(network, part) for _, part in text_slices(texts)]
        chances = np.concatenate(found) if found else np.zeros((0, len(network.languages)))
        names = pa.array(network.languages, pa.string()).take(pa.array(chances.argmax(1)))
        return pa.StructArray.from_arrays([names, pa.array(np.clip(chances.max(1), 0, 1))], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = F.when(text_or_empty(docs).rlike(r"\p{L}"), predicted(text_or_empty(docs))).otherwise(unknown) if network.languages else unknown
    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, found.alias("_found")).select("*", "_found.lang_pred", "_found.score").drop("_found")


def learn_languages(docs: DataFrame) -> Network:
    """A network that has learned from all documents whose ``lang`` is known."""
    segments, labels, languages = training_segments(docs)
    return learn_from_all(docs, train(segments, labels, languages)) if languages else Network([], {})
