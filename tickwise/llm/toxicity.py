"""A convolutional text classifier for toxic language, trained in numpy.

Words are embedded through two hash tables side by side, so a word is only
mistaken for another that shares both of its buckets.  Filters over one, two and
three neighbouring words are pooled by their maximum over the whole text, which
finds a single toxic phrase in a text of any length.  The cut between the
classes is calibrated for each language on rows that training has not seen; the
language itself is guessed from the text's function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.blocks import mix, text_blocks, word_hashes

BUCKETS = 1 << 17
SIZE = 6  # numbers per hash table
WIDTHS = (1, 2, 3)
FILTERS = 6
CUT = 0.7
FALSE_ALARM = 3  # misses that one clean text above the cut weighs as much as
# Function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": ["the", "and", "of", "to", "is", "that", "it", "was", "for", "with"],
    "de": ["der", "die", "und", "das", "ist", "nicht", "mit", "den", "ein", "auf"],
    "fr": ["le", "et", "les", "des", "est", "une", "du", "dans", "pour", "qui"],
    "es": ["el", "los", "que", "las", "por", "con", "una", "se", "lo", "como"],
}


def _language_table() -> np.ndarray:
    table = np.zeros(BUCKETS, np.int8)
    for i, words in enumerate(FUNCTION_WORDS.values(), 1):
        table[word_hashes(pa.array(words), letters_only=True)[0] % np.uint64(BUCKETS)] = i
    return table


_languages = _language_table()


def _texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two bucket numbers per word, the texts' bounds, and each text's language (0: none found)."""
    hashes, bounds = word_hashes(texts, letters_only=True)
    buckets = np.stack([hashes % np.uint64(BUCKETS), mix(hashes, 3) % np.uint64(BUCKETS)], 1).astype(np.int64)
    marks = np.flatnonzero(_languages[buckets[:, 0]])
    owner = np.searchsorted(bounds, marks, "right") - 1
    groups = len(FUNCTION_WORDS) + 1
    counts = np.bincount(owner * groups + _languages[buckets[marks, 0]], minlength=groups * len(texts))
    return buckets, bounds, counts.reshape(len(texts), groups).argmax(1)


@dataclass
class ConvolutionalClassifier:
    """Weights: ``embeddings`` (2, buckets, size), ``filters`` by width, and the output layer."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    shifts: np.ndarray  # added to the logit, per language

    def _vectors(self, buckets: np.ndarray) -> np.ndarray:
        return np.concatenate([self.embeddings[0][buckets[:, 0]], self.embeddings[1][buckets[:, 1]]], 1)

    def _responses(self, vectors: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Filter responses at each word; ``left`` is the number of words up to the text's end."""
        found = []
        for width, weights in self.filters.items():
            total = vectors @ weights[0]
            for k in range(1, width):
                more = vectors[k:] @ weights[k]
                more[left[:-k] <= k] = 0
                total[:-k] += more
            found.append(total)
        return np.maximum(np.concatenate(found, 1) + self.biases, 0)

    def pooled(self, buckets: np.ndarray, bounds: np.ndarray, step: int = 1 << 17) -> np.ndarray:
        """The largest response of each filter in each text, over pieces of bounded size."""
        best = np.zeros((len(bounds) - 1, len(self.biases)), np.float32)
        for start in range(0, int(bounds[-1]), step):
            end = min(start + step, int(bounds[-1]))
            reach = min(end + max(WIDTHS) - 1, int(bounds[-1]))
            owner = np.searchsorted(bounds, np.arange(start, reach), "right") - 1
            found = self._responses(self._vectors(buckets[start:reach]),
                                    bounds[owner + 1] - np.arange(start, reach))[:end - start]
            docs, firsts = np.unique(owner[:end - start], return_index=True)
            best[docs] = np.maximum(best[docs], np.maximum.reduceat(found, firsts))
        return best

    def logits(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.pooled(buckets, bounds) @ self.output[:-1] + self.output[-1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A probability per text; the calibrated cut of every language is at ``CUT``."""
        buckets, bounds, languages = _texts(texts)
        return 1 / (1 + np.exp(-(self.logits(buckets, bounds) + self.shifts[languages]).clip(-30, 30)))


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 6, rate: float = 0.05,
          seed: int = 1) -> ConvolutionalClassifier:
    """Fit on whole texts with 0/1 labels; every fifth text calibrates the cuts.

    The first number of each embedding starts as the word's log odds between
    the classes.  AdaGrad steps then reach only the words that won a pool.
    """
    rng = np.random.default_rng(seed)
    buckets, bounds, languages = _texts(texts)
    held = np.arange(len(toxic)) % 5 == 4
    rows = np.flatnonzero(~held)
    owner = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    embeddings = np.zeros((2, BUCKETS, SIZE), np.float32)
    for t in range(2):
        pairs = np.unique(owner * BUCKETS + buckets[:, t])
        pairs = pairs[~held[pairs // BUCKETS]]
        counts = [np.bincount(pairs[toxic[pairs // BUCKETS] == c] % BUCKETS, minlength=BUCKETS) for c in (0, 1)]
        totals = [max(1, int((toxic[rows] == c).sum())) for c in (0, 1)]
        odds = np.log((counts[1] + 0.5) / (totals[1] + 1)) - np.log((counts[0] + 0.5) / (totals[0] + 1))
        seen = counts[0] + counts[1] > 1
        embeddings[t, :, 0] = np.where(seen, odds.clip(-4, 4) / 4, 0)
        embeddings[t, seen, 1:] = rng.normal(0, 0.05, (int(seen.sum()), SIZE - 1))
    filters = {w: rng.normal(0, 0.2, (w, 2 * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for weights in filters.values():
        weights[0, [0, SIZE]] = np.abs(weights[0, [0, SIZE]]) + 0.5
    model = ConvolutionalClassifier(embeddings, filters, np.full(FILTERS * len(WIDTHS), -0.5, np.float32),
                                    np.full(FILTERS * len(WIDTHS) + 1, 0.3, np.float32),
                                    np.zeros(len(FUNCTION_WORDS) + 1))
    model.output[-1] = -1
    memory = {k: np.full(v.shape, 1e-2, np.float32) for k, v in
              {"e": embeddings, "b": model.biases, "o": model.output, **filters}.items()}

    def step(key: str | int, values: np.ndarray, slope: np.ndarray, at: tuple = ...) -> None:
        memory[key][at] += slope * slope
        values[at] -= rate * slope / np.sqrt(memory[key][at])

    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            _descend(model, buckets, bounds, toxic, batch, step)
    model.shifts[:] = _calibrated(model.logits(buckets, bounds), toxic, held, languages)
    return model


def _descend(model: ConvolutionalClassifier, buckets: np.ndarray, bounds: np.ndarray,
             toxic: np.ndarray, batch: np.ndarray, step) -> None:
    """One gradient step on a batch of texts."""
    batch = batch[bounds[batch + 1] > bounds[batch]]
    if not len(batch):
        return
    words = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch])
    edges = np.concatenate([[0], np.cumsum(bounds[batch + 1] - bounds[batch])])
    own = buckets[words]
    vectors = model._vectors(own)
    found = model._responses(vectors, np.repeat(edges[1:], np.diff(edges)) - np.arange(len(words)))
    peaks = np.stack([a + found[a:b].argmax(0) for a, b in zip(edges, edges[1:])])
    pooled = np.take_along_axis(found, peaks, 0)
    error = (1 / (1 + np.exp(-(pooled @ model.output[:-1] + model.output[-1]))) - toxic[batch]) / len(batch)
    back = error[:, None] * model.output[:-1] * (pooled > 0)
    step("o", model.output, np.append(error @ pooled, error.sum()).astype(np.float32))
    step("b", model.biases, back.sum(0).astype(np.float32))
    slopes = np.zeros_like(vectors)
    for n, (width, weights) in enumerate(model.filters.items()):
        columns = range(n * FILTERS, (n + 1) * FILTERS)
        slope = np.zeros_like(weights)
        for k in range(width):
            for f, column in enumerate(columns):
                inside = peaks[:, column] + k < edges[1:]
                at, g = peaks[inside, column] + k, back[inside, column]
                slope[k, :, f] = g @ vectors[at]
                np.add.at(slopes, at, g[:, None] * weights[k, :, f])
        step(width, weights, slope)
    touched = np.flatnonzero(slopes.any(1))
    for t in range(2):
        unique, place = np.unique(own[touched, t], return_inverse=True)
        total = np.zeros((len(unique), SIZE), np.float32)
        np.add.at(total, place, slopes[touched, t * SIZE:(t + 1) * SIZE])
        step("e", model.embeddings, total, (t, unique))


def _calibrated(logits: np.ndarray, toxic: np.ndarray, held: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Per language, what moves the cut with the fewest errors on held-out rows to ``CUT``.

    A language with few rows of a class takes the cut of all languages.
    """
    def cut(rows: np.ndarray) -> float:
        order = np.argsort(logits[rows])
        values, marks = logits[rows][order], toxic[rows][order]
        missed = np.concatenate([[0], np.cumsum(marks)])
        errors = missed + FALSE_ALARM * np.concatenate([np.cumsum((1 - marks)[::-1])[::-1], [0]])
        best = np.flatnonzero(errors == errors.min())
        edges = np.concatenate([values[:1] - 1, values, values[-1:] + 1])
        return float(np.median([(edges[i] + edges[i + 1]) / 2 for i in best]))

    target = np.log(CUT / (1 - CUT))
    enough = lambda rows: rows.sum() and min(toxic[rows].sum(), (1 - toxic[rows]).sum()) >= 10
    overall = target - cut(held) if enough(held) else 0.0
    groups = [held & (languages == i) for i in range(len(FUNCTION_WORDS) + 1)]
    return np.array([target - cut(rows) if enough(rows) else overall for rows in groups])


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> ConvolutionalClassifier:
    """Train on at most ``max_rows`` labelled texts of each class, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL is no label).
    """
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("toxic") == c).select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(order, "doc_id").limit(max_rows) for c in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .orderBy(order, "doc_id", "text").select("text", "toxic").toArrow())
    return train(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy().astype(np.int64))


def toxicity_scores(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every whole text; NULL counts as empty.

    Texts score 0.7 or more beyond the calibrated cut of their language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=8 << 20):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(shared.value.scores(block.column("text")), pa.float64())],
                ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
