"""Packing of token streams into fixed-length training sequences.

Documents keep their order.  The stream of their tokens is cut into windows of
at most ``capacity`` tokens, and dynamic programming picks the cuts: a window
costs its padding, and a cut within a document costs a penalty, small after a
sentence and larger within one.  The best predecessor of every possible cut is
the minimum over a sliding range of earlier cuts, kept in a monotone queue, so
the time is linear in the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickwise.llm.blocks import text_blocks
from tickwise.llm.tokens import default_tokenizer, text_encoder

SENTENCE_ENDS = [".</w>", "!</w>", "?</w>", "!!</w>", "...</w>"]
SENTENCE_CUT = 4
FORCED_CUT = 16
FORCED_STEP = 32


def possible_cuts(ends: np.ndarray, sentences: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, with the penalty of each.

    ``ends`` are the positions after documents, the last one closing the
    stream; ``sentences`` are those after sentences.  Long sentences get further
    possible cuts inside, so that none can leave a window half empty.
    """
    cuts = np.unique(np.concatenate([[0], ends, sentences]))
    step = min(FORCED_STEP, capacity)
    wide = np.flatnonzero(np.diff(cuts) > step)
    forced = [np.arange(cuts[i] + step, cuts[i + 1], step) for i in wide]
    penalties = np.where(np.isin(cuts, ends, kind="sort"), 0, SENTENCE_CUT)
    extra = np.concatenate([np.zeros(0, np.int64), *forced])
    order = np.argsort(np.concatenate([cuts, extra]), kind="stable")
    penalties = np.concatenate([penalties, np.full(len(extra), FORCED_CUT)])
    return np.concatenate([cuts, extra])[order], penalties[order]


def choose_cuts(cuts: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """The cheapest chain of cuts from the first to the last, no two further apart than capacity.

    The padding of all windows together is their number times the capacity,
    less the length of the stream, so each window adds ``capacity`` to a cost
    that starts at 0.  Among equal costs the longest last window wins.
    """
    positions = cuts.tolist()
    costs, before = [0], [0]
    queue = deque([0])
    for i, (position, penalty) in enumerate(zip(positions[1:], penalties[1:].tolist()), 1):
        while positions[queue[0]] < position - capacity:
            queue.popleft()
        best = queue[0]
        cost = costs[best] + capacity + penalty
        costs.append(cost)
        before.append(best)
        while queue and costs[queue[-1]] > cost:
            queue.pop()
        queue.append(i)
    at = len(positions) - 1
    chosen = [positions[at]]
    while at:
        at = before[at]
        chosen.append(positions[at])
    return chosen[::-1]


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1,
                   tokenizer: str | None = None) -> DataFrame:
    """Pack every token of every document, one row per piece of a document in a sequence.

    A document's tokens are those of its text (none for NULL or empty text)
    and ``end_id``.  Returns ``doc_id``, ``start`` (tokens of the document
    before the piece), ``length``, ``token_bytes`` (its ids, unsigned 32-bit
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Sequences are filled in the order in which the input is read;
    only the last one of a block of texts can be far from full.  Each row of a
    repeated ``doc_id`` is a document of its own.
    """
    path = tokenizer or default_tokenizer()
    schema = ("doc_id bigint, start bigint, length bigint, token_bytes binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        stops = np.isin(np.arange(len(encoder.token_text)), [
            i for i, text in enumerate(encoder.token_text) if text in SENTENCE_ENDS])
        sequence = TaskContext.get().partitionId() << 33
        for block in text_blocks(encoder.one_task(batches)):
            ids, bounds = encoder.encode(block.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            cuts = choose_cuts(*possible_cuts(bounds[1:], np.flatnonzero(stops[ids]) + 1, capacity),
                               capacity)
            edges = np.union1d(bounds, cuts)
            starts, lengths = edges[:-1], np.diff(edges)
            doc = np.searchsorted(bounds, starts, "right") - 1
            window = np.searchsorted(cuts, starts, "right") - 1
            data = pa.py_buffer(ids.tobytes())
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                           [None, pa.py_buffer((edges * 4).astype(np.int64)), data])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(doc)), pa.array(starts - bounds[doc]),
                 pa.array(lengths), pieces.cast(pa.binary()), pa.array(np.diff(bounds)[doc]),
                 pa.array(sequence + window), pa.array(starts - np.array(cuts)[window])],
                ["doc_id", "start", "length", "token_bytes", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
