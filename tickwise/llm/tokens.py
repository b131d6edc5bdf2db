"""Byte-pair encoding of whole texts, exact for any length of text.

A tokenizer file gives the vocabulary, the merges and the rules that split a
text into pretokens.  Distinct words of a block of texts are encoded once, in
bulk, and their ids are laid out for every occurrence.  A long stretch without
white space would make one huge merge problem; it is encoded by tree
concatenation instead: halves are encoded in parallel, down to short leaves,
and around each join a growing window is encoded again until its outer tokens
equal those of both sides.  Every pair of neighbouring tokens is then one that
the merges produce, so the result is the encoding of the whole stretch.

Only files of the kind "BPE with word ends" are accepted: NFC, white space to
blanks, lower case, byte-level symbols, and the suffix ``</w>``.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tickwise.llm.blocks import compact, text_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
LONG_WORD = 2048
KNOWN_PRETOKENS = 500_000
PIECE = 4 << 20
_END = "</w>"

# Words with none of these take the bulk path: control characters, no-break
# space, digits that are not decimal, scripts beyond Latin, special tokens.
_ODD = re.compile("[\x00-\x08\x0e-\x1f\x7f-\xa0²³¹¼½¾ɐ-\U0010ffff]|<\\|")
_PRETOKENS = re.compile(r"\n|'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_symbols() -> dict[str, int]:
    """The byte behind each symbol: printable Latin-1 stands for itself, the rest follow U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _joined(strings: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    """The strings between each two bounds, joined."""
    lists = pa.ListArray.from_arrays(bounds.astype(np.int32), strings)
    return pc.binary_join(lists, pa.scalar(separator, pa.large_string()))


def _repeated(ids: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` between bounds, laid out as ``index`` names them, and their bounds."""
    sizes = np.diff(bounds)[index]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(bounds[:-1][index] - ends[:-1], sizes)
    at += np.arange(len(at))
    return ids[at], ends


class TextEncoder:
    """Encodes blocks of texts with one tokenizer file."""

    def __init__(self, path: str, leaf_chars: int = LONG_WORD // 2):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _END:
            raise ValueError(f"{path} is no byte-pair vocabulary with word ends")
        self.leaf_chars = leaf_chars
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        merges = [tuple(m) for m in model["merges"]]
        self.inner = BPE(vocab=model["vocab"], merges=merges)
        self.final = BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=_END)
        self.token_text = [""] * self.tokenizer.get_vocab_size()
        for text, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.token_text[i] = text

        # A blank after a pretoken takes the place of the word end, so ranks are plain byte strings.
        byte_of, ranks = _byte_symbols(), {}
        for text, i in model["vocab"].items():
            if text not in self.special:
                ends = text.endswith(_END) and text != _END
                symbols = text[:-len(_END)] if ends else text
                ranks[bytes(byte_of[c] for c in symbols) + b" " * ends] = i
        self.bulk = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n ", mergeable_ranks=ranks,
                                      special_tokens={})
        self.line_end = ranks[b"\n "]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and each text's bounds among them; NULL is empty.

        Only a few megabytes of text are worked on at a time, since the words and
        places of a piece take many times its size.
        """
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for piece in text_blocks(iter([pa.record_batch([texts], ["text"])]), max_bytes=PIECE):
            own, bounds = self._encode_piece(piece.column("text"))
            ids.append(own.astype(np.uint32, copy=False))
            sizes.append(np.diff(bounds))
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def _encode_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = compact(texts)
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            texts = pc.ascii_lower(texts)
        lists = pc.ascii_split_whitespace(texts)
        bounds = lists.offsets.to_numpy().astype(np.int64)
        words = lists.flatten().dictionary_encode()
        ids, ends = _repeated(*self._encode_words(words.dictionary), words.indices.to_numpy())
        return ids, ends[bounds - bounds[0]]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and each word's bounds among them."""
        lines = _joined(words, np.array([0, len(words)]), "\n")[0].as_py()
        apart = {}
        if _ODD.search(lines) or (pc.max(pc.binary_length(words)).as_py() or 0) > LONG_WORD:
            each = lines.split("\n")
            apart = {i: self.encode_word(w) for i, w in enumerate(each)
                     if len(w) > LONG_WORD or _ODD.search(w)}
            lines = "\n".join("" if i in apart else w for i, w in enumerate(each))

        pretokens = [*_PRETOKENS.findall(lines.lower()), "\n"]
        index = np.fromiter(map(self.known.get, pretokens, repeat(-1)), np.int64, len(pretokens))
        missing = np.flatnonzero(index < 0)
        if len(missing):
            if len(self.known) > KNOWN_PRETOKENS:
                self._forget()
                return self._encode_words(words)
            names = [pretokens[i] for i in missing]
            self._learn(dict.fromkeys(names))
            index[missing] = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        ids, ends = _repeated(self.known_ids, self.known_bounds, index)
        bounds = np.concatenate([[0], ends[1:][index == 0]])
        if apart:
            sizes, parts, last = np.diff(bounds), [], 0
            for i, own in apart.items():
                parts += [ids[last:bounds[i]], own]
                last, sizes[i] = bounds[i], len(own)
            ids, bounds = np.concatenate([*parts, ids[last:]]), np.concatenate([[0], np.cumsum(sizes)])
        return ids, bounds

    def one_task(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same batches; when they end, the memory of what was learned from them is freed.

        A worker process outlives its tasks, so later stages would go without it.
        """
        yield from batches
        self._forget()
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        self.known = {"\n": 0}
        self.known_ids, self.known_bounds = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _learn(self, pretokens: Iterable[str]) -> None:
        """Merge each new pretoken once and keep its ids; a line end has none."""
        ids = self.bulk.encode_to_numpy(" \n ".join([*pretokens, ""]))
        marks = np.flatnonzero(ids == self.line_end)
        self.known.update(zip(pretokens, count(len(self.known))))
        bounds = marks - np.arange(len(marks)) + len(self.known_ids)
        self.known_bounds = np.concatenate([self.known_bounds, bounds])
        self.known_ids = np.concatenate([self.known_ids, ids[ids != self.line_end]])

    def encode_word(self, word: str) -> np.ndarray:
        """Ids of any text by the file's own rules; long pretokens by tree concatenation."""
        ids: list[int] = []
        last = 0
        for found in [*self.special_pattern.finditer(word), None]:
            plain = word[last:found.start() if found else None]
            if plain:
                plain = self.tokenizer.normalizer.normalize_str(plain)
                for pretoken, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self._encode_pretoken(pretoken)
            if found:
                ids.append(self.special[found[0]])
                last = found.end()
        return np.array(ids, np.uint32)

    def _merge(self, symbols: str, ends: bool) -> list[int]:
        return [t.id for t in (self.final if ends else self.inner).tokenize(symbols)]

    def _encode_pretoken(self, symbols: str) -> list[int]:
        if len(symbols) <= self.leaf_chars:
            return self._merge(symbols, True)
        leaves = 1 << (-(-len(symbols) // self.leaf_chars) - 1).bit_length()
        cuts = [len(symbols) * i // leaves for i in range(leaves + 1)]
        with ThreadPoolExecutor() as pool:
            level = list(pool.map(lambda i: self._merge(symbols[cuts[i]:cuts[i + 1]], i == leaves - 1),
                                  range(leaves)))
            while len(level) > 1:
                level = list(pool.map(self._join, level[::2], level[1::2]))
        return level[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        size = 1
        while True:
            before, after = left[-size:], right[:size]
            window = "".join(self.token_text[i] for i in before + after)
            ends = window.endswith(_END)
            again = self._merge(window.removesuffix(_END), ends)
            whole = size >= len(left), size >= len(right)
            if (whole[0] or again[0] == before[0]) and (whole[1] or again[-1] == after[-1]):
                return left[:-size] + again + right[size:]
            size *= 2

    def decoded(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Per text, the strings of its tokens joined by blanks, as the library decodes ids."""
        return _joined(pa.array(self.token_text, pa.large_string()).take(pa.array(ids)), bounds, " ")

    def written(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Per text, its decimal ids joined by blanks."""
        names = pa.array([str(i) for i in range(len(self.token_text))], pa.large_string())
        return _joined(names.take(pa.array(ids)), bounds, " ")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per process and file."""
    return TextEncoder(path)


def _digests(texts: pa.Array) -> pa.Array:
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1].tolist()
    view = memoryview(data or b"")
    return pa.array([hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])])


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``token_ids`` and ``decoded``.

    A NULL text counts as empty and has no tokens.  Rows are independent: each
    row of a repeated ``doc_id`` gives a row.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for block in text_blocks(encoder.one_task(batches)):
            ids, bounds = encoder.encode(block.column("text"))
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.astype(np.int32)))
            decoded = encoder.decoded(ids, bounds).cast(pa.string())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists, decoded],
                                             ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, token_ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Check values of each text's encoding, without sending the ids back to the JVM.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by blanks) and ``decoded_sha256``.  NULL and empty texts have 0 tokens.
    """
    path = tokenizer or default_tokenizer()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for block in text_blocks(encoder.one_task(batches)):
            ids, bounds = encoder.encode(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(bounds)),
                 _digests(encoder.written(ids, bounds)), _digests(encoder.decoded(ids, bounds))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
