"""Byte-level BPE encoding by a traversal of the trie of distinct words, and decoding.

In the encoding of a word, every prefix that ends with a token is itself encoded by the tokens up
to there. So a prefix needs to know only its last token: the one token at its end that BPE leaves
separate from the last token before it. Sorting the distinct words gives the depth-first order of
their trie; going from a word to the next, the states of the prefix they share are kept, and only
the new branch is worked out. A word's ids are then read from its end.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.tokens import IdTable, default_tokenizer
from calorflow.llm.words import spread, text_slices
from calorflow.tables import read_table

#: How a byte-level tokenizer cuts a text into the words that it encodes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_loaded: dict[str, TrieEncoder] = {}


def trie_encoder(path: str) -> TrieEncoder:
    """The encoder for a tokenizer file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = TrieEncoder(path)
    return _loaded[path]


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary file: printable Latin-1 characters for
    themselves, and the characters from 256 on for the other bytes in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.vocab = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (as_bytes(t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges[self.vocab[left], self.vocab[right]] = (rank, self.vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.token = {i: b for b, i in self.vocab.items()}
        self.longest = max(map(len, self.vocab))
        self.separate: dict[tuple[int, int], bool] = {}
        self.table = IdTable()
        pieces = {**self.token, **{i: t.encode() for t, i in self.special.items()}}
        spelled = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelling_lengths = np.array([len(b) for b in spelled], np.int64)
        self.spelling_starts = np.cumsum(self.spelling_lengths) - self.spelling_lengths

    def _stay_separate(self, left: int, right: int) -> bool:
        """Whether BPE, given the bytes of two tokens, ends with just these two (with one, if left is -1)."""
        known = self.separate.get((left, right))
        if known is None:
            # Tokens that merge never end up side by side.
            known = self.separate[left, right] = (left, right) not in self.merges and self._merged(self.token.get(left, b"") + self.token[right]) == ([right] if left < 0 else [left, right])
        return known

    def _merged(self, data: bytes) -> list[int]:
        """Plain BPE: the first merge in rank is applied until none is left."""
        symbols, merges = [self.vocab[bytes([b])] for b in data], self.merges
        while True:
            best, at = None, 0
            for i in range(len(symbols) - 1):
                merge = merges.get((symbols[i], symbols[i + 1]))
                if merge is not None and (best is None or merge < best):
                    best, at = merge, i
            if best is None:
                return symbols
            symbols[at : at + 2] = [best[1]]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of distinct non-empty words, in the order given."""
        out: list[list[int]] = [[]] * len(words)
        vocab, longest, separate, stay = self.vocab, self.longest, self.separate, self._stay_separate
        last, path = [-1], b""  # the last token of each prefix on the path from the trie's root
        for n in sorted(range(len(words)), key=words.__getitem__):
            word = words[n]
            shared = 0
            for a, b in zip(path, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = vocab.get(word[start:end])
                    if token is not None:
                        fits = separate.get((last[start], token))
                        if fits or (fits is None and stay(last[start], token)):
                            last.append(token)
                            break
            path, end, ids = word, len(word), []
            while end:
                ids.append(last[end])
                end -= len(self.token[last[end]])
            out[n] = ids[::-1]
        return out

    def _chunk_ids(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text that begin and end between words: all in a row, and how many each has."""
        known: dict[str, int] = {}
        parts: list[list[int]] = []
        for chunk in chunks:
            if chunk.isascii() and chunk.removeprefix(" ").isalpha():
                parts.append([known.setdefault(chunk, len(known))])
                continue
            own = []
            for text in self.special_split.split(chunk) if self.special_split else [chunk]:
                own += [-1 - self.special[text]] if text in self.special else [known.setdefault(w, len(known)) for w in WORDS.findall(text)]
            parts.append(own)
        ids = self.encode_words([w.encode() for w in known])
        flat = [[i for w in own for i in (ids[w] if w >= 0 else [-1 - w])] for own in parts]
        return np.array([i for own in flat for i in own], np.uint32), np.array([len(own) for own in flat], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text's."""
        chunks, codes, bounds = spaced_chunks(texts)
        starts, sizes, ids = self.table.look_up(chunks, self._chunk_ids)
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        return ids[spread(starts[codes], sizes[codes])], ends[bounds]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return self.spelling[spread(self.spelling_starts[ids], self.spelling_lengths[ids])].tobytes()


def spaced_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts before each single space between two other characters; no word spans such a place.

    Returns the distinct chunks, the chunks of all texts as indexes into them, and the bounds of
    each text's.
    """
    lists = pc.split_pattern(texts, " ")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    coded = pc.dictionary_encode(lists.flatten())
    codes, pieces = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    if not len(codes):
        return [], codes, offsets
    opens = np.array([not p or p[0].isspace() for p in pieces])
    closes = np.array([not p or p[-1].isspace() for p in pieces])
    first = np.zeros(len(codes), bool)
    first[offsets[:-1]] = True
    glued = opens[codes] | np.concatenate([[False], closes[codes[:-1]]])
    glued[first] = False
    begins = np.flatnonzero(~glued)
    keys = codes[begins] * 2 + first[begins]
    several = np.flatnonzero(np.diff(np.append(begins, len(codes))) > 1)
    extra: dict[str, int] = {}
    for i in several.tolist():
        own = codes[begins[i] : begins[i + 1] if i + 1 < len(begins) else len(codes)]
        text = " " * (not first[begins[i]]) + " ".join(pieces[c] for c in own.tolist())
        keys[i] = 2 * len(pieces) + extra.setdefault(text, len(extra))
    used = np.zeros(2 * len(pieces) + len(extra), bool)
    used[keys] = True
    spelled = [(pieces[k // 2] if k % 2 else " " + pieces[k // 2]) for k in np.flatnonzero(used[: 2 * len(pieces)]).tolist()]
    return [*spelled, *extra], (np.cumsum(used) - 1)[keys], np.searchsorted(begins, offsets)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every row of ``docs`` (doc_id, text).

    ``tokenizer`` is a byte-level BPE file. Special tokens in a text get their own ids. A null or
    empty text has no ids. Repeated rows stay, an empty table gives no rows, and other columns are
    not read.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(tokenizer)
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(encoded, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Rows of ``encode_documents`` with the text that their ids stand for; bytes that are not valid
    UTF-8 become replacement characters, null ids an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(tokenizer)
        for batch in text_slices(batches, "ids"):
            texts = [encoder.decode(np.frombuffer(i, "<u4")).decode("utf-8", "replace") for i in batch.column("ids").to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")


def trie_encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all ``documents``; digests of their ids and of the decoded texts."""
    tokenizer = default_tokenizer("byte_bpe_50k.json")
    rows = decode_documents(encode_documents(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
