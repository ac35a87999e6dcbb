"""Token ids of many texts with the ``tokenizers`` library, each distinct word encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from calorflow.llm.words import split_words, spread

#: Distinct words whose ids a worker keeps between batches.
KEPT_WORDS = 400_000

_loaded: dict[str, WordTokenizer] = {}


class IdTable:
    """Ids of distinct words, kept between batches until ``KEPT_WORDS`` are known."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def look_up(self, words: list[str], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids start, how many they are, and the array they are in. ``encode``
        gives the ids of new words in a row and the number of each word's."""
        place = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        new = np.flatnonzero(place < 0)
        fresh, lengths = encode([words[i] for i in new])
        place[new] = len(self.starts) - 1 + np.arange(len(new))
        ids = np.concatenate([self.ids, fresh])
        starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int64)])
        if len(self.known) + len(new) <= KEPT_WORDS:
            self.known.update((words[i], int(place[i])) for i in new)
            self.ids, self.starts = ids, starts
        return starts[place], starts[place + 1] - starts[place], ids


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer(path: str) -> WordTokenizer:
    """The encoder for a tokenizer file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


class WordTokenizer:
    """Encodes whole texts with a tokenizer that drops white space and never looks across it.

    For such a tokenizer a text's ids are the ids of its words in a row, so each distinct word goes
    to the library once, and its ids are then laid out for every occurrence. Most words are Latin
    letters, perhaps with one punctuation mark behind them. The library gets those in lower case and
    without the mark, in one text, and needs no normaliser for them. All other words go through the
    full tokenizer, with a special token between them.
    """

    PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]?$"
    MARKS = ".,;:!?"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_file(path)
        self.full.no_truncation()
        self.full.no_padding()
        self.separator_id, self.separator = min((i, t.content) for i, t in self.full.get_added_tokens_decoder().items() if t.special)
        self.letters = Tokenizer.from_file(path)
        self.letters.no_truncation()
        self.letters.no_padding()
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocab = self.full.get_vocab()
        self.closes = np.zeros(max(vocab.values()) + 1, bool)
        self.closes[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.table = IdTable()
        probe = ["the", "größe", "été", "œuvre", "internationalisation"]
        ids, lengths = self._letter_ids(probe)
        self.has_plain = len(lengths) == len(probe) and all(self._own_ids(w.title() + ".") == [*i.tolist(), *self._own_ids(".")] for w, i in zip(probe, np.split(ids, np.cumsum(lengths)[:-1]), strict=True))

    def _own_ids(self, word: str) -> list[int]:
        return self.full.encode(word, add_special_tokens=False).ids

    def _letter_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case words of letters in a row, and the number of ids of each word."""
        ids = np.array(self.letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.concatenate([[-1], np.flatnonzero(self.closes[ids])]))

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words."""
        joined = self.separator.join("" if self.separator in w else w for w in words)
        ids = np.array(self.full.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        between = np.flatnonzero(ids == self.separator_id)
        lengths = np.diff(np.concatenate([[-1], between, [len(ids)]])) - 1
        ids = np.delete(ids, between)
        if odd := {i for i, w in enumerate(words) if self.separator in w}:
            parts = [self._own_ids(words[i]) if i in odd else part for i, part in enumerate(np.split(ids, np.cumsum(lengths)[:-1]))]
            ids, lengths = np.concatenate(parts).astype(np.uint32), np.array([len(p) for p in parts])
        return ids, lengths

    def _new_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without upper-case letters or marks, and of other words."""
        plain = np.fromiter((self.has_plain and w.isalpha() and max(w) <= "ÿ" and w.islower() for w in words), bool, len(words))
        groups = [(np.flatnonzero(plain), self._letter_ids), (np.flatnonzero(~plain), self._other_ids)]
        parts = [(at, *encode([words[i] for i in at])) for at, encode in groups if len(at)]
        if len(parts) < 2:
            return parts[0][1:] if parts else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        lengths = np.zeros(len(words), np.int64)
        starts = np.zeros(len(words), np.int64)
        before = 0
        for at, ids, own in parts:
            lengths[at] = own
            starts[at] = before + np.cumsum(own) - own
            before += len(ids)
        return np.concatenate([p[1] for p in parts])[spread(starts, lengths)], lengths

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by ``end_id``, and where each text begins."""
        words = split_words(texts)
        plain = pc.match_substring_regex(words.vocab, self.PLAIN)
        stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words.vocab, characters=self.MARKS)), words.vocab)
        marks = pc.if_else(pc.and_(plain, pc.match_substring_regex(words.vocab, "[.,;:!?]$")), pc.utf8_slice_codeunits(words.vocab, -1), "")
        units = pc.dictionary_encode(pa.concat_arrays([stems, marks]))
        starts, sizes, ids = self.table.look_up(units.dictionary.to_pylist(), self._new_ids)
        # The two parts of each distinct word, one behind the other; the end id is a word of its own.
        parts = units.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = np.append(ids[spread(starts[parts], sizes[parts])], np.uint32(end_id))
        sizes = np.append(sizes[parts].reshape(-1, 2).sum(axis=1), 1)
        starts = np.cumsum(sizes) - sizes
        codes = np.insert(words.codes, words.bounds[1:], len(words.vocab))
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        return ids[spread(starts[codes], sizes[codes])], ends[words.bounds + np.arange(len(words.bounds))]
