"""Exact token ids of whole texts from the distinct words in them.

Both tokenizers used here never join characters across white space, so the ids
of a text are the ids of its words in turn. Texts are split many at a time, and
only words that this worker has not met are given to the tokenizer. The memory
for known words is bounded; when full it starts afresh.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

#: Memory in bytes for known words in one worker, and what a word takes besides its characters and ids.
KNOWN_BYTES = 120_000_000
WORD_BYTES = 200
#: The same for words in arrays: their places, and their share of the table that finds them.
ARRAY_WORD_BYTES = 90
#: Bytes of text that are split at once.
SLICE_BYTES = 8_000_000
#: Words that the tokenizer gets as one text.
JOINED_WORDS = 100

#: Kinds of bytes: white space, ASCII letters, digits, other ASCII characters, and those that never part a word.
SPACE, LETTER, DIGIT, MARK, WHOLE = range(5)
KINDS = np.full(256, MARK, "u1")
KINDS[list(b" \t\n\v\f\r")] = SPACE
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[list(string.digits.encode())] = DIGIT
KINDS[list(b"'|")] = WHOLE
KINDS[128:] = WHOLE
#: Whether a word begins at a byte of the second kind after one of the first.
BEGINS = np.zeros((5, 5), bool)
BEGINS[SPACE, LETTER:] = True
BEGINS[LETTER:WHOLE, LETTER:WHOLE] = True
BEGINS[LETTER, LETTER] = BEGINS[MARK, MARK] = False


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(texts: pa.Array) -> list[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE_BYTES`` each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts, start = [], 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        cuts.append((start, stop))
        start = stop
    return cuts


@dataclass
class CodedWords:
    """Words of some texts: a number per word, the distinct words, and where each text's words begin."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, on_space_only: bool = False) -> CodedWords:
        lists = pc.split_pattern(texts, " ") if on_space_only else pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        coded = cls(words.indices.to_numpy(zero_copy_only=False), words.dictionary, starts.astype("int64"))
        return coded if on_space_only else coded.without_empty()

    @classmethod
    def split_runs(cls, texts: pa.Array) -> CodedWords:
        """Also part words where ASCII letters, digits and other ASCII characters meet; each digit stands alone.

        Words stay whole around apostrophes (``'s`` is a token), bars (as in
        ``<|endoftext|>``) and characters beyond ASCII, which may combine with
        the one before.
        """
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, "i8" if pa.types.is_large_string(texts.type) else "i4")
        bounds = offsets[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", "u1")[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        kinds = KINDS[data]
        solid = kinds != SPACE
        begins = np.zeros(len(data), bool)
        begins[1:] = BEGINS.ravel()[5 * kinds[:-1] + kinds[1:]]
        firsts = bounds[:-1][bounds[:-1] < len(data)]
        begins[firsts] = solid[firsts]
        ends = np.append(np.flatnonzero(begins[solid]), np.count_nonzero(solid)).astype("i4")
        words = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data[solid])).dictionary_encode()
        starts = np.searchsorted(np.flatnonzero(begins), bounds)
        return cls(words.indices.to_numpy(zero_copy_only=False), words.dictionary, starts)

    def without_empty(self) -> CodedWords:
        """Drop the empty strings that leading and trailing white space leaves."""
        empty = pc.index(self.distinct, "").as_py()
        if empty < 0:
            return self
        keep = self.codes != empty
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        return CodedWords(self.codes[keep], self.distinct, kept_before[self.starts])

    def per_text(self, of_distinct: np.ndarray) -> np.ndarray:
        """Sum a value of the distinct words over each text."""
        running = np.concatenate([[0], np.cumsum(of_distinct[self.codes])])
        return running[self.starts[1:]] - running[self.starts[:-1]]

    def all_ids(self, ids: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids begin.

        The ids of distinct word ``i`` are the ``lengths[i]`` ones from ``first[i]`` on.
        """
        word_lengths = lengths[self.codes]
        word_ends = np.concatenate([[0], np.cumsum(word_lengths)])
        places = np.repeat(first[self.codes] - word_ends[:-1], word_lengths) + np.arange(word_ends[-1])
        return ids[places], word_ends[self.starts]


@dataclass
class WordIds:
    """Token ids of texts through a bounded memory of known words."""

    known: dict[str, bytes] = field(default_factory=dict)
    known_bytes: int = 0

    def encode_words(self, words: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def of_distinct(self, words: list[str]) -> list[bytes]:
        """32-bit ids of each word."""
        if self.known_bytes > KNOWN_BYTES:
            self.forget()
        known = self.known
        new = [*{w for w in words if w not in known}]
        for word, ids in zip(new, self.encode_words(new), strict=True):
            known[word] = array("I", ids).tobytes()
            self.known_bytes += WORD_BYTES + len(word) + 4 * len(ids)
        return [known[w] for w in words]

    def forget(self) -> None:
        self.known, self.known_bytes = {}, 0

    def join(self, coded: CodedWords) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids begin."""
        ids = self.of_distinct(coded.distinct.to_pylist())
        lengths = np.fromiter((len(x) // 4 for x in ids), "int64", len(ids))
        return coded.all_ids(np.frombuffer(b"".join(ids), "u4"), np.cumsum(lengths) - lengths, lengths)


class WordBpe:
    """A ``tokenizers`` vocabulary that drops white space (ids without special tokens added).

    It ignores case, and no token of it spans letters and other characters, or
    two digits. Known words lie in Arrow and NumPy arrays, so that those of many
    texts are looked up at once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.first, self.lengths = np.zeros(0, "u4"), np.zeros(0, "int64"), np.zeros(0, "int64")

    def encode_texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(encoding.ids, "u4") for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters, and how many each has.

        Such words are encoded together, as one ends where a token ends a word.
        A few letters come apart into a letter and a mark, which end a word
        each; words that were joined with one of these are encoded singly.
        """
        groups = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        ids, lengths = [np.zeros(0, "u4")], [np.zeros(0, "int64")]
        for group, joined in zip(groups, self.encode_texts([" ".join(g) for g in groups]), strict=True):
            ends = np.flatnonzero(self.ends_word[joined]) + 1
            if len(ends) == len(group):
                ids.append(joined)
                lengths.append(np.diff(ends, prepend=0))
            else:
                singly = [*self.encode_texts(group)]
                ids += singly
                lengths.append(np.array([len(x) for x in singly]))
        return np.concatenate(ids), np.concatenate(lengths)

    def learn(self, words: pa.Array) -> None:
        """Add the ids of new words to the memory."""
        letters = pc.utf8_is_alpha(words)
        ids, lengths = self.encode_letters(words.filter(letters).to_pylist())
        others = [*self.encode_texts(words.filter(pc.invert(letters)).to_pylist())]
        order = np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable")
        of_word, first = np.empty(len(words), "int64"), np.empty(len(words), "int64")
        of_word[order] = np.concatenate([lengths, np.array([len(x) for x in others], "int64")])
        first[order] = len(self.ids) + np.cumsum(of_word[order]) - of_word[order]
        self.ids = np.concatenate([self.ids, ids, *others])
        self.first, self.lengths = np.concatenate([self.first, first]), np.concatenate([self.lengths, of_word])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        coded = CodedWords.split_runs(texts)
        # Lower case can change how letters beyond ASCII combine, and what is a special token.
        plain = pc.and_(pc.string_is_ascii(coded.distinct), pc.invert(pc.match_substring(coded.distinct, "<|")))
        words = pc.if_else(plain, pc.ascii_lower(coded.distinct), coded.distinct)
        if self.known.nbytes + self.ids.nbytes + ARRAY_WORD_BYTES * len(self.known) > KNOWN_BYTES:
            self.forget()
        # Known words come first, so they keep their numbers.
        n_known = len(self.known)
        both = pa.concat_arrays([self.known, words]).dictionary_encode()
        self.learn(both.dictionary[n_known:])
        self.known = both.dictionary
        at = both.indices[n_known:].to_numpy(zero_copy_only=False)
        return coded.all_ids(self.ids, self.first[at], self.lengths[at])


class PieceBpe(WordIds):
    """A ``sentencepiece`` vocabulary.

    A word is encoded with the space before it. Texts with spaces at an end or
    side by side have pieces of several spaces and are encoded whole, and so is
    everything if the vocabulary rewrites texts or joins pieces across words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(pieces))])
        probe = "a ﬁ Ⅷ\tb"
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces) and self.model.decode(
            self.model.encode(probe)
        ) == probe and self.model.encode("a b") == self.model.encode("a") + self.model.encode("b")

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        odd = pc.match_substring_regex(texts, "^ | $|  |▁").to_numpy(zero_copy_only=False)
        if not self.by_word:
            odd[:] = True
        ids, starts = self.join(CodedWords.split(pc.if_else(pa.array(odd), "", texts), on_space_only=True))
        if not odd.any():
            return ids, starts
        parts = np.split(ids, starts[1:-1])
        for i, whole in zip(np.flatnonzero(odd), self.model.encode(texts.filter(pa.array(odd)).to_pylist(), num_threads=1), strict=True):
            parts[i] = np.array(whole, "<u4")
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_LOADED: dict[str, WordBpe | PieceBpe] = {}


def load_vocabulary(path: str) -> WordBpe | PieceBpe:
    """The vocabulary at ``path``, loaded once in each worker process."""
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path) if path.endswith(".json") else PieceBpe(path)
    return _LOADED[path]


def forget_words() -> None:
    """Free this worker's memory for known words, before work of another kind."""
    for vocabulary in _LOADED.values():
        vocabulary.forget()
