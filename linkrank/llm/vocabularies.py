"""Public tokenizers inside tasks. Their files are read where the job starts and sent to
the executors, so only that machine needs them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa

#: Bytes of text encoded at once. A longer text is encoded alone.
CHUNK_BYTES = 1 << 18


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The tokenizer file ``name`` of ``folder`` (default: the folder that the environment
    variable TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


#: White space in Unicode's sense, but for the blank.
_SPACE = "\\t-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A text parts into words wherever a blank follows something else than white space.
WORD = re.compile(f"[ {_SPACE}]*[^ {_SPACE}]+(?:[{_SPACE}][ {_SPACE}]*[^ {_SPACE}]*)*|[ {_SPACE}]+")
#: White space with a blank after it, which belongs to the same word.
_GAPS = [chr(c) + " " for c in [0x20, *range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]
#: Words, and four times as many tokens, that an encoder remembers before it starts anew.
KNOWN_WORDS = 1 << 18
#: New words that are encoded as one text.
JOINED = 200


def split_words(text: str) -> list[str]:
    """All that ``WORD`` finds in a text. Most texts have no blank after other white space, so
    that they part at every blank, which takes half the time."""
    if not text or "\0" in text or any(gap in text for gap in (_GAPS[:6] if text.isascii() else _GAPS)):
        return WORD.findall(text)
    words = text.replace(" ", "\0 ").split("\0")
    return words if words[0] else words[1:]


def byte_level_bytes(tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer. Its vocabulary writes printable bytes
    as the characters of the same number and the others, in order, as those from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    code = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    specials = tokenizer.get_added_tokens_decoder()
    return [specials[i].content.encode() if i in specials else bytes(code[c] for c in tokenizer.id_to_token(i))
            for i in range(tokenizer.get_vocab_size())]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for, and lists new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class ByteLevelWords:
    """Tokens of words by a byte-level tokenizer of the tokenizers library, given its file. With
    ``plain_specials``, strings of special tokens inside texts are ordinary text."""

    def __init__(self, model: bytes, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.encode_special_tokens = plain_specials
        self.sizes = np.array([len(t) for t in byte_level_bytes(self.tokenizer)])

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all texts together, and their number in each."""
        return _flat([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words with a blank before them are joined to texts again, and their tokens cut where their bytes end.
        spaced = np.fromiter((w[0] == " " and not w[-1].isspace() for w in words), bool, len(words))
        joined, single = list(compress(words, spaced)), list(compress(words, ~spaced))
        ids, _ = self._ids(["".join(joined[at:at + JOINED]) for at in range(0, len(joined), JOINED)])
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(list(map(len, map(str.encode, joined))), dtype=np.int64)) + 1
        more, sizes = self._ids(single)
        ends = np.concatenate([ends, len(ids) + np.cumsum(sizes, dtype=np.int64)])
        starts = np.concatenate([[0], ends])[:-1]
        # Back to the order of ``words``.
        place = np.empty(len(words), np.int64)
        place[np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])] = np.arange(len(words))
        sizes = (ends - starts)[place]
        return np.concatenate([ids, more])[_spans(starts[place], sizes)], sizes


class PieceWords:
    """Tokens of words by a sentencepiece model, given its file, that puts a blank before a text. The
    words come from texts with that blank. ``bytes`` holds the bytes of each id."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^▁{_SPACE}]▁", p) for p in pieces):
            raise ValueError("a piece of the model reaches from one word into the next")
        self.blank = self.model.piece_to_id("▁")
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = _flat(self.model.encode([w[1:] for w in words], num_threads=1))
        alone = np.fromiter((w == " " for w in words), bool, len(words))
        if alone.any():  # the model adds no blank to an empty text
            ids = np.insert(ids, (np.cumsum(sizes) - sizes)[alone], self.blank)
            sizes = np.where(alone, 1, sizes)
        return ids, np.array(sizes, np.int64)


class WordEncoder:
    """Encodes texts with one or more tokenizers of words.

    Many tokenizers never join a word and the blank after it: a text's tokens are then those of
    its words, each with the blank before it, and a word met before need not be encoded again."""

    def __init__(self, *tokenizers):
        self.tokenizers = tokenizers
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.tables = [(np.zeros(0, np.uint32), np.zeros(1, np.int64)) for _ in self.tokenizers]

    def encode(self, texts: list[str]) -> list[list[np.ndarray]]:
        """For each tokenizer the ids of each text."""
        if len(self.numbers) > KNOWN_WORDS or any(len(tokens) > 4 * KNOWN_WORDS for tokens, _ in self.tables):
            self._forget()
        words = [split_words(text) for text in texts]
        text_ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, text_ends[-1] if texts else 0)
        if new := self.numbers.new:
            for n, (tokenizer, (tokens, starts)) in enumerate(zip(self.tokenizers, self.tables)):
                ids, sizes = tokenizer(new)
                self.tables[n] = np.concatenate([tokens, ids]), np.concatenate([starts, starts[-1] + np.cumsum(sizes)])
            self.numbers.new = []
        found = []
        for tokens, starts in self.tables:
            sizes = starts[numbers + 1] - starts[numbers]
            ends = np.concatenate([[0], np.cumsum(sizes)])[text_ends]
            found.append(np.split(tokens[_spans(starts[numbers], sizes)], ends[:-1]) if texts else [])
        return found


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, list[int]]:
    """All ids in one array, and the length of each list."""
    sizes = [len(ids) for ids in lists]
    return np.fromiter(chain.from_iterable(lists), np.uint32, sum(sizes)), sizes


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all entries of some spans, one span after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


@lru_cache(maxsize=1)
def word_encoder(byte_level: bytes, pieces: bytes | None = None) -> WordEncoder:
    """An encoder that the tasks of a Python worker share, with the words it knows. If
    there is a second tokenizer, special tokens are plain text to the first one."""
    if pieces is None:
        return WordEncoder(ByteLevelWords(byte_level))
    return WordEncoder(ByteLevelWords(byte_level, plain_specials=True), PieceWords(pieces))


def text_chunks(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a batch in pieces of about ``CHUNK_BYTES``; null texts are empty."""
    some_ids, some, held = [], [], 0
    for key, text in zip(ids.to_pylist(), texts):
        text = text.as_py() or ""
        if some and held + len(text) > CHUNK_BYTES:
            yield some_ids, some
            some_ids, some, held = [], [], 0
        some_ids.append(key)
        some.append(text)
        held += len(text)
    if some:
        yield some_ids, some
