"""Fast exact encoding of Arrow text columns with the tokenizers library.

Both kinds of vocabulary used here split a text before they merge anything,
and where a blank follows a word they always split. So a text can be encoded
word by word, each with the white space before it, and words repeat: a worker
encodes a word once and looks its ids up from then on, in arrays, by a 64-bit
hash. Texts with white space outside ASCII are encoded as a whole.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa

from quantloom.llm import wordscan

#: Words a worker remembers before it starts afresh, about 40 bytes each.
KNOWN_WORDS = 4_000_000
# Branches that start with one byte each let the search skip all other bytes.
_RARE_SPACE = re.compile(rb"\x1c|\x1d|\x1e|\x1f|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
                         rb"|\xe2\x81\x9f|\xe3\x80\x80")

# Latin letters, then ASCII signs other than the apostrophe: both vocabularies
# split such a word between the two and nowhere else.
_PLAIN_WORD = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\\[-`{-~]*)")


def _byte_signs() -> str:
    """How byte-level vocabularies write each byte: printable Latin-1 characters
    as they are, the others as the characters from 0x100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = count(0x100)
    return "".join(chr(b if b in printable else next(other)) for b in range(256))


_BYTE_SIGNS = _byte_signs()


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to ids with an end id after each text.

    ``keeps_space`` tells that the vocabulary encodes white space too; otherwise
    it only separates words. Special tokens written in a text are ordinary text.
    """

    def __init__(self, path: str, end_id: int, keeps_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        self.end_id, self.keeps_space = end_id, keeps_space
        self._forget()

    def _forget(self) -> None:
        self.ids = np.array([self.end_id], np.uint32)  # of all known words, one after the other
        self.first, self.length = np.array([0]), np.array([1])  # where each word's ids lie; word 0 is the end
        self.hashes, self.word = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted by hash

    def _ids_of(self, words: list[str]) -> tuple[array, array]:
        """Ids of all words, one after the other, and their number for each word.

        Plain words can go straight to the merges, letters and signs apart, in
        the form that the vocabulary gives them.
        """
        merge, spaced, plain = self.model.model.tokenize, self.keeps_space, _PLAIN_WORD.fullmatch
        signs: dict[str, list[int]] = {"": []}
        ids, length = array("I"), array("q")
        for word in words:
            match = plain(word if spaced else word.lower())
            if match:
                letters, end = match.groups()
                if end not in signs:
                    signs[end] = [t.id for t in merge(end)]
                written, _ = codecs.charmap_decode(letters.encode(), "strict", _BYTE_SIGNS)
                found = [t.id for t in merge(written)] + signs[end]
            else:
                found = self.model.encode(word, add_special_tokens=False).ids
            ids.extend(found)
            length.append(len(found))
        return ids, length

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember new words, given in the order of their hashes."""
        ids, length = self._ids_of(words)
        flat, length = np.array(ids, np.uint32), np.array(length, np.int64)
        new = np.arange(len(self.first), len(self.first) + len(words))
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(length) - length))
        self.length = np.concatenate((self.length, length))
        self.ids = np.concatenate((self.ids, flat))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.word = np.insert(self.hashes, at, hashes), np.insert(self.word, at, new)

    def _pieces(self, block: wordscan.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte spans to encode, and the index of each text's first."""
        starts, ends, firsts = block.starts, block.ends, block.words
        if self.keeps_space:
            # Each word with the white space before it, and what follows the last.
            owner = block.text_of_word()
            before = np.concatenate(([0], ends[:-1])) if len(ends) else ends
            starts = np.maximum(before, block.cuts[owner])
            last = np.where(firsts[1:] > firsts[:-1], ends[np.maximum(firsts[1:], 1) - 1] if len(ends) else 0,
                            block.cuts[:-1])
            tail = np.flatnonzero(last < block.cuts[1:])
            starts = np.insert(starts, firsts[tail + 1], last[tail])
            ends = np.insert(ends, firsts[tail + 1], block.cuts[tail + 1])
            firsts = firsts + np.searchsorted(tail, np.arange(len(firsts)))
        raw = bytes(block.data)
        rare = sorted({int(np.searchsorted(block.cuts, m.start(), side="right")) - 1
                       for m in _RARE_SPACE.finditer(raw)})
        for text in reversed(rare):
            a, b = firsts[text], firsts[text + 1]
            starts = np.concatenate((starts[:a], [block.cuts[text]], starts[b:]))
            ends = np.concatenate((ends[:a], [block.cuts[text + 1]], ends[b:]))
            firsts = np.concatenate((firsts[:text + 1], firsts[text + 1:] - (b - a) + 1))
        return starts, ends, firsts

    def encode(self, block: wordscan.Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and the offset of each text's first id."""
        starts, ends, firsts = self._pieces(block)
        coded = pa.array(block.hashes(starts, ends)).dictionary_encode()
        distinct, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(distinct)  # sorted hashes are found much faster among the known ones
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        distinct, which = distinct[order], rank[which]
        if len(self.hashes) + len(distinct) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        at[at == len(self.hashes)] = 0
        new = np.flatnonzero(self.hashes[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            example = np.zeros(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            raw = memoryview(block.data)
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
            self._learn(distinct[new], [str(raw[a:b], "utf-8") for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)
        words = np.insert(self.word[at][which] if len(which) else which, firsts[1:], 0)
        length = self.length[words]
        stops = np.cumsum(length)
        ids = self.ids[np.repeat(self.first[words] - stops + length, length) + np.arange(stops[-1])]
        return ids, np.concatenate(([0], stops[firsts[1:] + np.arange(block.n)]))


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int, keeps_space: bool) -> Encoder:
    """The worker's own encoder, which lasts from task to task."""
    return Encoder(path, end_id, keeps_space)


def encoded(column: pa.Array, path: str, end_id: int, keeps_space: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, ids and offsets for each block of a text column."""
    for block in wordscan.blocks(column):
        yield block.first, *encoder(path, end_id, keeps_space).encode(block)
