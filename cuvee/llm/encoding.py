"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Natural text repeats its words, and encoding a word is far slower than looking
it up. Each Python worker therefore remembers the ids of the words it has seen.
The ids of a text are the same as the library gives for the whole text; a text
in which white space could join its neighbours into one token is encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words remembered by one worker, in two halves: when the newer half is full, it replaces the older one.
MAX_WORDS = 1_000_000
# Bytes of text encoded together; a longer text is encoded on its own. The arrays of a slice take over ten times as much memory.
SLICE = 2 << 20
# New words are encoded in groups, each as one text with bars between its words.
GROUP = 50
# Groups encoded at a time: the library's results take far more memory than the ids.
GROUPS = 20
BAR = " |"


def _latin(character: str) -> bool:
    """Whether this is a Latin letter, which no tokenizer joins to a bar before it."""
    return character < "\u0250" and character.isalpha()


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``spaced`` says that the vocabulary keeps a space with the word after it,
    as byte-level vocabularies do; otherwise white space only separates words.
    ``memory`` is the share of the usual memory for remembered words and for slices
    of text; with less of it, more words are encoded again.
    """

    def __init__(self, tokenizer: Tokenizer, spaced: bool, memory: float = 1):
        self.memory = memory
        self.tokenizer = tokenizer
        self.spaced = spaced
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.bar = self.tokenizer.encode("a" + BAR, add_special_tokens=False).ids[-1]

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, except those that white space may join to others."""
        if self.spaced:
            # Most words have one space or line break before them and no other white space around them.
            # A text's first word has none: behind a bar it keeps its ids if it starts with a letter.
            odd = {w for w in words if "|" in w or len(w.strip()) != len(w) - 1 or len(w) == 1 or w[0] not in " \n"}
            alone = {w for w in odd if "|" in w or not w or w[0].isspace() or w[-1].isspace() or not _latin(w[0])}
        else:
            alone = {w for w in words if "|" in w or not w}
        for w in alone:
            if not self.spaced or w and w[0] not in " \n" and not w[-1].isspace():
                self.known[w] = self._whole(w)
        plain = [w for w in words if w not in alone] if alone else words
        between = BAR if self.spaced else BAR + " "
        groups = [plain[at:at + GROUP] for at in range(0, len(plain), GROUP)]
        for at in range(0, len(groups), GROUPS):
            some = groups[at:at + GROUPS]
            encoded = self.tokenizer.encode_batch_fast([between.join([*g, ""]) for g in some], add_special_tokens=False)
            for group, found in zip(some, encoded):
                ids = np.array(found.ids, dtype="<u4")
                data, start = ids.tobytes(), 0
                for w, end in zip(group, (np.flatnonzero(ids == self.bar) * 4).tolist(), strict=True):
                    self.known[w] = data[start:end]
                    start = end + 4

    def _ids(self, words: list[str]) -> list[bytes | None]:
        """The ids of distinct words, or None for those that white space may join to others."""
        ids = list(map(self.known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        if len(self.known) + len(new) > self.memory * MAX_WORDS // 2:
            self.older, self.known, new = self.known, {}, range(len(words))
        unknown = []
        for i in new:
            word = words[i]
            if (found := self.older.get(word)) is None:
                unknown.append(word)
            else:
                self.known[word] = found
        self._learn(unknown)
        for i in new:
            ids[i] = self.known.get(words[i])
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        place = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // int(self.memory * SLICE)
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(texts)]
        for begin, end in zip(cuts, cuts[1:]):
            yield from self._encode_slice(texts[begin:end])

    def _encode_slice(self, texts: pa.Array) -> Iterator[bytes]:
        """Look each distinct word up once, then lay the ids out in the order of the words."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n" if self.spaced else " "), " ")
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if self.spaced:
            # The first word of a text has no white space before it.
            first = coded.take(pa.array(ends[:-1])).cast(pa.string()).dictionary_encode()
            places = places.copy()
            places[ends[:-1]] = first.indices.to_numpy() + len(words)
            words = [w if w[:1] == "\n" else " " + w for w in words] + first.dictionary.to_pylist()
        ids = pa.array(self._ids(words), pa.large_binary()).take(pa.array(places))
        at = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(ids), 0).to_numpy())])[ends].tolist()
        joined = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])[ends]
        data = memoryview(ids.buffers()[2] or b"")
        for i, whole in enumerate((np.diff(joined) > 0).tolist()):
            yield self._whole(texts[i].as_py()) if whole else bytes(data[at[i]:at[i + 1]])


@cache
def loaded(path: str, spaced: bool, memory: float = 1) -> WordEncoder:
    """This worker's encoder for a tokenizer file.

    Spark runs a task on each core already. Threads of the library's own would
    save no time, and each would keep memory until the worker ends.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_file(path), spaced, memory)


@contextmanager
def encoder(path: str, spaced: bool, memory: float = 1) -> Iterator[WordEncoder]:
    """An encoder for one task. It remembers words for the worker's next tasks, but keeps no buffers."""
    try:
        yield loaded(path, spaced, memory)
    finally:
        pa.default_memory_pool().release_unused()
