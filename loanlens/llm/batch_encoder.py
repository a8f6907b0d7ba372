"""Tokenizer ids of many whole texts, encoding each repeated word once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanlens.llm.worker_memory import give_back

#: White space as the tokenizers' patterns know it.
_SPACE = r"[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNSAFE = f"^ | $| {_SPACE}|{_SPACE} "
#: Marks that close a word and never join it in a token.
_MARKS = ".,;:!?%&#*$|"
_SLICE_TEXTS = 1000
_AT_ONCE = 10_000
_JOINED_WORDS = 200


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[s:s + n]`` for each start and length."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def _strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings, converted at once instead of one by one."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class BatchEncoder:
    """Encodes texts exactly as the tokenizer file does, special tokens read as plain text.

    Both kinds of tokenizer used here split a text at white space before anything else. A single
    space between two other characters is therefore always a boundary, and the ids of a text are
    those of its pieces in turn. Texts with any other use of spaces are encoded in one go. ``max_words``
    bounds the pieces remembered between batches.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._max_words = max_words
        one, two, both = ([*self._tokenizer.encode(x, add_special_tokens=False).ids] for x in ("a", "b", "a b"))
        self._lead = "" if both == one + two else " "
        #: Tokens at a word's edge: those that open one after a space, or else those that close one.
        self._edges = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._edges[[i for token, i in self._tokenizer.get_vocab().items()
                     if (token.startswith("\u0120") if self._lead else token.endswith("</w>"))]] = True
        self._known: dict[str, int] = {}
        self._ids, self._starts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for i in range(0, len(texts), _AT_ONCE):
            found += [x.ids for x in self._tokenizer.encode_batch_fast(texts[i:i + _AT_ONCE], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _is_word(self, piece: str) -> bool:
        """Whether the tokenizer takes ``piece`` as one word: letters alone, after the space that leads it."""
        return (piece.startswith(self._lead) and piece[len(self._lead):].isalpha()
                and (piece.isascii() or max(piece) < "\u0250"))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words as few texts, which costs less, and tell them apart by the tokens at their edges."""
        gap = "" if self._lead else " "
        ids, _ = self._encode_whole([gap.join(words[i:i + _JOINED_WORDS]) for i in range(0, len(words), _JOINED_WORDS)])
        edges = np.flatnonzero(self._edges[ids])
        if len(edges) != len(words):  # a letter that the tokenizer splits in two
            return self._encode_whole(words)
        return ids, np.diff(edges, append=len(ids)) if self._lead else np.diff(edges, prepend=-1)

    def _add(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        if not pieces:
            return
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces))))
        self._ids.append(ids)
        self._starts.append(self._starts[-1][-1] + np.cumsum(lengths))

    def _entries(self, numbers: list[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of remembered pieces start, and how many there are."""
        if len(self._ids) > 1:
            self._ids, self._starts = [np.concatenate(self._ids)], [np.concatenate(self._starts)]
        starts, at = self._starts[0], np.asarray(numbers, np.int64)
        return starts[at], starts[at + 1] - starts[at]

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The entry of each piece among the remembered ones, encoding those that are new.

        A letter followed by closing marks is a boundary too, so "word," costs no more than "word".
        """
        known = self._known
        new = list(dict.fromkeys(x for x in pieces if x not in known))
        if new:
            bodies = [x.rstrip(_MARKS) for x in new]
            marked = [(x, body) for x, body in zip(new, bodies)
                      if len(body) < len(x) and body and body[-1].isalpha() and body[-1] < "\u0250"]
            whole = set(new).difference(x for x, _ in marked)
            whole.update(y for x, body in marked for y in (body, x[len(body):]) if y not in known)
            words = [x for x in whole if self._is_word(x)]
            self._add(words, *self._encode_words(words))
            others = list(whole.difference(words))
            self._add(others, *self._encode_whole(others))
            if marked := [(x, body) for x, body in marked if x not in known]:
                starts, lengths = self._entries([known[y] for x, body in marked for y in (body, x[len(body):])])
                self._add([x for x, _ in marked], ragged_take(self._ids[0], starts, lengths),
                          lengths.reshape(-1, 2).sum(1))
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.split_pattern(texts, " ")
        at = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        codes, pieces = coded.indices.to_numpy(), coded.dictionary
        kept = len(self._known) if len(self._known) >= self._max_words else None
        entry = self._numbers(_strings(pc.binary_join_element_wise(self._lead, pieces, "")))[codes]
        if self._lead:
            entry[at[:-1]] = self._numbers(_strings(pieces.take(pa.array(codes[at[:-1]]))))
        starts, lengths = self._entries(entry)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = ragged_take(self._ids[0], starts, lengths)
        if kept is not None:  # the memory is full of earlier, mostly frequent pieces, so new ones go again
            while len(self._known) > kept:
                self._known.popitem()
            self._starts = [self._starts[0][:kept + 1].copy()]
            self._ids = [self._ids[0][:self._starts[0][-1]].copy()]
        return ids, np.diff(ends[at])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """One array of ids per text; null counts as empty."""
        out: list[np.ndarray] = []
        texts = pc.fill_null(texts, "")
        for i in range(0, len(texts), _SLICE_TEXTS):
            part = texts.slice(i, _SLICE_TEXTS)
            unsafe = pc.match_substring_regex(part, _UNSAFE).to_numpy(zero_copy_only=False)
            ids, lengths = self._encode_pieces(part.filter(pa.array(~unsafe)))
            safe = iter(np.split(ids, np.cumsum(lengths)[:-1]) if len(lengths) else [])
            whole = iter([np.array(self._tokenizer.encode(x, add_special_tokens=False).ids, np.uint32)
                          for x in part.filter(pa.array(unsafe)).to_pylist()])
            out += [next(whole) if odd else next(safe) for odd in unsafe.tolist()]
        return out


_LOADED: dict[str, BatchEncoder] = {}
_IDLE_SECONDS = 1
_idle: list[Timer] = []


def _forget() -> None:
    _LOADED.clear()
    give_back()


@contextmanager
def encoder(path: str) -> Iterator[BatchEncoder]:
    """The encoder of a tokenizer file, for as long as a task reads texts.

    The next task of the same Python worker gets it again with the words it knows. A worker without such a task
    for ``_IDLE_SECONDS`` gives its memory back to the executor.
    """
    while _idle:
        _idle.pop().cancel()
    if path not in _LOADED:
        _LOADED.clear()
        _LOADED[path] = BatchEncoder(path)
    try:
        yield _LOADED[path]
    finally:
        _idle.append(Timer(_IDLE_SECONDS, _forget))
        _idle[-1].daemon = True
        _idle[-1].start()
