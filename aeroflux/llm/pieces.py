"""SentencePiece vocabularies, and the best last piece of every text prefix.

A text is marked the way SentencePiece does it: a mark in front, and a mark for
every space. No piece reaches past the end of a marked word, so words are
segmented one by one, and equal words alike. The same holds for the shorter
stretches between any two characters that stand side by side in no piece.

Segmentation goes forward over a word. The state of a prefix is the last piece
of its segmentation, which with the state in front of that piece gives the
whole segmentation. It depends on the prefix alone, so words that begin alike
share it. How a prefix gets its state depends on the kind of vocabulary:

* ``unigram``: the piece with which the sum of piece scores is highest.
* ``merges`` (byte-pair encoding): the one piece that merging would not join
  with, or take apart from, the piece before it. Two pieces stand side by side
  in a merged text exactly if they do so when merged alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import sentencepiece

MARK = "▁"
# Pairs of pieces, and encoded words, that a process remembers for each vocabulary.
REMEMBERED = 1 << 18
# By vocabulary. The tasks that a process runs one after the other share what is in here.
_remembered: dict[str, tuple[dict, dict, dict]] = {}


class State(NamedTuple):
    """The end of a prefix's segmentation: its last piece, and how it got there."""

    start: int  # where the last piece begins
    piece: int  # its id; ~ord(c) for a character c outside the vocabulary
    score: float
    count: int  # pieces so far


START = State(0, ~0x110000, 0.0, 0)


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number below 2**20 for each pair of code points."""
    return (left * np.uint32(0x9E3779B1) + right) * np.uint32(0x9E3779B1) >> np.uint32(12)


class PieceModel:
    """The pieces of a vocabulary file. Its size is that of the vocabulary."""

    def __init__(self, path: str, kind: str = "merges"):
        if kind not in ("merges", "unigram"):
            raise ValueError(f"unknown kind of vocabulary: {kind}")
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.kind = kind
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [model.unk_id()] * 256
        self.has_bytes = False
        self.texts: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.has_bytes = True
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self.texts.append(b"")
            elif model.is_unknown(i):
                self.texts.append(" ⁇ ".encode())
            else:
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
                self.texts.append(piece.replace(MARK, " ").encode())
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces that span several words are not supported")
        self.unknown_score = min(self.scores.values()) - 10.0
        # Ends of pieces, with their ids (-1 if they are none): a longer end than those can't be a piece either.
        self._ends = {piece[k:]: self.ids.get(piece[k:], -1) for piece in self.ids for k in range(len(piece))}
        self._pieces = {i: piece for piece, i in self.ids.items()}
        # Pairs that share a slot with one inside a piece are taken for such a pair, which only makes longer stretches.
        pairs = "".join({piece[k:k + 2] for piece in self.ids for k in range(len(piece) - 1)})
        codes = np.frombuffer(pairs.encode("utf-32-le"), np.uint32)
        self._joined = np.zeros(1 << 20, bool)
        self._joined[_pair_slots(codes[::2], codes[1::2])] = True
        self.key = f"{kind} {hashlib.sha256(model.serialized_model_proto()).hexdigest()}"
        self._recall()
        newline = any("\n" in piece and len(piece) > 1 for piece in self.ids)
        self.split = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if newline else f"{MARK}*[^{MARK}\n]+|{MARK}+|\n").findall

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "_apart", "encoded", "counts")} | {"pattern": self.split.__self__.pattern}

    def __setstate__(self, state):
        self.split = re.compile(state.pop("pattern")).findall
        self.__dict__.update(state)
        self._recall()

    def _recall(self) -> None:
        self._apart: dict[int, bool]
        self.encoded: dict[str, bytes]  # piece ids of words, 32 bits each
        self.counts: dict[str, int]  # numbers of pieces of words
        self._apart, self.encoded, self.counts = _remembered.setdefault(self.key, ({}, {}, {}))

    def words(self, text: str | None) -> list[str]:
        """The marked words of a text; joined, they are the whole marked text."""
        return self.split(MARK + text.replace(" ", MARK)) if text else []

    def cuts(self, marked: str) -> np.ndarray:
        """For every character of a marked text but the first: whether no piece holds it and the one before it."""
        codes = np.frombuffer(marked.encode("utf-32-le"), np.uint32)
        apart = ~self._joined[_pair_slots(codes[:-1], codes[1:])]
        if not self.has_bytes:  # neighbouring unknown characters are one piece
            known = np.isin(codes, [ord(piece) for piece in self.ids if len(piece) == 1])
            apart &= known[:-1] | known[1:]
        return apart

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short string by repeated merging, best score first."""
        parts, score, never = list(text), self.scores.get, float("-inf")
        scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], never)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], never)
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        if len(self._apart) >= REMEMBERED:
            self._apart.clear()
        parts = [] if left == START.piece else [self._pieces[left] if left >= 0 else chr(~left)]
        parts.append(self._pieces[right])
        apart = self._apart[left * len(self.texts) + right] = self.merged("".join(parts)) == parts
        return apart

    def extend(self, word: str, end: int, states: list[State]) -> State:
        """The state of ``word[:end]``, from those of all shorter prefixes."""
        best, start, ends, known, size = None, end - 1, self._ends, self._apart, len(self.texts)
        unigram = self.kind == "unigram"
        while start >= 0 and (piece := ends.get(word[start:end])) is not None:
            if piece >= 0:
                before = states[start]
                if unigram:
                    score = before.score + self.scores[word[start:end]]
                    if best is None or score > best.score:
                        best = State(start, piece, score, before.count + 1)
                elif (apart := known.get(before.piece * size + piece)) or (apart is None and self._stay_apart(before.piece, piece)):
                    return State(start, piece, 0.0, before.count + 1)
            start -= 1
        if best is None or (unigram and word[end - 1] not in self.ids):
            unknown = self._unknown(word[end - 1], states[end - 1], end)
            best = unknown if best is None or unknown.score > best.score else best
        return best

    def _unknown(self, char: str, before: State, end: int) -> State:
        """A character outside the vocabulary: its bytes, or the unknown piece."""
        if self.has_bytes:
            added = len(char.encode("utf-8", "surrogatepass"))
        else:
            added = 0 if before.piece < 0 and before is not START else 1
        return State(end - 1, ~ord(char), before.score + self.unknown_score, before.count + added)

    def piece_ids(self, states: list[State]) -> list[int]:
        """The pieces that lead to the last of the states of a word."""
        found: list[int] = []
        end = len(states) - 1
        while end:
            end, piece, _, _ = states[end]
            if piece >= 0:
                found.append(piece)
            elif self.has_bytes:
                found.extend(self.byte_ids[b] for b in reversed(chr(~piece).encode("utf-8", "surrogatepass")))
            elif not found or found[-1] != self.byte_ids[0]:
                found.append(self.byte_ids[0])  # neighbouring unknown characters are one piece
        found.reverse()
        return found


def forward_states(model: PieceModel, words: Iterable[str]) -> Iterator[tuple[str, list[State]]]:
    """Every distinct word with the states of all its prefixes.

    Sorted, the words are the leaves of a trie in depth-first order. Only the path to
    the current leaf is kept: a word computes the states past the prefix that it
    shares with the word before it. The list of states changes with the next word.
    """
    previous, path = "", [START]
    for word in sorted(words):
        shared = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            shared += 1
        del path[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            path.append(model.extend(word, end, path))
        previous = word
        yield word, path
