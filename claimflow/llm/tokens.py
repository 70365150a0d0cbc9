"""Token ids of whole texts, by a tokenizers file, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

#: Remembered words in each Python worker, about 200 bytes each.
REMEMBERED = 1_000_000
#: Texts are encoded together until they have so many pieces, so that new words come in large batches.
GROUP = 200_000
#: New words encoded as one text.
WORDS = 100
#: A run of white space with the word after it.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: White space after a line break.
BROKEN = re.compile(r"\n\s")
#: What separates new words that are encoded as one text: the first of these that has ids of its own. No
#: token joins it to its neighbours.
MARKS = ("\n", "\n\x01\n")
#: New words that can be encoded so: at most one blank, then no white space and no mark.
PLAIN = re.compile(r" ?[^\s\x01]+")
#: Signs that are encoded apart from the letter before them, so that "word" and "word," share their work.
ENDINGS = ".,;:!?#*%$&"


def pieces(text: str) -> list[str]:
    """``text`` cut where white space starts. Byte-level and word-level vocabularies start a new token
    there too, so the pieces can be encoded one by one."""
    if "\0" in text or "  " in text or " \n" in text or text[-1:].isspace() or BROKEN.search(text):
        return PIECES.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")  # the same tokens, several times faster


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.between, (self.mark,) = next((text, ids) for text in MARKS if len(ids := self.encoded(text)))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null is empty."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(pieces(text or ""))
            size += len(group[-1])
            if size > GROUP:
                yield from self.joined(group)
                group, size = [], 0
        yield from self.joined(group)

    def joined(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*group).difference(self.known))
        for text in group:
            yield b"".join(map(self.known.__getitem__, text))

    def learn(self, new: set[str]) -> None:
        """Remember the ids of ``new`` pieces."""
        ended = {}
        for piece in new:
            stem = piece.rstrip(ENDINGS)
            if len(stem) < len(piece) and stem[-1:].isalpha():
                ended[piece] = stem, piece[len(stem) :]
        parts = new.difference(ended).union(*ended.values()).difference(self.known)
        plain = [part for part in parts if PLAIN.fullmatch(part)]
        for at in range(0, len(plain), WORDS):
            some = plain[at : at + WORDS]
            ids = self.encoded(self.between.join(some))
            marks = np.flatnonzero(ids == self.mark)
            starts, stops = [0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)]
            self.known.update((part, ids[a:b].tobytes()) for part, a, b in zip(some, starts, stops, strict=True))
        self.known.update((part, self.encoded(part).tobytes()) for part in parts.difference(plain))
        self.known.update((piece, self.known[stem] + self.known[end]) for piece, (stem, end) in ended.items())

    def encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizers file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
