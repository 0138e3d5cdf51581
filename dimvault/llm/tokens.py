"""Token ids of whole texts, from a byte-level vocabulary file in the tokenizer folder."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers before it starts anew, and characters encoded together.
KNOWN_WORDS, TOGETHER = 500_000, 1_000_000


def _ends_in_space(word: str) -> bool:
    """Whether a space after the word might share a token with its end; then the whole text is encoded at once."""
    return not word or word[-1].isspace()


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


class Encoder:
    """Encodes texts word by word, remembering the ids of words it has seen.

    The vocabulary never joins a character that is not a space to a space that
    follows it, so a text may be cut before each such space without changing
    its ids. New words are encoded together; the ids of each begin at a token
    that begins with a space.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID}
        )
        self._spaced = np.zeros(END_OF_TEXT_ID + 1, bool)
        self._spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self._known: dict[str, bytes | None] = {"": None}

    def _ids(self, text: str, special: bool = False) -> bytes:
        ids = self._encoding.encode(text, allowed_special="all") if special else self._encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        words = [word for word in words if word]
        ids = np.array(self._encoding.encode_ordinary("".join(f" {word}" for word in words)), "<u4")
        cuts = [*(np.flatnonzero(self._spaced[ids]) * 4).tolist(), len(ids) * 4]
        ids = ids.tobytes()
        self._known.update(zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))
        self._known.update((word, None) for word in words if _ends_in_space(word))

    def encode(self, texts: Iterable[str | None], special: bool = True) -> Iterator[bytes]:
        """The ids of each text, little-endian in 32 bits each; null is empty.

        ``special``: the end-of-text string becomes its own id, else it is ordinary text.
        """
        texts = [text or "" for text in texts]
        while texts:
            sizes = np.cumsum([len(text) for text in texts])
            now = int(np.searchsorted(sizes, TOGETHER)) + 1
            split = [text.split(" ") for text in texts[:now]]
            if len(self._known) > KNOWN_WORDS:
                self._known = {"": None}
            if new := list(set(chain.from_iterable(split)) - self._known.keys()):
                self._learn(new)
            for text, words in zip(texts[:now], split):
                ids = [self._known[word] for word in words[1:]]
                if None in ids or _ends_in_space(words[0]) or (special and END_OF_TEXT in text):
                    yield self._ids(text, special)
                else:
                    yield self._ids(words[0]) + b"".join(ids)
            texts = texts[now:]


@lru_cache(1)
def encoder(folder: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(folder)
