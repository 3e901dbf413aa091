"""Token ids of whole texts with byte-level BPE tokenizers, inside Spark tasks."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import regex

#: The split pattern of the byte-level vocabularies: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that no version of Unicode counts as white space. A space before one of them always starts a match.
_SOLID = regex.compile(r"[!-~¡-ɏͰ-ᙿ]")
_BREAK = regex.compile(f" (?={_SOLID.pattern})")

#: Characters after which a text is cut at the next such space, so that a long text takes no more memory than a short one.
_PART = 4096

#: Entries that a worker remembers at most, and the longest string that it remembers.
_REMEMBERED, _LONGEST = 1_000_000, 48


class _Memory(dict):
    """A bounded memory of a function of strings: full, it starts again."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = value
        return value


class TokenEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    A byte-level BPE tokenizer splits a text into matches of a fixed pattern and
    merges each on its own. So the ids of a word never depend on its neighbours,
    and a worker asks the tokenizers library once for each word it remembers.
    Parts of a text with runs of white space go through the library as they are,
    and so do whole texts where a tokenizer normalises or splits in another way. The strings of special tokens
    are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        split = self.tokenizer.pre_tokenizer
        self.by_word = (
            isinstance(self.tokenizer.model, models.BPE)
            and isinstance(split, pre_tokenizers.ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        )
        # the library writes each byte as a character of its own; asking it for one
        # character per leading byte shows them all
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        some = [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]
        self.letters = {b: x for c in some for b, x in zip(chr(c).encode(), level.pre_tokenize_str(chr(c))[0][0])}
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.pieces = _Memory(self._piece)
        self.words = _Memory(self._word)

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes | None:
        """Ids of a word with the space before it; None where that space may belong to the match before."""
        if word.isalpha():
            return self._piece(" " + word)
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return self.words[word[:-1]] + self.pieces[word[-1]]
        if not _SOLID.match(word):
            return None
        return b"".join([self.pieces[x] for x in self.matches(" " + word)])

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        parts, start = [], 0
        while cut := _BREAK.search(text, start + _PART):
            parts.append(self._part(text[start : cut.start()]))
            start = cut.start()
        return b"".join([*parts, self._part(text[start:])])

    def _part(self, text: str) -> bytes:
        first, *words = text.split(" ")
        found = [*map(self.pieces.__getitem__, self.matches(first)), *map(self.words.__getitem__, words)]
        try:
            return b"".join(found)
        except TypeError:  # a None: white space that doesn't belong to one word
            return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The encoder of this worker process for a tokenizer file."""
    return TokenEncoder(path)
