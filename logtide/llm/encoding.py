"""Encoding texts with a ``tokenizers`` file, word by word where that is exact.

Many tokenizers drop white space and never look across it.  For those, each
distinct word is encoded once per task and a text is the joined ids of
its words; for all others every text is encoded whole.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

MAX_WORDS = 300_000  # words kept per worker; the memory is emptied when it is full
PUNCTUATION = b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
SAMPLES = ("", "a", "Ab", "straße", "Été", "ñandú", "ein-zwei", "it's,", "x1y", "(word)", "&&&", "The. End", "end...")
SAMPLES += ("»,", "wort»,", "”.", "end”.", "….", "wait….", "5€.", "dogs',", "b>.", "de\u0301.", "कि,")


def _packed(ids: list[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class _Memory(dict):
    """Remembers a function's results by argument."""

    def __init__(self, function: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: bytes) -> bytes:
        value = self[key] = self.function(key)
        return value


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.vocab_size = self.tokenizer.get_vocab_size()
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._latin = {i: byte_level.pre_tokenize_str(chr(i))[0][0] for i in range(0xAA, 0x100)}
        self._words, self._cores = _Memory(self._word), _Memory(self._core)
        self._model = self.tokenizer.model
        self._direct = self._trims = self._lowers = False
        whole = [self._whole(x) for x in SAMPLES]
        joined = self._whole("\n " + "  \t".join(SAMPLES) + "\r\n")
        self.by_word = joined == b"".join(whole)
        if self.by_word:  # each short cut is kept only if it changes nothing
            for name in ("_direct", "_trims", "_lowers"):
                setattr(self, name, True)
                setattr(self, name, [self.encode(x.encode()) for x in SAMPLES] == whole)
                self._words.clear()
                self._cores.clear()

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _core(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self._direct and text.isalpha():
            if text.isascii():
                return _packed([piece.id for piece in self._model.tokenize(text.lower())])
            if max(text) < "Ā":
                return _packed([piece.id for piece in self._model.tokenize(text.lower().translate(self._latin))])
        return self._whole(text)

    def _word(self, word: bytes) -> bytes:
        core = word.rstrip(PUNCTUATION) if self._trims and b"<" not in word else word
        if core == word or not core:
            return self._core(word)
        if not core.decode("utf-8", "replace").lower()[-1].isalnum():  # its last mark and the punctuation are one piece
            return self._core(word)
        return self._cores[core] + self._cores[word[len(core) :]]

    def encode(self, text: bytes | None) -> bytes:
        """All ids of the whole UTF-8 text; a null or empty text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text.decode("utf-8", "replace"))
        for memory in (self._words, self._cores):
            if len(memory) > MAX_WORDS:
                memory.clear()
        if self._lowers and b"<" not in text:  # special tokens keep their case
            text = text.lower()
        return b"".join(map(self._words.__getitem__, text.split()))

    def forget(self) -> None:
        """Drop the remembered words; called at the end of a task, so that workers kept for later jobs stay small."""
        self._words.clear()
        self._cores.clear()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return Encoder(path)
