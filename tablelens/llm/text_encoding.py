"""Token ids of whole texts through the ``tokenizers`` library, one library call per new word.

A pre-tokenizer never joins a visible character with the white space after it, so a text
may be cut there and its ids are the ids of the cuts, one after the other.  Each Python
worker remembers the ids of the words it has met, which a corpus repeats many times.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

# Every code point that Unicode calls white space.
SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# Letters of western European languages, and a word of them after a space.
LETTERS = [chr(code) for code in range(0x41, 0x100) if chr(code).isalpha() and chr(code) not in "\xaa\xb5\xba"]
PLAIN = re.compile(f" [{''.join(LETTERS)}]+")
# Characters that a normalizer leaves a single letter or digit; others may come to end in a mark.
SINGLE = frozenset([*LETTERS, *"0123456789"])

# Words remembered per worker (about 120 MB); later words are encoded each time.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64


class WordEncoder(dict):
    """Maps a word with its leading white space to its ids as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # How the tokenizer hands a single letter to its model, and what it makes of a space before it.
        self.letters = {ord(letter): self._prepared(letter) for letter in LETTERS}
        self.space = self._prepared(" a").removesuffix(self._prepared("a"))

    def _prepared(self, word: str) -> str:
        normalizer = self.tokenizer.normalizer
        word = normalizer.normalize_str(word) if normalizer else word
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".,;" and word[-2:-1] in SINGLE:
            ids = self[word[:-1]] + self[word[-1]]  # punctuation never joins the letter before it
        elif word[0] == "\n" and word[1:2].isalnum():
            ids = self["\n"] + self[word[1:]]  # nor does a line break join the letter after it
        elif PLAIN.fullmatch(word):  # letters are prepared one by one, so the model can be asked directly
            pieces = self.tokenizer.model.tokenize(self.space + word[1:].translate(self.letters))
            ids = array("I", [piece.id for piece in pieces]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (none for null or empty text) as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, WORD.findall(text or "")))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of the vocabulary file at ``path``, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
