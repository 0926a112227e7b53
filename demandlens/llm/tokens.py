"""Pre-tokens: the pieces a text is split into before byte-pair encoding, each encoded on its own.

Since a pre-token's ids do not depend on its neighbours, tasks keep the results
for the pre-tokens they meet in a bounded memo and look most of a text up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import regex
import tiktoken
from tokenizers import Regex, pre_tokenizers

_LATIN = "".join(map(chr, range(256)))


#: A Latin-1 sign of each class of letters; none of them is named in a split pattern.
_STAND_INS = {r"\p{L}": "ª", r"\p{N}": "²", r"\s": "\xa0"}
_OTHER = "¡"


class _StandIns(dict):
    """For ``str.translate``: beyond Latin-1, each letter becomes the sign that stands for its class."""

    def __init__(self, in_class: Callable[[str, str], bool]):
        self.in_class = in_class

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        self[code] = letter if code < 256 else next((s for name, s in _STAND_INS.items() if self.in_class(name, letter)), _OTHER)
        return self[code]


class Splitter:
    """Splits texts by a pattern written with ``\\p{L}``, ``\\p{N}`` and ``\\s`` inside brackets.

    The standard library matches the pattern with the Latin-1 members of these
    classes spelt out. For other letters ``in_class(class, letter)`` decides: the
    tokenizer libraries each know another version of Unicode, so they are asked.
    """

    def __init__(self, pattern: str, in_class: Callable[[str, str], bool]):
        self.pattern = pattern
        for name in _STAND_INS:
            pattern = pattern.replace(name, re.escape("".join(regex.findall(name, _LATIN))))
        self.latin = re.compile(pattern)
        self.stand_ins = _StandIns(in_class)

    def __call__(self, text: str) -> list[str]:
        if is_latin(text):
            return self.latin.findall(text)
        return [text[m.start() : m.end()] for m in self.latin.finditer(text.translate(self.stand_ins))]


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@cache
def _rank_classes(name: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(name, pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})


@cache
def _word_classes(name: str) -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(name), "removed")


#: Contractions, words, numbers and other signs with one leading space, and white space.
BYTE_LEVEL_SPLIT = Splitter(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+""",
    lambda name, letter: bool(_rank_classes(name).encode_ordinary(letter)),
)
#: Contractions, words, single digits and other signs; white space is dropped.
WORD_SPLIT = Splitter(
    r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+""",
    lambda name, letter: not _word_classes(name).pre_tokenize_str(letter),
)

_REMEMBERED = 100_000
_LONGEST_REMEMBERED = 100


class Memo(dict):
    """Results of ``compute`` by pre-token, in two generations. Very long pre-tokens are not kept.

    When the newer generation is full it becomes the older one, whose place it
    takes. A pre-token met again moves up, so frequent ones are never forgotten.
    """

    def __init__(self, compute: Callable[[str], object], remembered: int = _REMEMBERED):
        self.compute = compute
        self.most = remembered // 2
        self.older: dict[str, object] = {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= _LONGEST_REMEMBERED:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
