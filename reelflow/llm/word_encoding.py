"""Whole-text encoding with a `tokenizers` model, one library call per distinct word.

A BPE model never merges across the borders that its splitting rule puts between
words, so a text may be cut there without changing its ids. Each cut word is
encoded once by the library and then looked up, which makes the cost of a text that
of its new words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa

# Characters that Unicode calls white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A white-space run with the visible run after it, or the visible run that starts a text: safe in any text.
CHUNK = re.compile(f"[{SPACE}]+[^{SPACE}]*|[^{SPACE}]+")
# Latin letters whose lower case is one letter.
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"
# Words and what lies between them: safe in texts of ASCII and these letters without apostrophes.
WORD = re.compile(f" ?[{LATIN}]+|[^{LATIN}]+(?=[\t-\r ][{LATIN}])|[^{LATIN}]+")
UNUSUAL = re.compile(f"[^\x00-&(-\x7f{LATIN}]")

CACHED_WORDS = 1_000_000
BATCH_BYTES = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Cache(dict):
    """Values made once per word."""

    def __init__(self, make: Callable[[str], bytes]):
        self._make = make

    def __missing__(self, word: str) -> bytes:
        self[word] = value = self._make(word)
        return value


class WordEncoder:
    """Ids of whole texts, or their number; the word caches are bounded."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._folds = self._encode_any(" Ab") == self._encode_any("ab")  # case and spaces don't count
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {}  # the model's letter for each byte that ASCII and Latin texts can hold
        for char in map(chr, range(0x250)):
            self._letters.update(zip(char.encode(), level.pre_tokenize_str(char)[0][0]))
        self._words, self._chunks = _Cache(self._encode_word), _Cache(self._encode_any)
        self._lengths: dict[str, int] = {}

    def _encode_any(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if not word[-1].isalpha():
            return self._encode_any(word)
        raw = (word.lstrip() if self._folds else word).encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(raw)]).tobytes()

    def _cut(self, text: str) -> tuple[bool, list[str]]:
        """Whether the text is plain, and its words."""
        if UNUSUAL.search(text) or any(t in text for t in self._added):
            return False, CHUNK.findall(text)
        return True, WORD.findall(text.lower() if self._folds else text)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null and empty texts have none."""
        plain, words = self._cut(text or "")
        cache = self._words if plain else self._chunks
        if len(cache) > CACHED_WORDS:
            cache.clear()
        return b"".join(map(cache.__getitem__, words))

    def lengths(self, texts: list[str | None]) -> list[int]:
        """Number of ids of each text. The new words of all texts are encoded as one batch."""
        if len(self._lengths) > CACHED_WORDS:
            self._lengths.clear()
        cut = [self._cut(t or "")[1] for t in texts]
        new = list(set().union(*cut).difference(self._lengths))
        self._lengths.update(zip(new, map(len, self._tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(self._lengths.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file; Spark reuses workers between tasks."""
    return WordEncoder(path)


def by_bytes(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[list[str | None]]:
    """Runs of texts of about ``limit`` characters; a longer text forms its own run."""
    size, run = 0, []
    for value in column:
        text = value.as_py()
        n = len(text) if text else 0
        if run and size + n > limit:
            yield run
            size, run = 0, []
        run.append(text)
        size += n
    if run:
        yield run


def encoded_rows(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[tuple[object, bytes]]:
    """(first column's value, ids of the second column's text) for every row."""
    model = encoder(path)
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            yield key.as_py(), model.encode(text.as_py())
