"""Token ids of whole texts, with each distinct word encoded once per worker.

The word tokenizers this module serves drop white space and never join
characters across it, so a text's ids are the ids of its blank-separated
pieces in order. A Python worker keeps the ids of pieces it has seen (up to
``CACHE_WORDS``; beyond that it starts afresh, which costs time and changes
nothing), so the tokenizer itself runs only on new pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from unicodedata import is_normalized, normalize

import numpy as np

#: Pieces whose ids one worker keeps in memory (about 200 bytes each).
CACHE_WORDS = 1_200_000

END_ID = 2

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: A capital that a mark after it may turn into another letter; some such letters exist in lower case only.
_MARKED = re.compile("[A-Z][\u0300-\U0010ffff]")
#: Signs that a tokenizer splits from the letters before them.
_SIGNS = ".,!?;:#$%&*|()[]{}\"-_/+="

_ENCODERS: dict[str, "WordEncoder"] = {}


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian ids of 2 bytes, or of 4 where the vocabulary needs them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.model = self.tokenizer.model
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.end = np.array([END_ID], self.dtype).tobytes()
        self.known: dict[str, bytes] = {"": b""}
        # Byte-level models take each byte as one printable character: itself where it is one, else the next free one.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = (b for b in range(256) if b not in printable)
        self.byte_signs = {b: 256 + n for n, b in enumerate(rest)}
        self.byte_level = '"ByteLevel"' in self.tokenizer.pre_tokenizer.__getstate__().decode()

    def _word(self, w: str) -> bytes:
        """The ids of one piece; plain lower-case words go to the model without the steps that would not change them."""
        if self.byte_level and w.isalpha() and w == w.lower() and (w.isascii() or is_normalized("NFC", w)):
            signs = w if w.isascii() else w.encode().decode("latin-1").translate(self.byte_signs)
            ids = [t.id for t in self.model.tokenize(signs)]
        else:
            ids = self.tokenizer.encode(w, add_special_tokens=False).ids
        return array(self.code, ids).tobytes()

    def _learn(self, w: str) -> bytes:
        """Keep and return the ids of a new piece; letters followed by signs are two pieces put together."""
        base = w.rstrip(_SIGNS)
        # Some letters end in a mark once they are normalised and lower-cased, and marks go with the signs after them.
        if base and base != w and base.isalpha() and (base.isascii() or normalize("NFC", base).lower()[-1].isalpha()):
            ids = b"".join(self.known.get(part) or self._learn(part) for part in (base, w[len(base) :]))
        else:
            ids = self._word(w)
        self.known[w] = ids
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text followed by the end id; a null text has the end id alone."""
        if len(self.known) > CACHE_WORDS:
            self.known = {"": b""}
        out = []
        for text in texts:
            text = text or ""
            special = "<|" in text  # names of special tokens keep their case
            marked = not special and not text.isascii() and _MARKED.search(text)
            if not special and not marked:
                text = text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")
            pieces = text.replace("\n", " ").split(" ")
            if marked:  # the tokenizer composes letters and marks before it lower-cases them
                pieces = [p.lower() if p.isascii() else p for p in pieces]
            found = list(map(self.known.get, pieces))
            at = -1
            for _ in range(found.count(None)):
                at = found.index(None, at + 1)
                found[at] = self._learn(pieces[at])
            out.append(b"".join(found) + self.end)
        return out


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
