"""Fast encoders for the public tokenizer files.

Byte-pair merging only depends on the text piece that it works on, so the
merge tables run in tiktoken, which gives the ids of the ``tokenizers`` library
several times faster.  Texts that spell out a special token of the vocabulary
go through the library itself, which gives them that token's id.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from unicodedata import normalize

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabulary splits a text before merging.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_made: dict[str, Callable] = {}


class Library:
    """A vocabulary in the ``tokenizers`` library, and its added tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def byte_encoder(tokenizer_dir: str, name: str = "byte_bpe_50k") -> Callable[[bytes], np.ndarray]:
    """Text bytes to ids by a byte-level vocabulary, of which the folder holds
    a ``.tiktoken`` and a ``.json`` file."""
    path = os.path.join(tokenizer_dir, name)
    if path not in _made:
        library = Library(f"{path}.json")
        with open(f"{path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        coder = tiktoken.Encoding(name, pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})

        def encode(text: bytes) -> np.ndarray:
            plain = text.decode()
            return library.encode(plain) if library.added.search(plain) else np.array(coder.encode_ordinary(plain), np.uint32)

        _made[path] = encode
    return _made[path]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabulary files write for each byte:
    printable Latin-1 characters stand for themselves, the others follow from
    U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


#: Pieces that end a run of letters: each gets a space on both sides.
_APART = re.compile(r"('s|'t|'re|'ve|'m|'ll|'d|[0-9]|(?:[^\w\s]|_)+)")
_PUNCTUATION, _OTHER = re.compile(r"([^\w\s]+)"), re.compile("['0-9_]")
#: Characters whose case, form or class Python and the vocabulary's own rules
#: may see differently; texts that hold one are left to the library.
_UNSURE = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0130\u0250-\u200f\u2028-\U0010ffff]")


class WordEncoder:
    """Ids by a vocabulary with word ends, which drops white space.

    Pieces are set apart by single spaces, and the space after a piece plays
    the part of the word end in the merge table.  Texts with characters from
    outside the European scripts go through the ``tokenizers`` library."""

    def __init__(self, path: str):
        self.library = Library(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letter = _byte_letters()

        def spelled(token: str) -> bytes:
            ends = token.endswith("</w>") and len(token) > 4
            return bytes(letter[c] for c in (token[:-4] if ends else token)) + b" " * ends

        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        singles = [bytes([b]) for b in range(256)]
        ranks: dict[bytes, int] = {}
        for token in (*singles, *(s + b" " for s in singles), *(spelled(a + b) for a, b in merges)):
            ranks.setdefault(token, len(ranks))
        ids = {spelled(t): k for t, k in model["vocab"].items() if t.endswith("</w>") or all(c in letter for c in t)}
        self.to_id = np.array([ids.get(t, 0) for t in ranks], np.uint32)
        self.merge = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: bytes) -> np.ndarray:
        plain = text.decode()
        if _UNSURE.search(plain) or self.library.added.search(plain):
            return self.library.encode(plain)
        spaced = " ".join(normalize("NFC", plain).lower().split()) + " "
        apart = _APART if _OTHER.search(spaced) else _PUNCTUATION
        return self.to_id[np.array(self.merge.encode_ordinary(apart.sub(r" \1 ", spaced)), np.int64)]


def word_encoder(tokenizer_dir: str, name: str = "word_bpe_49k.json") -> WordEncoder:
    """The encoder of a vocabulary with word ends, made once in each process."""
    path = os.path.join(tokenizer_dir, name)
    if path not in _made:
        _made[path] = WordEncoder(path)
    return _made[path]
