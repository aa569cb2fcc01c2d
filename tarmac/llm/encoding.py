"""Byte-level BPE token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "byte_bpe_50k.json"

# Where a byte-level tokenizer cuts a text into pieces before merging bytes within each.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same cuts, found in half the time, for texts of these characters only.
PLAIN = re.compile(r"[\t\n\r -~À-ÿ]*+")
PLAIN_PIECES = re.compile(
    r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ÿ0-9]+|\s+(?!\S)|\s+""")
# A single blank between other characters always starts a piece, so long texts are cut there.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
PART_CHARS = 1 << 19
# Pieces whose ids each half of an encoder's memory holds.
REMEMBERED_PIECES = 250_000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the TOKENIZER_DIR variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART_CHARS and (cut := SAFE_CUT.search(text, start + PART_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class _Pieces(dict):
    """Ids of pieces, as little-endian unsigned 32-bit integers.

    When ``most`` pieces are held, they become the older half and a new half begins, which takes over those that
    come again. So common pieces stay and memory holds twice ``most`` at any time. Pieces of more than
    ``longest`` characters rarely come again and are not kept.
    """

    def __init__(self, tokenizer_file: str, most: int, longest: int = 12):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)  # pieces are cut already
        self._most, self._longest = most, longest
        self._older: dict[str, bytes] = {}

    def added_tokens(self) -> re.Pattern | None:
        """What finds the added tokens in a text, the longest first."""
        tokens = sorted((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, tokens))})") if tokens else None

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= self._longest:
            if len(self) >= self._most:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen.

    Bytes are merged within a piece only, so joining the ids of all pieces gives the ids of the text.
    Prose repeats its words, which makes this several times as fast as encoding every text anew.
    Tokens that the tokenizer file adds to the vocabulary, such as ``<|endoftext|>``, keep their own id
    where a text spells them out, as in the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_PIECES):
        self._pieces = _Pieces(tokenizer_file, remembered)
        self._added = self._pieces.added_tokens()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text as unsigned 32-bit integers."""
        return np.frombuffer(b"".join(self._sections(text)), "<u4")

    def _sections(self, text: str) -> Iterator[bytes]:
        ids = self._pieces.__getitem__
        # Every second section is an added token, which is a piece of its own.
        for number, section in enumerate(self._added.split(text) if self._added else [text]):
            if number % 2:
                yield ids(section)
            else:
                for part in _parts(section):
                    yield b"".join(map(ids, (PLAIN_PIECES if PLAIN.fullmatch(part) else PIECES).findall(part)))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str, remembered: int = REMEMBERED_PIECES) -> TextEncoder:
    """The encoder of this process, which keeps its memory from one group of texts to the next."""
    return TextEncoder(tokenizer_file, remembered)


def encoded(texts: Iterable[str | None], encoder: TextEncoder, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text followed by ``end_id``; a NULL text is empty."""
    for text in texts:
        yield np.append(encoder.encode(text or ""), np.uint32(end_id))
