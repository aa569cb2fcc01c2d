"""SentencePiece token ids of whole texts, and the texts that ids spell, for merge-type (BPE) vocabularies.

A text starts as single characters. An agenda holds every pair of neighbours whose joined text is in the
vocabulary, ordered by score, the leftmost of equals first. The first pair is joined, its new neighbours
enter the agenda, and so on until the agenda is empty. Characters that the vocabulary lacks are spelled in bytes.

No piece continues over the start of a run of blanks, so every word is encoded by itself and remembered. The new
words of a batch are merged side by side, and the ``sentencepiece`` library encodes them too: each text says
whether the two agree.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm.text import read_documents

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space inside pieces
WORDS = re.compile(f"{BLANK}({BLANK}*[^{BLANK}]*)")
# Words that a worker remembers. Longer ones rarely come again, and are merged one at a time.
MOST_WORDS, LONGEST_WORD = 800_000, 24
# Characters whose words are held in memory together.
PART_CHARS = 1 << 21
NONE, GONE, NO_RANK = -1, -2, np.int32(2**31 - 1)


def default_model() -> str:
    """The model file in the folder that the TOKENIZER_DIR variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceVocabulary:
    """The pieces of a model, the order in which they are merged, and what each id spells."""

    def __init__(self, library: SentencePieceProcessor):
        every = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in every]
        special = {i for i in every if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.unknown = library.unk_id()
        self.ids = {piece: i for i, piece in enumerate(pieces) if i not in special}
        # Equal scores share a rank, so that the leftmost of such pairs comes first.
        scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: places[score] for piece, score in scores.items()}
        self.bytes = {int(pieces[i][1:-1], 16): i for i in every if library.is_byte(i)}
        spelled = {i: bytes([b]) for b, i in self.bytes.items()} | {self.unknown: " ⁇ ".encode()}
        self._plain = spelled.keys()
        self.spelled = [spelled.get(i, b"" if i in special else piece.replace(BLANK, " ").encode())
                        for i, piece in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        """Ids of one normalized text of any length."""
        ranks, symbols = self.ranks, list(text)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < n and (rank := ranks.get(pair := symbols[left] + symbols[right])) is not None:
                heapq.heappush(agenda, (rank, left, pair))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            # Either symbol may have been joined to another one since the pair was proposed.
            if not symbols[left] or right == n or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [i for symbol in symbols if symbol for i in self.spell(symbol)]

    def spell(self, symbol: str) -> Iterable[int]:
        if (found := self.ids.get(symbol)) is not None:
            return (found,)
        return [self.bytes[b] for b in symbol.encode()] if self.bytes else (self.unknown,)

    def decode(self, ids: list[int]) -> str:
        """The text of these ids; each byte that is no UTF-8 becomes U+FFFD. The first word loses its blank."""
        first = next((i for i in ids if self.spelled[i]), self.unknown)
        spelled = b"".join(map(self.spelled.__getitem__, ids))
        try:
            text = spelled.decode()
        except UnicodeDecodeError:
            text = re.sub("[\udc80-\udcff]", "�", spelled.decode(errors="surrogateescape"))
        return text if first in self._plain else text.removeprefix(" ")


class SideBySide:
    """The same agenda for many short words at once: one row a word, one joined pair a row and step."""

    def __init__(self, vocabulary: PieceVocabulary):
        ids = dict(vocabulary.ids)
        for character in sorted({c for piece in vocabulary.ids for c in piece} - ids.keys()):
            ids[character] = len(vocabulary.spelled) + len(ids)  # only a part of longer pieces
        self._vocabulary = vocabulary
        self._characters = np.full(0x110000, NONE, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = i
        pairs = sorted((ids[left] << 32 | ids[right], vocabulary.ranks[piece], i)
                       for piece, i in vocabulary.ids.items() for cut in range(1, len(piece))
                       if (left := piece[:cut]) in ids and (right := piece[cut:]) in ids)
        self._pairs, self._ranks, self._joined = (np.array(c, t) for c, t in zip(zip(*pairs), (np.int64, np.int32, np.int32)))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the joined pairs."""
        key = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[place] == key, self._ranks[place], NO_RANK), self._joined[place]

    def encode(self, words: list[str], length: int) -> Iterator[bytes]:
        """Ids of words of the same ``length``."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
        # The last column stands for what lies before the first symbol and after the last one.
        symbols = np.column_stack([self._characters[letters], np.full(len(words), NONE, np.int32)])
        after = np.tile(np.arange(1, length + 2, dtype=np.int32), (len(words), 1))
        before = np.tile(np.arange(-1, length, dtype=np.int32), (len(words), 1))
        ranks, joined = np.full(symbols.shape, NO_RANK), np.zeros_like(symbols)
        ranks[:, :-1], joined[:, :-1] = self._pair(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            left = ranks[rows].argmin(1)
            found = ranks[rows, left] < NO_RANK
            rows, left = rows[found], left[found]
            right = after[rows, left]
            symbols[rows, left], symbols[rows, right], ranks[rows, right] = joined[rows, left], GONE, NO_RANK
            end, start = after[rows, right], before[rows, left]
            after[rows, left], before[rows, end] = end, left
            ranks[rows, left], joined[rows, left] = self._pair(symbols[rows, left], symbols[rows, end])
            ranks[rows, start], joined[rows, start] = self._pair(symbols[rows, start], symbols[rows, left])
        symbols = symbols[:, :-1]
        kept, foreign = symbols != GONE, (symbols == NONE) | (symbols >= len(self._vocabulary.spelled))
        ids, ends = symbols[kept].astype("<i4").tobytes(), np.cumsum(kept.sum(1)) * 4
        for row, (start, end, odd) in enumerate(zip([0, *ends.tolist()], ends.tolist(), foreign.any(1).tolist())):
            if odd:  # characters outside the vocabulary were never joined
                yield array("i", (i for place in np.flatnonzero(kept[row]) for i in (
                    self._vocabulary.spell(chr(letters[row, place])) if foreign[row, place] else (symbols[row, place],)))).tobytes()
            else:
                yield ids[start:end]


class PieceEncoder:
    """Encodes texts word by word and remembers words from one batch to the next."""

    def __init__(self, model_file: str):
        self._library = SentencePieceProcessor(model_file=model_file)
        self.vocabulary = PieceVocabulary(self._library)
        self._side_by_side = SideBySide(self.vocabulary)
        if any(BLANK in piece.lstrip(BLANK) for piece in self.vocabulary.ids) or self._library.normalize("a") != f"{BLANK}a":
            raise ValueError("words of this model cannot be encoded by themselves")
        self._words: dict[str, bytes] = {}
        self._differing: set[str] = set()

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words not met before, checked against the library."""
        learned = {}
        for length, group in groupby(sorted(words, key=len), len):
            for some in batched(group, 4096):
                if length <= LONGEST_WORD:
                    ids = self._side_by_side.encode([BLANK + w for w in some], length + 1)
                else:
                    ids = (array("i", self.vocabulary.encode(BLANK + w)).tobytes() for w in some)
                given = self._library.encode([w.replace(BLANK, " ") for w in some], num_threads=1)
                for word, own, other in zip(some, ids, given):
                    learned[word] = own
                    if word and array("i", other).tobytes() != own:  # a blank alone is no text to the library
                        self._differing.add(word)
        return learned

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bool]]:
        """Ids of each text as little-endian 32-bit integers, and whether the library gives the same."""
        split = []
        for text in map(self._library.normalize, texts):
            split.append([] if not text else WORDS.findall(text) if BLANK * 2 in text else text[1:].split(BLANK))
        new = self._learn(set().union(*split) - self._words.keys())
        if len(self._words) + len(new) > MOST_WORDS:
            new |= {w: self._words[w] for w in set().union(*split) if w in self._words}
            self._words = {}
        self._words |= new
        for words in split:
            yield b"".join(map(self._words.__getitem__, words)), self._differing.isdisjoint(words)
        for word in [w for w in new if len(w) > LONGEST_WORD]:
            del self._words[word]


@lru_cache(maxsize=1)
def shared_encoder(model_file: str) -> PieceEncoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    return PieceEncoder(model_file)


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about PART_CHARS characters; a longer text is a run of its own."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > PART_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``tokens``, the text's ids without begin or end, ``decoded``, the text that they spell, and
    ``agrees``, whether the ``sentencepiece`` library gives every word of the text the same ids.

    Whole texts are encoded; a NULL or empty text has no tokens. Rows stay as they are, repeated ones included, but
    columns of these three names are replaced. ``model_file`` must lie at the same path on every machine.
    """
    kind = pa.struct([("tokens", pa.list_(pa.int32())), ("decoded", pa.string()), ("agrees", pa.bool_())])

    def encode(texts: pa.Array) -> pa.Array:
        encoder = shared_encoder(model_file)
        ids, agrees = [], []
        for part in _parts([t or "" for t in texts.to_pylist()]):
            for own, same in encoder.encode(part):
                ids.append(np.frombuffer(own, "<i4"))
                agrees.append(same)
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        tokens = pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)]))
        decoded = pa.array((encoder.vocabulary.decode(i.tolist()) for i in ids), pa.string())
        return pa.StructArray.from_arrays([tokens, decoded, pa.array(agrees, pa.bool_())], fields=list(kind))

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    encoded = F.arrow_udf(encode, "struct<tokens:array<int>,decoded:string,agrees:boolean>")
    return docs.withColumn("tokens", encoded("text")).withColumns(
        {"decoded": F.col("tokens.decoded"), "agrees": F.col("tokens.agrees"), "tokens": F.col("tokens.tokens")})


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksums of the SentencePiece tokens of every document, and of the text they spell."""
    encoded = encode_texts(read_documents(spark, folder).select("doc_id", "text"), default_model())
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
