"""SentencePiece encoding and decoding with work shared between words.

Text is cut into marked words (``▁word``), which a byte-pair vocabulary never merges across.
The distinct words of a batch are sorted, so they follow each other as in a depth-first walk
of their trie, and each word reuses the forward state of the prefix it shares with the one
before. The state of a prefix is the last piece of its encoding: a piece may follow another
exactly when the two, joined, are encoded as those two pieces again. That makes the forward
search return the encoder's own merges rather than merely a likely segmentation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.columns import in_slices, no_cycle_search, shared_in_worker
from setlist.llm.words import look_up

SPACE = "▁"
#: Words with all spaces before them, and words at the start of a line.
MARKED_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
CUT = "\0"

#: Words and pairs remembered at a time; beyond that the memory starts afresh.
CACHE_SIZE = 600_000
#: Characters by which the pieces that end somewhere are remembered.
END_CHARS = 4


@dataclass
class Memory:
    """What has been learned about a model: it changes the work, never a result."""

    words: dict[str, bytes] = field(default_factory=dict)
    pairs: dict[tuple[str, str], bool] = field(default_factory=dict)
    codes: dict[str, bytes] = field(default_factory=dict)
    ends: dict[str, tuple[int, ...]] = field(default_factory=dict)


class PieceCodec:
    """The pieces of a byte-pair SentencePiece model, with encoding and decoding.

    A task forgets the words it has learned when it ends. With ``shared`` they stay for the next
    task of the same Python worker, which saves time and holds some hundred megabytes."""

    def __init__(self, model_file: str, shared: bool = False):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [
            not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            for i in range(size)
        ]
        self.score = {names[i]: model.get_score(i) for i in range(size) if plain[i]}
        self.ids = {names[i]: i for i in range(size) if plain[i]}
        self.bytes = {int(names[i][3:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.output = [names[i].replace(SPACE, " ").encode() if plain[i] else b"" for i in range(size)]
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        if any("\n" in piece for piece in self.ids):
            raise ValueError("pieces across line ends are not supported")
        #: When each piece is merged, and the two pieces it is merged from.
        self.rank = {piece: -score for piece, score in self.score.items() if len(piece) > 1}
        self.halves = {}
        for piece in self.rank:
            parts = self.merge(piece, 2)
            if len(parts) == 2:
                self.halves[piece] = parts[0], parts[1]
        #: Lengths of the pieces that end in three given characters, longest first; where there
        #: are none, those that end in two.
        lengths: dict[str, set[int]] = {}
        for piece in self.halves:
            lengths.setdefault(piece[-3:], set()).add(len(piece))
        for end, found in lengths.items():
            if end[1:] in self.halves:
                found.add(2)
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.checksum = hashlib.sha256(model.serialized_model_proto()).hexdigest()
        self.shared, self.memory = shared, Memory()

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "memory"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.memory = shared_in_worker(self.checksum, Memory) if self.shared else Memory()

    def merge(self, text: str, parts_left: int = 1) -> list[str]:
        """The encoder's rule: join the neighbours that form the best piece, until none do or
        ``parts_left`` parts are left."""
        parts = list(text)
        while len(parts) > parts_left:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """True when ``before`` and ``piece``, joined, are encoded as these two pieces.

        That is so when nothing was ever merged across their border. The merges that made the
        two are undone, the latest first; at each step the parts that then met at the border
        must not have been the better pair."""
        rank, left, right, until = self.rank, before, piece, np.inf
        while left:
            if rank.get(left + right, np.inf) < until:
                return False
            made_left, made_right = rank.get(left, -1), rank.get(right, -1)
            if made_left > made_right:
                until, left = made_left, self.halves[left][1]
            elif made_right >= 0:  # of equal pairs, the one further left is merged first
                until, right = made_right + 0.5, self.halves[right][0]
            else:
                break
        return True

    def code(self, piece: str) -> bytes:
        """The stored id of a piece; a character outside the vocabulary is spelled in bytes."""
        codes = self.memory.codes
        if piece not in codes:
            spelled = piece.encode("utf-8", "replace") if self.bytes else b" "
            found = self.ids.get(piece)
            ids = [self.bytes.get(b, self.unknown) for b in spelled] if found is None else [found]
            codes[piece] = np.array(ids, "<i4").tobytes()
        return codes[piece]

    def piece_lengths(self, end: str) -> tuple[int, ...]:
        """Lengths of the pieces that may end a text with these last characters, longest first:
        those of up to ``END_CHARS`` characters do."""
        found = self.lengths.get(end[-3:]) if len(end) > 2 else None
        found = found or self.lengths.get(end[-2:], ())
        return tuple(n for n in found if n > END_CHARS or n <= len(end) and end[-n:] in self.halves)

    def learn(self, words: Iterable[str]) -> None:
        """Encodes distinct words in sorted order, reusing the states of shared prefixes."""
        halves, ends = self.halves, self.memory.ends
        pairs, learned = self.memory.pairs, self.memory.words
        follows, code = self.follows, self.code
        last = [""]  # last[i]: the piece that ends the encoding of the first i characters
        previous = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                tail = word[end - END_CHARS:end] if end > END_CHARS else word[:end]
                found = ends.get(tail)
                if found is None:
                    found = ends[tail] = self.piece_lengths(tail) if end > 1 else ()
                for length in found:
                    if length <= end:
                        piece = word[end - length:end]
                        if length <= END_CHARS or piece in halves:
                            pair = last[end - length], piece
                            known = pairs.get(pair)
                            if known is None:
                                known = pairs[pair] = follows(*pair)
                            if known:
                                last.append(piece)
                                break
                else:
                    last.append(word[end - 1])
            parts, end = [], len(word)
            while end:
                parts.append(code(last[end]))
                end -= len(last[end])
            parts.reverse()
            learned[word] = b"".join(parts)
            previous = word

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null or empty text has none."""
        marked = []
        for text in texts:
            whole = SPACE + text.replace(" ", SPACE) if text else ""
            if SPACE * 2 in whole or CUT in whole:  # spaces in a row may merge with each other
                marked.append(MARKED_WORD.findall(whole))
            else:
                cut = whole.replace(SPACE, CUT + SPACE).replace("\n", CUT + "\n")
                marked.append(cut.split(CUT)[1:])
        memory = self.memory
        for known in (memory.words, memory.pairs, memory.codes, memory.ends):
            if len(known) > CACHE_SIZE:
                known.clear()
        with no_cycle_search():
            found = look_up(marked, memory.words, self.learn)
        return [np.frombuffer(b"".join(codes), "<i4") for codes in found]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, without the space put before every text."""
        output = self.output
        text = b"".join([output[i] for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(" ")


CODE_SCHEMA = "ids array<int>, n_tokens long, restored boolean"


def encode_pieces(
    df: DataFrame, codec: PieceCodec, text: str = "text", result: str = "pieces"
) -> DataFrame:
    """Adds a struct column with the token ``ids`` of each whole text, their number, and
    whether decoding them gives the text back.

    Null and empty texts have no tokens. A literal ``▁`` in a text is read as a space, as the
    format has it, so such a text is not restored. Equal texts get equal ids.
    """

    @F.pandas_udf(CODE_SCHEMA)
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(texts):
            rows = [
                (ids, len(ids), codec.decode(ids.tolist()) == (text or ""))
                for text, ids in zip(batch, codec.encode(batch), strict=True)
            ]
            yield pd.DataFrame(rows, columns=["ids", "n_tokens", "restored"])

    return df.withColumn(result, encode(F.col(text)))


def decode_pieces(
    df: DataFrame, codec: PieceCodec, ids: str = "ids", result: str = "text"
) -> DataFrame:
    """Adds the text of a column of token ids; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in in_slices(lists):
            yield pd.Series([codec.decode(x if x is not None else ()) for x in batch], dtype=object)

    return df.withColumn(result, decode(F.col(ids)))
