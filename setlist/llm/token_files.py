"""Token ids in binary files that can be read document by document.

A file is a row of independent zstandard frames, one per document in ascending id order, each
holding the document's token ids as little-endian unsigned 32-bit integers. One more frame
lists the document ids as signed 64-bit integers. The file ends with the seek table of the
zstandard seekable format: the compressed size, the size and the checksum of every frame. A
reader finds a document's place in the table and decompresses only its frame.

Each task writes its own new file and reports it; the files of failed or repeated attempts
are in no report, so they are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlist.llm.columns import no_cycle_search, shared_in_worker
from setlist.llm.words import look_up

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = "<IBI"  # frames, descriptor, magic number
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

NO_ID = -(1 << 63)  # stands for a null document id
#: Words remembered by one Python worker; beyond that the memory starts afresh.
CACHE_SIZE = 1_000_000
BATCH_ROWS = 100


def checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes frames to an open file and the seek table at its end."""

    def __init__(self, file, level: int = 3):
        import zstandard

        self.file, self.table = file, []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.file.write(packed)
        self.table.append((len(packed), len(data), checksum(data)))

    def finish(self) -> None:
        entries = np.array(self.table, ENTRY).tobytes()
        footer = struct.pack(FOOTER, len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)))
        self.file.write(entries + footer)


class FrameReader:
    """Reads single frames of an open, seekable file and checks them."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, 2) - struct.calcsize(FOOTER)
        file.seek(end)
        frames, _, magic = struct.unpack(FOOTER, file.read())
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        file.seek(end - frames * ENTRY.itemsize)
        self.table = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate(([0], np.cumsum(self.table["packed"], dtype=np.int64)))
        self.keys = np.frombuffer(self.frame(frames - 1), "<i8")

    def frame(self, i: int) -> bytes:
        import zstandard

        self.file.seek(int(self.starts[i]))
        packed = self.file.read(int(self.table["packed"][i]))
        data = zstandard.ZstdDecompressor().decompress(packed)
        if checksum(data) != self.table["checksum"][i]:
            raise ValueError(f"frame {i} is damaged")
        return data

    def tokens(self, i: int) -> np.ndarray:
        return np.frombuffer(self.frame(i), "<u4")

    def find(self, key: int) -> np.ndarray | None:
        """The token ids of the document ``key``, or None."""
        at = int(np.searchsorted(self.keys, key))
        return self.tokens(at) if at < len(self.keys) and self.keys[at] == key else None


def open_file(uri: str, mode: str):
    """Opens a file of any store that Arrow knows: a local path, hdfs://, s3:// or gs://."""
    from pyarrow.fs import FileSystem

    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    store, path = FileSystem.from_uri(uri)
    return store.open_output_stream(path) if mode == "wb" else store.open_input_file(path)


class TokenEncoder:
    """Token ids of texts as bytes, with each distinct word encoded once.

    In a byte-level vocabulary, a word after a single space or line end is encoded the same way
    wherever it stands. New words are passed to the tokenizer together and told apart again by
    the mark that their first token carries. Texts with any other white space between words
    are passed to it whole.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        # Spark gives each task its core; threads of the tokenizer's own would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end = np.array([end_id], "<u4").tobytes()
        names = sorted((i, name) for name, i in self.tokenizer.get_vocab().items())
        self.starts_word = np.zeros(names[-1][0] + 1, bool)
        for i, name in names:
            self.starts_word[i] = name[0] in "\u0120\u010a"  # a space and a line end, byte-level
        self.words: dict[str, bytes] = {}

    def ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def learn(self, words: set[str]) -> None:
        """Encodes new words, each written with the space or line end before it. Words that cannot
        be told apart from the white space around them get an empty code."""
        plain = [w for w in words if len(w) > 1 and not w[1].isspace() and not w[-1].isspace()]
        self.words.update(dict.fromkeys(words.difference(plain), b""))
        groups = [plain[i:i + 200] for i in range(0, len(plain), 200)]
        for group, ids in zip(groups, self.ids(["".join(g) for g in groups]), strict=True):
            cuts = np.flatnonzero(self.starts_word[ids])
            if len(cuts) == len(group):
                codes, cuts = ids.tobytes(), (4 * cuts).tolist() + [4 * len(ids)]
                self.words.update(
                    (w, codes[i:j]) for w, i, j in zip(group, cuts, cuts[1:], strict=False)
                )
            else:  # white space inside a word: one by one
                self.words.update((w, x.tobytes()) for w, x in zip(group, self.ids(group), strict=True))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each whole text and the end id; a null text counts as empty."""
        cut = [
            f"\n{t}".replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:] if t else [] for t in texts
        ]
        if len(self.words) > CACHE_SIZE:
            self.words.clear()
        with no_cycle_search():
            found = look_up(cut, self.words, self.learn)
        out = []
        for text, codes in zip(texts, found, strict=True):
            if b"" in codes or text and "\0" in text:
                out.append(self.ids([text])[0].tobytes() + self.end)
            else:  # the line end put before the first word is one token
                out.append(b"".join(codes)[4:] + self.end)
        return out


def worker_encoder(tokenizer_file: str, end_id: int) -> TokenEncoder:
    """The encoder that all tasks of one Python worker share."""
    return shared_in_worker(
        f"{tokenizer_file} {end_id}", lambda: TokenEncoder(tokenizer_file, end_id)
    )


MANIFEST = "part int, file string, n_docs long, n_tokens long"
MANIFEST_ARROW = pa.schema(
    [("part", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]
)


def write_token_files(
    df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encodes every whole text and writes the ids to files in ``folder``, a new folder that
    all executors reach.

    Documents lie in ascending id order within and across files. Null texts count as empty and
    keep the end id alone; rows with a null id come first; repeated ids keep all their rows.
    """
    ordered = (
        df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, keys, total, part = None, [], 0, 0
        for batch in batches:
            if file is None and len(batch):
                part = batch["part"][0].as_py()
                uri = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
                file = open_file(uri, "wb")
                frames, encoder = FrameWriter(file), worker_encoder(tokenizer_file, end_id)
            keys.append(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
            for start in range(0, len(batch), BATCH_ROWS):
                for code in encoder.encode(batch["text"].slice(start, BATCH_ROWS).to_pylist()):
                    frames.add(code)
                    total += len(code) // 4
        if file is not None:
            ids = np.concatenate(keys).astype("<i8")
            frames.add(ids.tobytes())
            frames.finish()
            file.close()
            row = {"part": [part], "file": [uri], "n_docs": [len(ids)], "n_tokens": [total]}
            yield pa.RecordBatch.from_pydict(row, schema=MANIFEST_ARROW)

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reads every document back: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as stored."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select(
        "part", "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start in zip(batch["file"], batch["start"], strict=True):
                with open_file(uri, "rb") as file:
                    frames = FrameReader(file)
                    sizes = frames.table["size"][:-1].astype(np.int64) // 4
                    yield pd.DataFrame({
                        "doc_id": pd.Series(frames.keys, dtype="Int64").where(frames.keys != NO_ID),
                        "start": start + np.cumsum(sizes) - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": [zlib.crc32(frames.frame(i)) for i in range(len(sizes))],
                    })

    n_files = max(1, manifest.count())
    return files.repartition(n_files, "part").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def find_document(files: Sequence[str], doc_id: int) -> np.ndarray | None:
    """The token ids of one document, reading one frame of the file that holds it."""
    for uri in files:
        with open_file(uri, "rb") as file:
            found = FrameReader(file).find(doc_id)
            if found is not None:
                return found
    return None
