"""Token sequences of documents in length-delimited binary files with an offset index.

A record is framed as training readers expect it: the payload's length (8 bytes), a
masked checksum of the length (4), the payload, and a masked checksum of the payload
(4), all little-endian. The checksum is CRC-32C, masked by a rotation and a constant
because checksums of data that hold checksums are weak. A payload is a document's token
ids, the end id last, each as an unsigned integer of 2 bytes if the vocabulary is small
enough, else of 4.

The documents are sorted by id over all files. The index, a Parquet table beside
them, tells each document's file and offset, so that any part of the corpus can be
read in any order. It also decides which files count: a task that is run again
writes a file of its own, and no index row names the one it left unfinished.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from marketlens.sources.tables import job_dir, read_table

END_ID = 0
HEAD, TAIL = 12, 4
INDEX_SCHEMA = "doc_id long, file string, offset long, ids_before long, n_ids long, id_bytes int"
BYTES_PER_FILE = 1 << 26
BYTES_AT_ONCE = 1 << 22  # Read from a file at a time.
# What a task encodes at a time, and how many pieces of text it remembers the ids of.
BYTES_TO_ENCODE, KNOWN_PIECES, PIECE_BYTES = 1 << 22, 1 << 19, 40
# Pieces that are one pre-token each: letters, digits or marks, with a space before them or not.
PRE_TOKEN = re.compile(
    rb" ?(?:(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc8][\x80-\xbf])+|[0-9]+|[!-/:-@[-`{-~]+)"
)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# -- checksums -----------------------------------------------------------------------
def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = tables[0][values & 255]
    for i in (1, 2, 3):
        out = out ^ tables[i][(values >> np.uint32(8 * i)) & 255]
    return out


@lru_cache(maxsize=64)
def _append_zeros(level: int) -> np.ndarray:
    """Tables that move a checksum over 2 * 2**level zero bytes, one table per byte of the checksum."""
    if level:
        half = _append_zeros(level - 1)
        return np.stack([_apply(half, t) for t in half])
    tables = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(16):
        tables = (tables >> np.uint32(1)) ^ np.where(tables & 1, np.uint32(0x82F63B78), np.uint32(0))
    return tables


def masked_checksums(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive payloads in ``data``, each of an even number of bytes.

    Neighbouring pairs of bytes are joined, then pairs of those, for all payloads together.
    """
    left = np.asarray(sizes, dtype=np.int64) // 2
    values = np.frombuffer(data, "<u2").astype(np.uint32)
    starts = np.cumsum(left) - left
    # A checksum starts with 32 bits set, which meet the first 4 bytes.
    values[starts[left > 0]] ^= np.uint32(0xFFFF)
    values[starts[left > 1] + 1] ^= np.uint32(0xFFFF)
    short = np.where(left == 1, np.uint32(0xFFFF), np.uint32(0))
    filled, level = left > 0, 0
    while len(left) and left.max() > 1:
        odd = left % 2  # Zeros before a payload change nothing.
        padded = np.zeros(int((left + odd).sum()), np.uint32)
        padded[np.arange(len(values)) + np.repeat(np.cumsum(odd), left)] = values
        values = _apply(_append_zeros(level), padded[::2]) ^ padded[1::2]
        left = (left + odd) // 2
        level += 1
    crc = np.zeros(len(left), np.uint32)
    crc[filled] = ~(_apply(_append_zeros(0), values) ^ short[filled])
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


# -- encoding ------------------------------------------------------------------------
# Kinds of bytes: letters (with accents up to U+024F, both bytes), digits, marks, the apostrophe,
# the space, other white space, first bytes of characters that are no white space, and the rest.
LETTER, DIGIT, MARK, APOSTROPHE, SPACE, BLANK, SOLID, OTHER = range(8)


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 128:
        return SOLID if byte >= 0xC3 and byte not in (0xE1, 0xE2, 0xE3) else OTHER
    if 0x1C <= byte < 0x20:  # White space to Python, but not to the tokenizer.
        return OTHER
    if char.isspace():
        return SPACE if char == " " else BLANK
    return LETTER if char.isalpha() else DIGIT if char.isdigit() else APOSTROPHE if char == "'" else MARK


# Pairs of kinds between which a new pre-token surely starts. "'s" is one, so no letter is cut
# from an apostrophe, and white space is cut only before a space that a word follows.
CUTS = {(a, b) for a in (LETTER, DIGIT, MARK, APOSTROPHE) for b in (SPACE, BLANK)}
CUTS |= {(LETTER, DIGIT), (LETTER, MARK), (LETTER, APOSTROPHE), (DIGIT, LETTER), (DIGIT, MARK), (DIGIT, APOSTROPHE)}
CUTS |= {(MARK, LETTER), (MARK, DIGIT), (APOSTROPHE, DIGIT)}
WORD_AFTER_SPACE = {(SPACE, b) for b in (LETTER, DIGIT, MARK, APOSTROPHE, SOLID)}
KINDS = bytes(map(_kind, range(256)))
ACCENTED = bytes(0xC3 <= byte <= 0xC8 for byte in range(256))
PAIRS = bytes(((i >> 3, i & 7) in CUTS) + 2 * ((i >> 3, i & 7) in WORD_AFTER_SPACE) for i in range(64)) + bytes(192)


def piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where to cut UTF-8 texts, one after another in ``data``, so that each piece is encoded as in its text.

    ``text_starts`` are those of the texts that are not empty.
    """
    raw = data.tobytes()
    kinds = np.frombuffer(bytearray(raw.translate(KINDS)), np.uint8)
    accented = np.frombuffer(raw.translate(ACCENTED), np.bool_)[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)
    kinds[:-1][accented] = LETTER
    kinds[1:][accented] = LETTER
    pairs = np.frombuffer((kinds[:-1] * np.uint8(8) + kinds[1:]).tobytes().translate(PAIRS), np.uint8)
    cut = np.zeros(len(data), np.bool_)
    cut[1:] = pairs & 1
    word_follows = pairs >= 2
    word_follows[text_starts[1:] - 1] = False
    cut[:-1] |= word_follows
    cut[text_starts] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts piece by piece, each different piece once.

    Texts are cut where the tokenizer cuts them anyway, so the ids are those of the whole text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # Their strings in a text are ordinary text.
        self.id_type = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        # The tokenizer's tokens are written with one visible character for each byte.
        hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
        self.letters = "".join(chr(256 + hidden.index(byte) if byte in hidden else byte) for byte in range(256))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return array(self.id_type, ids).tobytes()

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of different ``pieces``, each packed."""
        if len(self.known) > KNOWN_PIECES:  # Pieces not used for long are forgotten.
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        merge, others = self.tokenizer.model.tokenize, []
        for i in missing:
            piece = pieces[i]
            found[i] = self.older.get(piece)
            if found[i] is None:
                if PRE_TOKEN.fullmatch(piece):  # Merging alone does.
                    found[i] = self.packed([t.id for t in merge(piece.decode("latin-1").translate(self.letters))])
                else:
                    others.append(i)
        encoded = self.tokenizer.encode_batch_fast([pieces[i].decode() for i in others], add_special_tokens=False)
        for i, one in zip(others, encoded):
            found[i] = self.packed(one.ids)
        self.known.update((pieces[i], found[i]) for i in missing if len(pieces[i]) <= PIECE_BYTES)
        return found

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text, packed one after another."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())).cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        if not len(data):
            return [b""] * len(texts)
        ends = ends - ends[0]
        starts = piece_starts(data, ends[:-1][ends[1:] > ends[:-1]])
        limits = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, limits, pa.py_buffer(data)]).dictionary_encode()
        ids = pa.array(self._ids_of(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
        _, offsets, packed = ids.buffers()
        cuts = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, ends)].tolist()
        packed = packed.to_pybytes()
        return [packed[start:end] for start, end in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


# -- files ---------------------------------------------------------------------------
def framed(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Records of ``payloads`` one after another, and each record's size."""
    sizes = np.array([len(p) for p in payloads], dtype="<i8")
    lengths = sizes.tobytes()
    heads = masked_checksums(lengths, np.full(len(sizes), 8)).astype("<u4").tobytes()
    tails = masked_checksums(b"".join(payloads), sizes).astype("<u4").tobytes()
    parts = []
    for i, payload in enumerate(payloads):
        parts += [lengths[8 * i : 8 * i + 8], heads[4 * i : 4 * i + 4], payload, tails[4 * i : 4 * i + 4]]
    return b"".join(parts), sizes + HEAD + TAIL


def unframed(data: bytes) -> list[bytes]:
    """The payloads of consecutive records; an error if a length or checksum doesn't fit."""
    payloads, at, size = [], 0, 0
    while 0 <= size and at < len(data):
        size = int.from_bytes(data[at : at + 8], "little", signed=True)
        payloads.append(data[at + HEAD : at + HEAD + size])
        at += HEAD + size + TAIL
    if at != len(data) or sum(map(len, payloads)) % 2 or framed(payloads)[0] != data:
        raise ValueError("damaged record: length or checksum does not fit")
    return payloads


def _text_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Documents in groups of about BYTES_TO_ENCODE."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = min(int(np.searchsorted(sizes, before + BYTES_TO_ENCODE)) + 1, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def _writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.records"
        out, offset, before = None, 0, 0
        for batch in batches:
            for docs in _text_groups(batch):
                if out is None:
                    system, path = fs.FileSystem.from_uri(folder)
                    out = system.open_output_stream(f"{path}/{name}")
                encoder = _encoder(tokenizer)
                end = encoder.packed([end_id])
                data, sizes = framed([ids + end for ids in encoder.encode(docs.column("text"))])
                out.write(data)
                n_ids = (sizes - HEAD - TAIL) // len(end)
                offsets = offset + np.cumsum(sizes) - sizes
                ids_before = before + np.cumsum(n_ids) - n_ids
                offset, before = offset + len(data), before + int(n_ids.sum())
                yield pa.RecordBatch.from_arrays(
                    [docs.column("doc_id"), pa.array([name] * len(sizes)),
                     pa.array(offsets), pa.array(ids_before), pa.array(n_ids), pa.array([len(end)] * len(sizes), pa.int32())],
                    ["doc_id", "file", "offset", "ids_before", "n_ids", "id_bytes"],
                )
        if out is not None:
            out.close()

    return write


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                  bytes_per_file: int = BYTES_PER_FILE) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text) into record files under ``folder`` and return their index.

    ``folder`` is on storage that all machines share; it must not hold records yet.
    Files follow each other in ascending order of doc_id (null first; repeated ids by
    a hash of their text), as do the records in them. A null or empty text has only
    the end id. Strings that look like special tokens are ordinary text. Other columns
    are ignored. An empty table gives an empty index and no file.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-size // bytes_per_file))
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    order = ("doc_id", F.xxhash64("text"))
    in_order = texts.repartitionByRange(files, *order).sortWithinPartitions(*order)
    in_order.mapInArrow(_writer(folder, tokenizer, end_id), INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the records under ``folder``: doc_id, file, offset, ids_before (in the same file), n_ids, id_bytes."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _stretches(files: list[str], offsets: np.ndarray, sizes: np.ndarray) -> Iterator[slice]:
    """Slices of index rows whose records lie side by side in one file, of bounded size."""
    start = 0
    for i in range(1, len(files) + 1):
        if (
            i == len(files) or files[i] != files[start] or offsets[i] != offsets[i - 1] + sizes[i - 1]
            or offsets[i] - offsets[start] >= BYTES_AT_ONCE
        ):
            yield slice(start, i)
            start = i


def read_records(index: DataFrame, folder: str, tasks: int | None = None) -> DataFrame:
    """``index`` with the column ``ids`` read from its records: all rows of an index, some, or in another order.

    ``ids`` are little-endian unsigned 32-bit integers.

    Each partition of ``index`` reads its own records, neighbours in one go; ``tasks``
    deals the rows anew, in order of the files. Lengths and checksums are verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files, offsets = batch.column("file").to_pylist(), batch.column("offset").to_numpy()
            id_bytes = batch.column("id_bytes").to_pylist()
            sizes = batch.column("n_ids").to_numpy() * np.array(id_bytes) + HEAD + TAIL
            for rows in _stretches(files, offsets, sizes):
                first, last = rows.start, rows.stop - 1
                with system.open_input_file(f"{path}/{files[first]}") as records:
                    data = records.read_at(int(offsets[last] + sizes[last] - offsets[first]), int(offsets[first]))
                ids = [np.frombuffer(p, f"<u{n}").astype("<u4").tobytes() for p, n in zip(unframed(data), id_bytes[rows])]
                part = batch.slice(first, rows.stop - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"]
                )

    if tasks is not None:
        index = index.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return index.mapInArrow(read, T.StructType([*index.schema.fields, T.StructField("ids", T.BinaryType())]))


def with_starts(index: DataFrame) -> DataFrame:
    """``index`` with the column ``start``: the number of ids of all documents before."""
    files = index.groupBy("file").agg(F.sum("n_ids").alias("ids"))
    # One row per file, in the order of the files.
    earlier = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(earlier, F.lit(0)).alias("file_start"))
    return index.join(starts, "file").withColumn("start", F.col("file_start") + F.col("ids_before")).drop("file_start")


def record_digests(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write ``docs`` as records, read them back, and tell where each document's ids start among all ids."""
    index = write_records(docs, folder, tokenizer)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, index.select("file").distinct().count())
    return read_records(with_starts(index), folder, tasks).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document of a tables folder as records and report what is read back."""
    folder = f"{job_dir(spark, tables_dir, 'document_records')}/{uuid.uuid4().hex}"
    return record_digests(read_table(spark, tables_dir, "documents"), folder, default_tokenizer())
