"""Reader of the enciphered corporate-action file.

Layout: u32 record count, then 29-byte little-endian records; the first 24 bytes
of each record are enciphered as three independent 8-byte blocks, deciphered by
Blowfish decryption (16 rounds, little-endian 32-bit halves) under an already
expanded key table: 18 round words, then four 256-word S-boxes. The table is a
parameter of the job, never read from the file.

The file is cut into record-aligned chunks with column expressions, the chunks
are spread over tasks, and each task deciphers all blocks of its chunk at once
with vectorised NumPy, so a large file is never deciphered by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.actions import decode_action_records
from marketbars.schemas import ACTION_RECORDS
from marketbars.shipping import ship_by_value

ship_by_value(__name__)

RECORD = 29
HEADER = 4
CIPHERED = 24
KEY_TABLE_BYTES = 4168
ROUND_WORDS = 18
SBOX_OFFSETS = (0x48, 0x448, 0x848, 0xC48)

# Clear-text record: market u8 @0, NUL-terminated code @1 (7 bytes), u32 yyyymmdd @8,
# u8 category @12, f32 c1..c4 @13, 17, 21, 25.
RECORD_LAYOUT = np.dtype({
    "names": ["market", "code", "date_raw", "category", "c1", "c2", "c3", "c4"],
    "formats": ["u1", "S7", "<u4", "u1", "<f4", "<f4", "<f4", "<f4"],
    "offsets": [0, 1, 8, 12, 13, 17, 21, 25],
    "itemsize": RECORD,
})


def split_key_table(table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(P[18], S[4, 256]) as uint32 arrays from the expanded key table."""
    if len(table) < KEY_TABLE_BYTES:
        raise ValueError(f"key table has {len(table)} bytes, needs {KEY_TABLE_BYTES}")
    words = np.frombuffer(table[:KEY_TABLE_BYTES], dtype="<u4")
    p = words[:ROUND_WORDS].astype(np.uint32)
    s = np.stack([np.frombuffer(table[o: o + 1024], dtype="<u4") for o in SBOX_OFFSETS]).astype(np.uint32)
    return p, s


def _feistel(x: np.ndarray, s: np.ndarray) -> np.ndarray:
    a = s[0][x >> 24]
    b = s[1][(x >> 16) & 0xFF]
    c = s[2][(x >> 8) & 0xFF]
    d = s[3][x & 0xFF]
    return ((a + b) ^ c) + d


def blowfish_decrypt(blocks: np.ndarray, p: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Decipher an (n, 2) uint32 array of (left, right) halves."""
    left = blocks[:, 0].copy()
    right = blocks[:, 1].copy()
    with np.errstate(over="ignore"):
        for i in range(17, 1, -1):
            left ^= p[i]
            right ^= _feistel(left, s)
            left, right = right, left
        left, right = right, left
        right ^= p[1]
        left ^= p[0]
    return np.stack([left, right], axis=1)


def decipher_records(raw: bytes, p: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Whole 29-byte records of ``raw`` with their first 24 bytes deciphered."""
    n = len(raw) // RECORD
    rec = np.frombuffer(raw[: n * RECORD], dtype=np.uint8).reshape(n, RECORD).copy()
    head = np.ascontiguousarray(rec[:, :CIPHERED]).view("<u4").reshape(n * 3, 2).astype(np.uint32)
    clear = blowfish_decrypt(head, p, s).astype("<u4").view(np.uint8).reshape(n, CIPHERED)
    rec[:, :CIPHERED] = clear
    return rec.reshape(-1).view(RECORD_LAYOUT) if n else np.zeros(0, RECORD_LAYOUT)


_OUT = pa.schema([("rec_no", pa.int64()), ("market", pa.int32()), ("code", pa.string()), ("date_raw", pa.int64()),
                  ("category", pa.int32()), ("c1", pa.float32()), ("c2", pa.float32()), ("c3", pa.float32()),
                  ("c4", pa.float32())])


def _decoder(key_table: bytes):
    p, s = split_key_table(key_table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            for first, count, chunk in zip(cols["first"], cols["count"], cols["chunk"]):
                rec = decipher_records(chunk, p, s)
                rec_no = first + np.arange(len(rec), dtype=np.int64)
                keep = rec_no < count
                rec, rec_no = rec[keep], rec_no[keep]
                codes = np.char.decode(np.array([c.split(b"\x00", 1)[0] for c in rec["code"]], dtype="S7"),
                                       "ascii", "replace")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rec_no), pa.array(rec["market"].astype(np.int32)),
                     pa.array(codes.astype(object), pa.string()), pa.array(rec["date_raw"].astype(np.int64)),
                     pa.array(rec["category"].astype(np.int32)), pa.array(rec["c1"]), pa.array(rec["c2"]),
                     pa.array(rec["c3"]), pa.array(rec["c4"])],
                    schema=_OUT,
                )

    return decode


def read_action_records(files: DataFrame, key_table: bytes, records_per_chunk: int = 50_000,
                        partitions: int | None = None) -> DataFrame:
    """Deciphered clear-text records of every action file in ``files`` (path, content).

    At most ``count`` whole records are read; a trailing partial record is ignored.
    """
    size = F.octet_length("content")
    whole = F.floor((size - HEADER) / RECORD)
    header = F.substring("content", 1, HEADER)
    count = F.conv(F.hex(F.concat(*[F.substring(header, i, 1) for i in (4, 3, 2, 1)])), 16, 10).cast("bigint")
    per = records_per_chunk * RECORD
    n_chunks = F.greatest(F.ceil(whole / records_per_chunk), F.lit(1)).cast("int")
    chunks = F.transform(
        F.sequence(F.lit(0), n_chunks - 1),
        lambda i: F.struct(
            (i * records_per_chunk).cast("bigint").alias("first"),
            F.substring("content", i * per + HEADER + 1, per).alias("chunk"),
        ),
    )
    exploded = files.select(count.alias("count"), F.explode(chunks).alias("c")).select(
        "count", "c.first", "c.chunk"
    )
    if partitions:
        exploded = exploded.repartition(partitions)
    else:
        exploded = exploded.repartition("first")
    return exploded.mapInArrow(_decoder(key_table), ACTION_RECORDS)


def read_action_file(files: DataFrame, key_table: bytes, **kwargs) -> DataFrame:
    """The actions table from the enciphered file: codes resolved, bad dates dropped."""
    return decode_action_records(read_action_records(files, key_table, **kwargs))
