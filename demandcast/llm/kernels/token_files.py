"""Task-level readers and writers for the token store's two binary file formats.

An ``.ids`` file contains only little-endian token IDs, concatenated by document. An ``.index`` file contains the size
of a perfect hash function in 8 bytes, the serialized function, and one :data:`SLOT_DTYPE` record per key.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from demandcast.llm.kernels.arrays import scramble
from demandcast.llm.kernels.perfect_hash import PerfectHash

# The fingerprint is a one-to-one function of the key, so looking up an unknown key never gives a false positive.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<i4")]
)
LOCATION_COLUMNS = ("shard", "offset", "n_tokens")


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Spark-style location: a plain path or an unescaped URI."""
    if not urlsplit(location).scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def create(folder: str, file_number: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file and return its name and output stream. The name is unique across attempts of the same task."""
    name = f"{suffix}/{file_number:06d}-{uuid.uuid4().hex[:16]}.{suffix}"
    filesystem, path = resolve(f"{folder}/{name}")
    filesystem.create_dir(path.rpartition("/")[0])
    return name, filesystem.open_output_stream(path, compression=None)


def read_byte_range(location: str, start: int, size: int) -> bytes:
    """Read exactly ``size`` bytes from offset ``start``, raising ``OSError`` if the file is too short."""
    filesystem, path = resolve(location)
    with filesystem.open_input_file(path) as file:
        data = file.read_at(size, start)
    if len(data) != size:
        raise OSError(f"{location} ends before byte {start + size}")
    return data


def read_token_ids(location: str, id_bytes: int, offset: int, count: int) -> np.ndarray:
    """Read ``count`` token IDs from an ``.ids`` file and widen them to 32 bits."""
    return np.frombuffer(
        read_byte_range(location, offset * id_bytes, count * id_bytes), f"<u{id_bytes}"
    ).astype("<u4")


def write_index(folder: str, bucket: int, entries: pa.Table) -> str:
    """Write an index file and return its name. ``entries`` must have a unique ``doc_id`` and :data:`LOCATION_COLUMNS`."""
    keys = entries["doc_id"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    slot_idx = perfect_hash.slots(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slots["fingerprint"][slot_idx] = scramble(keys)
    for field in LOCATION_COLUMNS:
        slots[field][slot_idx] = entries[field].to_numpy()
    name, file = create(folder, bucket, "index")
    with file:
        header = perfect_hash.to_bytes()
        file.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
    return name


class IndexFile:
    """Index file reader that keeps the hash function in memory and reads slots on demand."""

    def __init__(self, location: str):
        header_size = int.from_bytes(read_byte_range(location, 0, 8), "little")
        self._location = location
        self._first_slot = 8 + header_size
        self._function = PerfectHash.from_bytes(
            read_byte_range(location, 8, header_size)
        )

    def find(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``doc_ids`` present in the index and their slot records."""
        slot_idx = self._function.slots(doc_ids.view(np.uint64))
        doc_ids = doc_ids[slot_idx >= 0]
        slot_idx = slot_idx[slot_idx >= 0]
        low, high = (
            (int(slot_idx.min()), int(slot_idx.max()) + 1) if len(slot_idx) else (0, 0)
        )
        data = read_byte_range(
            self._location,
            self._first_slot + low * SLOT_DTYPE.itemsize,
            (high - low) * SLOT_DTYPE.itemsize,
        )
        slots = np.frombuffer(data, SLOT_DTYPE)[slot_idx - low]
        is_match = slots["fingerprint"] == scramble(doc_ids.view(np.uint64))
        return doc_ids[is_match], slots[is_match]
