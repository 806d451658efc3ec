"""Serialize columns of many small entries into a few rows of binary cells, and deserialize them.

A message holds the entries sent from one task to another. Large messages are compressed. Small ones
are just slices of flat arrays, so they incur no per-message Python overhead.
"""

from collections.abc import Mapping
from typing import NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from churnlake.llm.arrays import RaggedArray, changes, release_memory

# Entries map names to columns. A layout maps names to numpy types, or ``list[type]`` if ragged.
Entries = Mapping[str, np.ndarray | RaggedArray]
Layout = Mapping[str, type]

LARGE_MESSAGE_BYTES = 2048


class _Field(NamedTuple):
    """A flat array in a message. It is split into ``planes`` byte planes before compression."""

    name: str
    dtype: type
    planes: int


def message_schema(layout: Layout) -> str:
    """Return the message DDL schema: requesting ``block``, responding ``part`` and binary cells."""
    cell_columns = (f"`{field.name}` binary" for field in _flatten_layout(layout))
    return ", ".join(["block int", "part int", *cell_columns, "is_compressed boolean"])


def build_messages(
    sender: int, receivers: np.ndarray, entries: Entries, layout: Layout
) -> dict:
    """Build message columns, with one message per run of entries that have the same receiver."""
    run_starts = np.flatnonzero(changes(receivers))
    cells = pack_entries(entries, layout, np.append(run_starts, len(receivers)))
    partition_ids = receivers[run_starts].astype(np.int32)
    return {"block": np.full_like(partition_ids, sender), "part": partition_ids} | cells


def build_replies(
    messages: pa.Table, responses: Entries, layout: Layout, bounds: np.ndarray
) -> pa.Table:
    """Build one reply per message, using the ``bounds`` returned by ``unpack_entries``."""
    cells = pack_entries(responses, layout, bounds)
    release_memory()
    return pa.table({"block": messages["block"], "part": messages["part"]} | cells)


def pack_entries(
    entries: Entries, layout: Layout, bounds: np.ndarray
) -> dict[str, pa.Array]:
    """Serialize entries into binary cells, with one message per pair of consecutive ``bounds``."""
    slices = {}
    for name in layout:
        column = entries[name]
        if isinstance(column, RaggedArray):
            slices[f"{name}_lengths"] = (column.lengths, bounds)
            slices[name] = (column.values, column.offsets[bounds])
        else:
            slices[name] = (column, bounds)
    cells, n_messages = {}, len(bounds) - 1
    for name, dtype, _ in _flatten_layout(layout):
        values, offsets = slices[name]
        cells[name] = RaggedArray(values.astype(dtype, copy=False), offsets).to_binary()
    should_compress = (
        sum(column.nbytes for column in cells.values())
        > n_messages * LARGE_MESSAGE_BYTES
    )
    if should_compress:
        cells = {
            name: _compress_cells(cells[name], planes)
            for name, _, planes in _flatten_layout(layout)
        }
    return cells | {"is_compressed": pa.repeat(should_compress, n_messages)}


def unpack_entries(messages: pa.Table, layout: Layout) -> tuple[Entries, np.ndarray]:
    """Deserialize messages, returning their entries in order and the offsets of each message."""
    is_compressed = messages["is_compressed"].combine_chunks()
    slices = {}
    for name, dtype, planes in _flatten_layout(layout):
        cells = messages[name].combine_chunks()
        decompressed = _decompress_cells(cells.filter(is_compressed), planes)
        if len(decompressed) < len(cells):
            decompressed = pc.replace_with_mask(cells, is_compressed, decompressed)
        slices[name] = RaggedArray.from_arrow(decompressed, dtype)
    entries = {name: slices[name].values for name in layout}
    for name in (name for name, column_type in layout.items() if get_args(column_type)):
        entries[name] = RaggedArray.of_lengths(
            entries[name], slices[f"{name}_lengths"].values
        )
    return entries, next(iter(slices.values())).offsets


def _flatten_layout(layout: Layout) -> list[_Field]:
    """Flatten a layout into fields. A ragged column becomes two: its lengths and its values.

    Counts and sorted keys have similar high bytes, so they are byte-shuffled to compress better.
    Ragged values tend to repeat as whole sequences, so they are left unshuffled.
    """
    fields = []
    for name, column_type in layout.items():
        if get_args(column_type):
            fields += [
                _Field(f"{name}_lengths", np.uint32, 4),
                _Field(name, *get_args(column_type), 1),
            ]
        else:
            fields.append(_Field(name, column_type, np.dtype(column_type).itemsize))
    return fields


def _compress_cells(cells: pa.Array, planes: int) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = [
        compress(_transpose_bytes(cell, (-1, planes))) for cell in cells.to_pylist()
    ]
    return pa.array(compressed, pa.binary())


def _decompress_cells(cells: pa.Array, planes: int) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [_transpose_bytes(decompress(c), (planes, -1)) for c in cells.to_pylist()],
        pa.binary(),
    )


def _transpose_bytes(data: bytes, shape: tuple[int, int]) -> bytes:
    return np.frombuffer(data, np.uint8).reshape(shape).T.tobytes()
