"""A static range asymmetric numeral system (rANS) codec (Duda 2013) with interleaved states (Giesen 2014).

Token ids are split into blocks that share only a frequency table. Within a block, the id at position i uses state
i mod `LANES`, and all states write to one stream of 32-bit words. A block's checkpoint holds the initial decoder
states, so each block can be decoded independently. Every encoding and decoding step is vectorized across blocks.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LANES = 32
BLOCK_TOKENS = 1 << 14
STATE_LOWER_BOUND = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)


class CorruptBlockError(ValueError):
    """Raised when a block's decoded ids do not match its checksum."""


class FrequencyTable(NamedTuple):
    """The distinct token ids in ascending order, with positive frequencies normalized to sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        free_slots = (1 << max(12, len(symbols).bit_length() + 5)) - len(symbols)
        scaled_counts = np.diff(
            np.cumsum(counts[symbols]) * free_slots // len(ids), prepend=0
        )
        return cls(symbols.astype(np.int32), (1 + scaled_counts).astype(np.int32))

    @property
    def precision(self) -> np.uint64:
        return np.uint64(int(self.frequencies.sum()).bit_length() - 1)

    @property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies


class Block(NamedTuple):
    n_tokens: int
    checkpoint: bytes
    words: bytes
    crc32: int


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def encode_blocks(
    ids: np.ndarray, table: FrequencyTable, block_tokens: int = BLOCK_TOKENS
) -> list[Block]:
    """Encode one or more ids, all present in `table`, in blocks of `block_tokens` rounded up to a `LANES` multiple."""
    n_steps = -(-min(block_tokens, len(ids)) // LANES)
    block_size = n_steps * LANES
    precision = table.precision
    n_blocks = -(-len(ids) // block_size)
    # Pad the last block with a symbol of probability 1, which leaves the state unchanged.
    pad_id = table.symbols[-1] + 1
    frequencies, first_slots = np.zeros((2, pad_id + 1), np.uint64)
    frequencies[table.symbols], frequencies[pad_id] = (
        table.frequencies,
        np.uint64(1) << precision,
    )
    first_slots[table.symbols] = table.first_slots
    grid = np.pad(
        ids, (0, n_blocks * block_size - len(ids)), constant_values=pad_id
    ).reshape(n_blocks, n_steps, LANES)

    states = np.full((n_blocks, LANES), STATE_LOWER_BOUND)
    words = np.empty(grid.shape, "<u4")
    is_emitted = np.empty(grid.shape, bool)
    for step in reversed(range(n_steps)):
        symbols = grid[:, step].astype(np.intp)
        frequency = frequencies[symbols]
        needs_renorm = states >= frequency << (np.uint64(63) - precision)
        words[:, step], is_emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(states >> (needs_renorm * WORD_BITS), frequency)
        states = (quotient << precision) + remainder + first_slots[symbols]

    chunks = np.split(ids, np.arange(block_size, len(ids), block_size))
    return [
        Block(
            len(chunk),
            states[i].astype("<u8").tobytes(),
            words[i][is_emitted[i]].tobytes(),
            checksum(chunk),
        )
        for i, chunk in enumerate(chunks)
    ]


def decode_blocks(blocks: Sequence[Block], table: FrequencyTable) -> np.ndarray:
    """Decode one or more blocks encoded with `table`, verify their checksums, and return the concatenated ids."""
    precision = table.precision
    frequencies = table.frequencies.astype(np.uint64)
    first_slots = table.first_slots.astype(np.uint64)
    slot_to_symbol = np.repeat(
        np.arange(len(table.symbols), dtype=np.int32), table.frequencies
    )
    states = np.frombuffer(b"".join(block.checkpoint for block in blocks), "<u8")
    words = np.frombuffer(
        b"".join([*(block.words for block in blocks), bytes(4)]), "<u4"
    )
    cursors = np.cumsum([0, *(len(block.words) // 4 for block in blocks[:-1])])

    n_steps = -(-max(block.n_tokens for block in blocks) // LANES)
    grid = np.empty((len(blocks), n_steps, LANES), np.int32)
    for step in range(n_steps):
        slots = states & ((np.uint64(1) << precision) - np.uint64(1))
        symbol_indices = slot_to_symbol[slots.view(np.int64)].astype(np.intp)
        grid[:, step] = table.symbols[symbol_indices].reshape(-1, LANES)
        states = (
            frequencies[symbol_indices] * (states >> precision)
            + slots
            - first_slots[symbol_indices]
        )

        renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
        words_needed = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
        cursors += words_needed
        word_indices = np.repeat(
            cursors - np.cumsum(words_needed), words_needed
        ) + np.arange(len(renorm_lanes))
        states[renorm_lanes] = states[renorm_lanes] << WORD_BITS | words.take(
            word_indices, mode="clip"
        )

    chunks = [ids.ravel()[: block.n_tokens] for ids, block in zip(grid, blocks)]
    for block_index, (chunk, block) in enumerate(zip(chunks, blocks)):
        if checksum(chunk) != block.crc32:
            raise CorruptBlockError(f"block {block_index} does not match its checksum")
    return np.concatenate(chunks)
