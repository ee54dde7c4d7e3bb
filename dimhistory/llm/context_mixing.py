"""Predicting texts bit by bit with logistic context mixing.

A running text is a sequence of symbols with binary codes. Each bit is predicted from four
contexts at once: nothing, the last symbol, the last two, and the one before the last. New
words are spelled: each bit of their bytes is predicted from nothing, the last one, two,
three or five bytes, and the whole word so far. A context is hashed to a slot that counts the zeros and ones seen there. The predictions are combined in the logistic domain
with weights that are chosen by a gate (how many contexts have been seen before) and
learned online, and the result is refined by what really followed such predictions.

All functions work on batches of bits as numpy arrays, since within a fixed model every
bit can be predicted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CONTEXTS = 6
SLOT_BITS = 18
SLOTS = CONTEXTS << SLOT_BITS
TEXT_CONTEXTS = 4
#: Symbols of a running text whose bits are worked on at a time.
TEXT_STEP = 1 << 13
STEPS = 33
_PRIOR, _RATE = 0.4, 0.3
_MIX, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Mixer(NamedTuple):
    """Weights by gate and context, and for each gate and prediction how often a one followed."""

    weights: np.ndarray
    ones: np.ndarray
    seen: np.ndarray

    @classmethod
    def new(cls, contexts: int) -> Mixer:
        middle = 1 / (1 + np.exp(-(np.arange(STEPS) / 2 - 8)))
        gates = contexts + 1
        return cls(np.full((gates, contexts), 0.3), np.tile(middle, (gates, 1)), np.ones((gates, STEPS)))


class Bits(NamedTuple):
    """The bits of a batch of words or symbols: their values, their slot in each context, and where each begins."""

    values: np.ndarray
    slots: np.ndarray
    starts: np.ndarray


def bits(words: list[bytes]) -> Bits:
    """Every word ends with a space, which is predicted like its other bytes."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.uint32)
    lengths = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    before = [np.where(place >= back, np.roll(data, back) + 1, 0).astype(np.uint32) for back in range(1, 6)]
    powers = np.multiply.accumulate(np.full(len(data), 0x9E3779B1, np.uint64))
    sums = np.cumsum((data + np.uint32(1)) * powers, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), sums))
    # The same word has the same hash wherever it stands in the batch.
    inverse = np.multiply.accumulate(np.full(len(data), pow(0x9E3779B1, -1, 1 << 64), np.uint64))
    first = np.repeat(starts, lengths)
    prefix = (((sums[:-1] - sums[first]) * inverse[first]) >> np.uint64(13)).astype(np.uint32)

    context, contexts = np.zeros(len(data), np.uint32), []
    for back, byte in enumerate(before):
        if back in (0, 1, 2, 3):
            contexts.append(context)
        context = context * np.uint32(0x2C1B3C6D) + byte
    contexts += [context, prefix]
    shifts = np.arange(8, dtype=np.uint32)
    known = (np.uint32(1) << shifts) | (data[:, None] >> (np.uint32(8) - shifts))
    slots = np.empty((CONTEXTS, len(data), 8), np.int64)
    for number, context in enumerate(contexts):
        h = (context[:, None] * np.uint32(0x85EBCA6B)) ^ (known * np.uint32(0x9E3779B1))
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        h = (h ^ (h >> np.uint32(13))) * np.uint32(0x27D4EB2F)
        slots[number] = (h >> np.uint32(32 - SLOT_BITS)) + np.uint32(number << SLOT_BITS)
    values = ((data[:, None] >> (np.uint32(7) - shifts)) & np.uint32(1)).ravel()
    return Bits(values.astype(np.int64), slots.reshape(CONTEXTS, -1), starts * 8)


class Code(NamedTuple):
    """The binary code of each symbol: its number of bits, and the bits as a number."""

    lengths: np.ndarray
    codes: np.ndarray


def shannon_code(counts: np.ndarray) -> Code:
    """A code in which no symbol begins another, frequent ones are short and none has less than one bit."""
    total, before = int(counts.sum()), 0
    lengths, codes = np.empty(len(counts), np.int64), np.empty(len(counts), np.uint64)
    for symbol in np.argsort(-counts, kind="stable").tolist():
        n = int(counts[symbol])
        length = max(1, (-(-total // n) - 1).bit_length())
        lengths[symbol], codes[symbol] = length, (before << length) // total
        before += n
    return Code(lengths, codes)


def text_bits(symbols: np.ndarray, starts: np.ndarray, code: Code, slot_bits: int) -> Iterator[Bits]:
    """The bits of running texts, which begin at ``starts`` in ``symbols``, some symbols at a time.

    Contexts reach over the symbols before, up to the start of the text.
    """
    is_first = np.zeros(len(symbols), bool)
    is_first[starts] = True
    for at in range(0, len(symbols), TEXT_STEP):
        part = slice(at, at + TEXT_STEP)
        place = np.arange(at, min(at + TEXT_STEP, len(symbols)))
        last, second = (np.where(near, 0, symbols[np.maximum(place - back, 0)] + 1).astype(np.uint64)
                        for back, near in ((1, is_first[part]), (2, is_first[part] | is_first[np.maximum(place - 1, 0)])))
        contexts = [np.zeros(len(place), np.uint64), last * _MIX, (last * _MIX + second) * _OTHER, second * _OTHER]
        lengths = code.lengths[symbols[part]]
        ends = np.cumsum(lengths)
        # A one before each code marks where it begins, so a shift gives all bits known so far.
        marked = np.repeat(code.codes[symbols[part]] | (np.uint64(1) << lengths.astype(np.uint64)), lengths)
        left = (np.repeat(ends, lengths) - np.arange(ends[-1])).view(np.uint64)
        known = (marked >> left) * _OTHER
        slots, high = np.empty((TEXT_CONTEXTS, len(known)), np.int64), np.empty_like(known)
        for number, context in enumerate(contexts):
            h = slots[number].view(np.uint64)
            np.bitwise_xor(np.repeat(context, lengths), known, out=h)
            h *= _MIX
            h ^= np.right_shift(h, np.uint64(32), out=high)
            h *= _OTHER
            h >>= np.uint64(64 - slot_bits)
            h += np.uint64(number << slot_bits)
        left -= np.uint64(1)
        marked >>= left
        marked &= np.uint64(1)
        yield Bits(marked.view(np.int64), slots, ends - lengths)


def _cells(batch: Bits, table: np.ndarray) -> np.ndarray:
    """Where ``table`` has the slots of each bit: in its first half for a zero, in its second for a one."""
    return batch.slots + batch.values * (len(table) // 2)


def count(batch: Bits, seen: np.ndarray) -> None:
    """Add the zeros and ones in each slot to ``seen``, whose second half counts the ones."""
    np.add.at(seen, _cells(batch, seen).ravel(), np.uint32(1))


def _stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """What each slot predicts, in the logistic domain; exactly 0 only where nothing has been seen."""
    stretched = np.log((ones + _PRIOR) / (zeros + _PRIOR))
    stretched[(stretched == 0) & (zeros + ones > 0)] = 1e-30
    return stretched


def predictions(table: np.ndarray) -> np.ndarray:
    """What the slots predict, for zeros and ones seen as counted in ``table``."""
    return _stretch(*table)


def predictions_without_self(table: np.ndarray) -> np.ndarray:
    """What the slots predict for a bit that they have counted themselves: first if it is a zero, then if it is a one."""
    zeros, ones = table
    return np.concatenate([_stretch(np.maximum(zeros - 1, 0), ones), _stretch(zeros, np.maximum(ones - 1, 0))])


def _predict(stretched: np.ndarray, weights: np.ndarray):
    """The gate of each bit, the chance of a one, and the cell of the mixer that refines it."""
    gate = np.zeros(stretched.shape[1], np.uint8)
    for context in stretched:
        gate += context != 0
    gate = gate.astype(np.int64)
    mixed = np.zeros(len(gate))
    for context, weight in zip(stretched, weights.T.copy()):
        chosen = weight[gate]
        chosen *= context
        mixed += chosen
    np.clip(mixed, -8, 8, out=mixed)
    cell = np.rint((mixed + 8) * 2).astype(np.int64)
    cell += gate * STEPS
    return gate, 1 / (1 + np.exp(-mixed)), cell


def learn(batch: Bits, without_self: np.ndarray, mixer: Mixer) -> Mixer:
    """One online step. Each bit is predicted as if its slots had not seen it."""
    stretched = without_self.take(_cells(batch, without_self))
    gate, predicted, cell = _predict(stretched, mixer.weights)
    errors, gates = batch.values - predicted, len(mixer.weights)
    ones = np.bincount(cell, batch.values, gates * STEPS).reshape(gates, STEPS)
    seen = np.bincount(cell, minlength=gates * STEPS).reshape(gates, STEPS)
    change = np.stack([np.bincount(gate, errors * s, gates) for s in stretched], 1) / np.maximum(seen.sum(1), 1)[:, None]
    return Mixer(mixer.weights + _RATE * change, mixer.ones + ones, mixer.seen + seen)


def log10_probability(batch: Bits, predictions: np.ndarray, mixer: Mixer) -> np.ndarray:
    """The log10 probability of each word, its end included, or of each symbol."""
    _, refined, cell = _predict(predictions.take(batch.slots), mixer.weights)
    refined += (mixer.ones / mixer.seen).take(cell)
    refined /= 2
    np.clip(refined, 1e-5, 1 - 1e-5, out=refined)
    return np.add.reduceat(np.log10(np.abs(1 - batch.values - refined)), batch.starts)
