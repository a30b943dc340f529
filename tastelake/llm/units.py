"""Token ids of whole texts, encoding each distinct unit of text only once.

A tokenizer that never joins characters across certain boundaries gives the same ids for
a text as for its units between these boundaries, one after another. Most units of a
corpus repeat, so looking them up is many times faster than encoding them again.
"""

from __future__ import annotations

import gc
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat

import numpy as np


class UnitEncoder:
    """``split`` cuts a text into units, ``encode`` gives the ids of each of many units.

    Ids of the first ``keep`` distinct units stay for later calls; others are encoded
    again in each call that has them."""

    def __init__(self, split: Callable[[str], list], encode: Callable[[list], list[list[int]]], keep: int = 600_000):
        self.split, self.encode, self.keep = split, encode, keep
        self.known: dict = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n + 1 offsets of the texts in it."""
        units: list = []
        counts = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            own = self.split(text)
            counts[i + 1] = len(own)
            units += own
        index = np.fromiter(map(self.known.get, units, repeat(-1)), np.int64, len(units))
        missing = np.flatnonzero(index < 0)
        if len(missing):
            new = dict.fromkeys(units[i] for i in missing.tolist())
            first = len(self.known)
            gc.disable()  # a scan of all the short lists of ids made here would find nothing to free
            try:
                self._append(first, self.encode(list(new)))
            finally:
                gc.enable()
            new = dict(zip(new, range(first, first + len(new))))
            index[missing] = [new[units[i]] for i in missing.tolist()]
            for unit in list(new)[:max(self.keep - first, 0)]:
                self.known[unit] = new[unit]
        start = self.ends[index]
        length = self.ends[index + 1] - start
        total = np.concatenate(([0], np.cumsum(length)))
        place = np.arange(total[-1]) + np.repeat(start - total[:-1], length)
        return self.ids[place], total[np.cumsum(counts)]

    def _append(self, first: int, encoded: list[list[int]]) -> None:
        """Put the ids of new units after those of the ``first`` units that stay."""
        ends = self.ends[first] + np.cumsum([len(e) for e in encoded])
        for name, size in (("ids", int(ends[-1])), ("ends", first + len(encoded) + 1)):
            old = getattr(self, name)
            if size > len(old):
                setattr(self, name, np.concatenate([old, np.zeros(max(size - len(old), len(old) // 2), old.dtype)]))
        self.ids[self.ends[first]:ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32, int(ends[-1] - self.ends[first]))
        self.ends[first + 1:first + len(encoded) + 1] = ends


#: Bytes of plain prose: ASCII letters, the letters from U+00C0 to U+00FF, and the signs
#: that may follow a word.
_PLAIN = bytes({*b"abcdefghijklmnopqrstuvwxyz .,", 0xC3, *range(0x80, 0xC0)} - {0x97, 0xB7})


def _split_words(text: str) -> list[bytes]:
    """Units between spaces and line feeds. The tokenizer lower-cases all but its special
    tokens, so ASCII letters can be lower-cased here; and in plain prose, where no two signs
    meet, full stops and commas are units of their own. Both leave fewer distinct units."""
    data = text.encode(errors="replace").replace(b"\n", b" ")
    if b"<|" not in data:
        data = data.lower()
        if not data.translate(None, _PLAIN) and not any(x in data for x in (b"..", b",,", b".,", b",.")):
            data = data.replace(b".", b" .").replace(b",", b" ,")
    return data.split(b" ")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte as the character of that code if it is visible,
    and the others as the characters from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def word_encoder(path: str) -> UnitEncoder:
    """The encoder of a byte-level tokenizers file that lower-cases text, drops white space
    and keeps runs of letters apart from runs of signs. Cached, so that a Python worker
    keeps what it has encoded."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, table = tokenizer.model, _byte_letters()
    letters = re.compile(r"[^\W\d_]+")

    def word(text: str) -> list[int] | None:
        """Ids of a run of letters; None if it isn't one once it is normalised."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            if not text.islower():
                text = "".join(c.lower() for c in text)
            if not text.isalpha():
                return None
            text = text.encode().decode("latin-1").translate(table)
        return [t.id for t in model.tokenize(text)]

    def encode(units: list[bytes]) -> list[list[int]]:
        # Letters followed by ASCII signs are two words: the letters, and the run of signs.
        out: list[list[int] | None] = []
        whole: dict[str, list[int]] = {}
        for unit in map(bytes.decode, units):
            if unit.isalpha():
                out.append(word(unit))
                continue
            m = letters.match(unit)
            tail = unit[m.end():] if m else unit
            signs = not tail or tail in whole or (tail[0] != "'" and tail.isascii() and not any(c.isalnum() or c < "!" for c in tail))
            ids = word(m[0]) if m and signs else None
            if ids is not None and tail:
                if tail not in whole:
                    whole[tail] = tokenizer.encode(tail, add_special_tokens=False).ids
                ids = ids + whole[tail]
            out.append(ids)
        slow = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(slow, tokenizer.encode_batch_fast([units[i].decode() for i in slow], add_special_tokens=False)):
            out[i] = e.ids
        return out

    return UnitEncoder(_split_words, encode)
