"""Fill-in-the-middle training texts: a text is cut in three and its parts change places.

The cuts lie between words and are fixed by a hash of the document's id, so a rerun gives
the same texts. A text is rearranged in one byte array: a sign is put before each part, and
neighbouring parts are exchanged by three reversals. The same exchanges in reverse order
restore the text exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelake.llm import textbytes as tb
from tastelake.llm.columns import per_batch

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: Percent of the texts that are rearranged, and percent of those that start with their suffix.
RATE, SUFFIX_FIRST = 50, 80


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Exchange buffer[start:border] and buffer[border:end]: reverse each, then both."""
    for a, b in ((start, border), (border, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text, cut at two byte positions, in the order of ``form``: psm starts with its
    prefix, spm with its suffix, and both end with the middle."""
    buffer = bytearray(text)
    for at, sign in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sign
    middle = first + len(PREFIX)
    suffix = second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle, suffix, len(buffer))
    if form == "spm":
        exchange(buffer, 0, middle, middle + len(buffer) - suffix)
    return buffer


def restored(output: bytes, form: str) -> bytearray:
    """The text that ``rearranged`` was given."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    if form == "spm":
        exchange(buffer, 0, buffer.index(PREFIX), buffer.index(MIDDLE))
    exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for sign in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sign)
        del buffer[at:at + len(sign)]
    return buffer


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend only on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


_ROW = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                  ("output", pa.string())])


def _unit_ends(data: np.ndarray) -> np.ndarray:
    """Where the units of a text end. A unit is a word with the white space before it; white
    space at the end of the text is one more."""
    inside = ~tb.SPACE[data]
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def _rearrange(seed: int, rate: int, suffix_first: int):
    def row(doc_id: object, text: bytes) -> tuple:
        data = np.frombuffer(text, np.uint8)
        ends = _unit_ends(data)
        n, h = len(ends), draws(doc_id, seed)
        if not text or h[2] % 100 >= rate or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        a, b = (int(ends[k - 1]) if k else 0 for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
        form = "spm" if h[3] % 100 < suffix_first else "psm"
        chars = lambda part: int(np.count_nonzero((part & 0xC0) != 0x80))
        return n, form, chars(data[:a]), chars(data[a:b]), bytes(rearranged(text, a, b, form))

    def batch(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = (row(i.as_py(), t.as_py() or b"") for i, t in zip(ids, texts.cast(pa.binary())))
        columns = list(zip(*rows)) or [()] * len(_ROW)
        arrays = [pa.array(c, pa.binary() if f.name == "output" else f.type).cast(f.type) for c, f in zip(columns, _ROW)]
        return pa.StructArray.from_arrays(arrays, fields=list(_ROW))
    return batch


def fill_in_middle(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row for each row of ``df``: ``id_col``, n, form, prefix_chars, middle_chars, output.

    n counts the units of the text: words with the white space before them, and white space
    at its end. form is psm or spm (see ``rearranged``), or plain for a text that stays as it
    is: an empty or null one, one that contains a sign, and those not drawn. The lengths are
    code points, null for plain. Rows that repeat an id and a text give the same output; a null
    id draws like an empty one. Other columns are ignored."""
    found = per_batch(_rearrange(seed, rate, suffix_first),
                      "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>")
    return df.select(F.col(id_col), found(F.col(id_col), F.col(text_col)).alias("_found")).select(id_col, "_found.*")


def _restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    texts = [bytes(restored(o, f)) for o, f in zip(outputs.cast(pa.binary()).to_pylist(), forms.to_pylist())]
    return pa.array(texts, pa.binary()).cast(pa.string())


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``; a null text comes back empty."""
    return per_batch(_restore, "string")(output, form)


def infill_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``fill_in_middle`` with digests in place of the texts: output_sha256, and restored_sha256
    of the text rebuilt from output and form alone."""
    rows = fill_in_middle(df, id_col, text_col)
    return rows.select(id_col, "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
