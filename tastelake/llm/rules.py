"""Line-first quality rules: clean the lines of a text, then judge what is left of it.

Every line is judged by itself. A line fails if it

* ends without a closing sign, as headings, menus and cut-off teasers do;
* is navigation: separators such as ``|`` make up a tenth of its words or more;
* is boilerplate: it asks for cookies or scripts, or states rights and terms;
* is noise: symbols are glued to its words, it is in capitals, it repeats a few words, or
  it repeats an earlier line.

Failing lines are removed. A document that loses more than ``MAX_LOST`` of its text is
rejected as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.llm import textbytes as tb
from tastelake.llm.columns import per_batch, unused

#: The largest share of a text's words that may stand in removed lines.
MAX_LOST = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "log in to",
    "lorem ipsum", "privacy policy", "sign up for", "skip to content", "subscribe to", "terms of service", "terms of use",
    "use cookies",
)
_BOILERPLATE = re.compile("|".join(BOILERPLATE), re.I)


def _set(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _set("#*$%&|<>")
_SEPARATOR = _set("|/>-*+~")
_UPPER = _set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _set("abcdefghijklmnopqrstuvwxyz")
#: Last characters of a closed line, in Latin, Greek, Arabic, Indic, East Asian, Armenian, Ethiopic,
#: Khmer and Burmese scripts.
_CLOSING = np.array(sorted(map(ord, ".!?:;\"')”’…»“؟؛۔।॥。．！？：；」』）：՜։።៕။")))
#: Scripts without a sign at the end of a sentence: Thai, Lao and Tibetan.
_UNSIGNED = (0x0E00, 0x0FFF)


def _last_characters(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The code points of the characters that end at the bytes ``last``."""
    code, shift, open_ = np.zeros(len(last), np.int64), 0, np.ones(len(last), bool)
    for back in range(4):
        byte = data[np.maximum(last - back, 0)].astype(np.int64)
        inner = open_ & ((byte & 0xC0) == 0x80)
        lead = open_ & ~inner
        code[inner] |= (byte[inner] & 0x3F) << shift
        # A leading byte has as many bits for the character as the bytes after it leave.
        code[lead] |= (byte[lead] & (0x7F if not back else 0x3F >> back)) << shift
        open_, shift = inner, shift + 6
    return code


def _is_closed(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    code = _last_characters(data, last)
    return np.isin(code, _CLOSING) | ((code >= _UNSIGNED[0]) & (code <= _UNSIGNED[1]))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks each key that is equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _by_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return tb.mix(hashes ^ ((text + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def line_verdicts(texts: pa.Array) -> tuple[dict[str, np.ndarray], tb.Lines, np.ndarray, np.ndarray]:
    """Per text: the counts of ``rule_report`` and the words lost; the lines, which of them
    fail, and which repeat an earlier one."""
    data, offsets = tb.utf8(texts)
    n = len(texts)
    w, lines = tb.words(data, offsets), tb.lines(data, offsets)
    per_line = lambda of: np.bincount(of, minlength=len(lines.start)).astype(float)
    line_of = np.searchsorted(lines.start, w.start, "right") - 1
    count = per_line(line_of)
    some = np.maximum(count, 1)
    edges = np.append(lines.start, len(data)) if len(lines.start) else np.array([len(data)])
    within = lambda table: tb.sums(table[data], edges) if len(lines.start) else np.zeros(0)

    again = np.zeros(len(lines.start), bool)
    worded = np.flatnonzero(count)
    again[worded] = _repeats(_by_text(lines.hash[worded], lines.text[worded]))
    last = np.zeros(len(lines.start), np.int64)
    last[line_of] = w.end - 1  # the last word of a line is written last
    closed = _is_closed(data, last) if len(data) else np.zeros(0, bool)
    separators = per_line(line_of[(w.end - w.start == 1) & _SEPARATOR[data[w.start]]])
    distinct = per_line(line_of[~_repeats(_by_text(w.hash, line_of))])
    upper, lower = within(_UPPER), within(_LOWER)
    failed = (count > 0) & (~closed | (separators >= np.maximum(2, count / 10)) | (within(_SYMBOL) >= np.maximum(3, count / 4))
                            | ((count >= 5) & (upper > lower)) | ((count >= 20) & (distinct < count / 5)) | again)
    for i in np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), "(?i)" + _BOILERPLATE.pattern)):
        for j in np.flatnonzero(lines.text == i):
            failed[j] |= bool(_BOILERPLATE.search(data[lines.start[j]:lines.end[j]].tobytes().decode(errors="replace")))

    hashes, at = tb.windows(w, WINDOW)
    keys = _by_text(hashes, w.text_of()[at])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    cover = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + WINDOW, -1)
    words_by = lambda values: tb.sums(values, w.first)
    counts = {
        "n_words": np.diff(w.first),
        "word_chars": tb.sums(~tb.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": tb.sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(lines.text[again], minlength=n),
        "n_repeat_words": words_by(np.cumsum(cover)[:-1] > 0),
        "n_lost_words": np.bincount(lines.text, np.where(failed, count, 0), n).astype(np.int64),
    }
    return counts, lines, failed, again


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")


def _judge(texts: pa.Array) -> pa.Array:
    parts = [line_verdicts(x)[0] for x in tb.groups(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[c] for p in parts] or [np.zeros(0)]).astype(np.int64)) for c in _COUNTS], _COUNTS)


def rule_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``df``: ``id_col``, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, n_lost_words.

    base_failed marks texts of fewer than 20 words, and those where more than 30 % of the
    words stand in windows of eight words found twice or more. kept is false for them and
    for texts that lose too much to the line rules. A null or empty text has zeros and
    fails. Repeated rows and null ids are judged like any other."""
    found = per_batch(_judge, f"struct<{','.join(c + ':bigint' for c in _COUNTS)}>")
    rows = df.select(F.col(id_col), found(F.col(text_col)).alias("_found")).select(id_col, "_found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.select(id_col, *_COUNTS[:-1], failed.alias("base_failed"),
                       (~failed & (F.col("n_lost_words") <= MAX_LOST * F.col("n_words"))).alias("kept"), "n_lost_words")


def _without_failed_lines(texts: pa.Array) -> pa.Array:
    out: list[str] = []
    for part in tb.groups(texts):
        _, lines, failed, _ = line_verdicts(part)
        data, _ = tb.utf8(part)
        kept: list[list[bytes]] = [[] for _ in range(len(part))]
        for i in np.flatnonzero(~failed):
            kept[lines.text[i]].append(data[lines.start[i]:lines.end[i]].tobytes())
        out += [b"\n".join(x).decode(errors="replace") for x in kept]
    return pa.array(out, pa.string())


def clean_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with the failing and the empty lines of ``text_col`` removed."""
    new = unused(df, "_clean")
    cleaned = df.withColumn(new, per_batch(_without_failed_lines, "string")(F.col(text_col)))
    return cleaned.select(*[F.col(new).alias(c) if c == text_col else F.col(c) for c in df.columns])
