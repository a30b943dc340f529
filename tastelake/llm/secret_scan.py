"""Secrets in texts, also behind nested URL, Unicode, base64 and compressed layers.

A worklist starts with the text itself. Each layer is scanned for secrets; every encoded
piece found in it is decoded and joins the worklist as a layer of its own, until nothing
new is left. A layer that was seen before at the same place of the text is not opened
again, so layers that contain themselves end. Spans found in a decoded layer are mapped back to the text they came from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.llm.columns import per_batch, unused
from tastelake.llm.spans import Span, digest, joined

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG_HEX = re.compile(r"[0-9a-f]{24}")

# An escaped percent sign or backslash may itself be escaped any number of times; such a chain is
# undone in one step. Escapes are searched for first and their layer is extended to both sides,
# or the search would start again at every character of a long word.
_URL_ESCAPE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2}[A-Za-z0-9_.~+-]*)+")
_URL_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_.~+-"
_UNICODE_ESCAPE = re.compile(r"\\u(?:005[Cc]u)*([0-9A-Fa-f]{4})")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}[!-\[\]-~]*)+")
_UNICODE_LETTERS = "".join(chr(c) for c in range(33, 127) if c != 92)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?![^\s\"'])")
_PACKED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
#: What is unpacked is read in pieces of so many bytes, so that no layer fills a task's memory.
#: Each piece starts with the end of the one before, for secrets across a border.
PIECE, OVERLAP = 16_000_000, 4096
#: A layer is read as text if no more than this share of it is control characters or broken.
MAX_UNREADABLE = 0.1
_CONTROL = bytes({*range(32), 127} - {*b"\t\n\v\f\r"})


def base_spans(text: str) -> list[Span]:
    """The spans that the three patterns find in a text, by start, then kind: leftmost,
    non-overlapping per kind, with matches that are too short dropped."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if _LONG_HEX.search(text):
        found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _readable(data: bytes) -> str | None:
    """The bytes as text, if most of them are text: UTF-8, or UTF-16 with or without a mark."""
    if data.count(0) * 3 >= len(data):
        # Of plain letters in UTF-16 every other byte is 0.
        text = data.decode("utf-16-be" if data[::2].count(0) > data[1::2].count(0) else "utf-16-le", "replace")
        return text if text.count("\ufffd") + text.count("\0") <= MAX_UNREADABLE * len(text) else None
    if len(data) - len(data.translate(None, _CONTROL)) > MAX_UNREADABLE * len(data):
        return None
    text = data.decode(errors="replace")
    return text if text and text.count("\ufffd") <= MAX_UNREADABLE * len(text) else None


def _inflated(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of one or more gzip or zlib streams that follow each other, in pieces."""
    reader = None
    for data in chunks:
        while data:
            reader = reader or zlib.decompressobj(47)
            try:
                out = reader.decompress(data, PIECE)
            except zlib.error:
                yield data  # not compressed after all, or broken from here on
                return
            if out:
                yield out
            data = reader.unconsumed_tail
            if reader.eof:
                data, reader = reader.unused_data, None
                if data[:2] not in _PACKED:
                    if data.strip(b"\0"):
                        yield data
                    return
    if reader and (out := reader.flush()):
        yield out


def _unpacked(chunks: Iterator[bytes], seen: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """Data with all nested compression undone. Data that unpacks to itself is read once."""
    first = next(chunks, b"")
    whole = chain((first,), chunks)
    mark = hashlib.sha256(first).digest()
    if first[:2] not in _PACKED or mark in seen:
        yield from whole
    else:
        yield from _unpacked(_inflated(whole), seen | {mark})


def _base64_texts(token: str) -> Iterator[str]:
    """The text in a base64 token, in pieces; nothing if it holds none."""
    bare = token.rstrip("=").replace("-", "+").replace("_", "/")
    if len(bare) % 4 == 1:
        return
    data, before = base64.b64decode(bare + "=" * (-len(bare) % 4)), b""
    for piece in _unpacked(iter((data,))) if data[:2] in _PACKED else (data,):
        if text := _readable(before + piece):
            yield text
        before = piece[-OVERLAP:]


def _wrapped(text: str) -> list[tuple[int, int, str]]:
    """(start, end, token) of base64 that is wrapped over several lines of one length. The
    first line may have another length, as it can stand after a name. A shorter line at the
    end may belong to the token or not, so there is a token with it and one without."""
    found, done = [], 0
    for m in _BASE64.finditer(text):
        if m.start() < done or m[0][-1] == "=":
            continue
        lines, end, width = [m[0]], m.end(), 0
        while n := _NEXT_LINE.match(text, end):
            width = width or max(len(n[1]), len(m[0]) if len(n[1]) < len(m[0]) else 0)
            if len(n[1]) != width or n[1][-1] == "=":
                if len(n[1]) <= width:
                    found.append((m.start(), n.end(1), "".join([*lines, n[1]])))
                break
            lines.append(n[1])
            end = n.end(1)
        if len(lines) > 1:
            found.append((m.start(), end, "".join(lines)))
            # Lines after a first one of another length may be a token of their own.
            done = end if len(m[0]) == width else done
    return found


def _runs(text: str, escape: str, pattern: re.Pattern, letters: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of ``letters`` and escapes with at least one escape in it."""
    done = 0
    for m in pattern.finditer(text) if escape in text else ():
        yield done + len(text[done:m.start()].rstrip(letters)), m.end()
        done = m.end()


@dataclass
class Layer:
    """An encoded piece of a text. ``contents`` gives its decoded text, in pieces if it is very
    long. ``places`` has the position in the text of each character of the content and of its
    end; it is None where single characters can't be told apart."""

    start: int
    end: int
    contents: Callable[[], Iterable[str]]
    places: list[int] | None = None


def _unescaped(text: str, start: int, end: int, escape: re.Pattern, decode: Callable[[list[str]], Iterable[tuple[str, int]]]) -> Layer:
    """The layer of a run. ``decode`` gets the codes of escapes that follow each other, and gives
    the characters that they stand for, with the number of escapes of each."""
    parts, places, at = [], [], start
    escapes: list[re.Match] = []

    def close() -> None:
        i = 0
        for character, n in decode([m[1] for m in escapes]):
            parts.append(character)
            places.append(escapes[i].start())
            i += n
        escapes.clear()

    for m in escape.finditer(text, start, end):
        if m.start() > at:
            close()
            parts.append(text[at:m.start()])
            places.extend(range(at, m.start()))
        escapes.append(m)
        at = m.end()
    close()
    parts.append(text[at:end])
    places.extend(range(at, end + 1))
    content = "".join(parts)
    return Layer(start, end, lambda: (content,), places)


def _from_utf8(codes: list[str]) -> Iterator[tuple[str, int]]:
    text = bytes.fromhex("".join(codes)).decode(errors="replace")
    # A broken sequence is one character for an unknown number of bytes: each then counts as one.
    exact = "\ufffd" not in text
    return ((c, len(c.encode()) if exact else 1) for c in (text if exact else bytes.fromhex("".join(codes)).decode("latin-1")))


def _from_codes(codes: list[str]) -> Iterator[tuple[str, int]]:
    return ((chr(int(code, 16)), 1) for code in codes)


def _layers(text: str) -> list[Layer]:
    """All encoded pieces of a text."""
    found = [_unescaped(text, a, b, _URL_ESCAPE, _from_utf8) for a, b in _runs(text, "%", _URL, _URL_LETTERS)]
    found += [_unescaped(text, a, b, _UNICODE_ESCAPE, _from_codes) for a, b in _runs(text, "\\u", _UNICODE, _UNICODE_LETTERS)]
    tokens = _wrapped(text) if "\n" in text else []
    # Plain words are lower case but for their first letter; encoded text is not.
    tokens += [(*m.span(), m[0]) for m in _BASE64.finditer(text) if not (m[0][1:].islower() and m[0].isalpha())]
    return found + [Layer(a, b, partial(_base64_texts, token)) for a, b, token in tokens]


def hidden_spans(text: str) -> list[Span]:
    """Spans of the secrets in all decoded layers of a text, in its own positions."""
    found: set[Span] = set()
    seen: set[tuple[int, int, bytes]] = set()
    opened: dict[bytes, tuple[list[Span], list[Layer]]] = {}
    work = deque(_layers(text))
    while work:
        layer = work.popleft()
        places = layer.places
        place = (lambda a, b: (places[a], places[b])) if places else (lambda a, b: (layer.start, layer.end))
        for content in layer.contents():
            name = hashlib.sha256(content.encode("utf-8", "surrogatepass")).digest()
            if (layer.start, layer.end, name) in seen:
                continue
            seen.add((layer.start, layer.end, name))
            if name not in opened:
                opened[name] = base_spans(content), _layers(content)
            spans, layers = opened[name]
            found.update((kind, *place(a, b)) for kind, a, b in spans)
            for inner in layers:
                mapped = [places[i] for i in inner.places] if places and inner.places else None
                work.append(Layer(*place(inner.start, inner.end), inner.contents, mapped))
    return sorted(found, key=lambda s: (s[1], s[0], s[2]))


def secret_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """(base, all) spans of a text, both by start, then kind."""
    if not text:
        return [], []
    base = base_spans(text)
    return base, sorted({*base, *hidden_spans(text)}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_REPORT = pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                     ("base_sha256", pa.string()), ("spans", pa.string())])


def _scan(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        base, every = secret_spans(text.as_py())
        kinds = [k for k, _, _ in base]
        rows.append({**{f"n_{k}": kinds.count(k) for k in KINDS}, "base_sha256": digest(base),
                     "spans": joined(every)})
    return pa.array(rows, _REPORT)


def secret_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``df``: ``id_col``, the numbers of base spans by kind, the
    digest of the base spans, and all spans, also those in decoded layers. A null text is
    empty; repeated rows and null ids are reported like any other; other columns are ignored."""
    found = per_batch(_scan, "struct<n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string>")
    return (df.select(F.col(id_col), found(F.col(text_col)).alias("_found"))
            .select(id_col, "_found.*"))


def masked(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    if not text:
        return text
    out, at = [], 0
    for _, start, end in sorted(secret_spans(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def _mask(texts: pa.Array) -> pa.Array:
    return pa.array([masked(text.as_py()) for text in texts], pa.string())


def mask_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with every secret in ``text_col`` replaced by [SECRET]. Null stays null."""
    new = unused(df, "_masked")
    masked_df = df.withColumn(new, per_batch(_mask, "string")(F.col(text_col)))
    return masked_df.select(*[F.col(new).alias(c) if c == text_col else F.col(c) for c in df.columns])
