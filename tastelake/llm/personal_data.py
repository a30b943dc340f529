"""Personal data in texts: exact patterns, and a trained tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers in their usual form.
People also write "jane (at) example dot org" or leave out the plus sign of a phone number. A
character tagger (``tagger``) learns such spellings: personal data of all kinds is written in many
ways into windows of the corpus's own texts, beside hexadecimal strings, dates, prices and
numbers of other things, and the places are the labels (see ``spellings``).

The tagger reads overlapping windows of every text. Spans decoded in all windows of a text are
reconciled at once, as the non-overlapping set with the greatest total length. Those that pass the
checks of their kind add to the spans of the patterns.

All spans contain a digit, an at sign or a word for it. Windows without any of these are not
decoded, which changes no result.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.llm.columns import hashed_sample, per_batch, unused
from tastelake.llm.spans import Span, digest, free_of, joined
from tastelake.llm.tagger import CharTagger, classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
#: Texts whose windows the tagger is trained on at most: those whose ids have the least hashes.
MAX_FIT_TEXTS = 300
#: Windows that it is trained on, and their width. Shorter ones than it reads later save time.
FIT_WINDOWS, FIT_WIDTH = 1600, 64

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can't start inside a run of digits unless the run's start has one as well, so the
# look-behind only saves time on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]|[\[({] ?at ?[\])}]|\bat [\w-]+ ?(?:\.[a-z]|[\[({]|dot\b)", re.I)
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGITS = "0123456789"


def _emails(text: str) -> list[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a domain. Searching from each at sign keeps the
    time linear where a text has very long runs of letters."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    return found


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """The spans of the patterns by kind, then start: leftmost and non-overlapping per kind,
    without addresses with a part over 255, card numbers of a wrong length or checksum, and
    phone numbers of a wrong length."""
    digits = lambda m: _NOT_DIGIT.sub("", m[0])
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    return [*_emails(text),
            *(("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))),
            *(("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
            *(("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15)]


def _window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that have a digit or an at sign."""
    last = max(0, -(-(len(text) - WINDOW) // STRIDE)) * STRIDE
    starts: set[int] = set()
    at = 0
    while m := _CLUE.search(text, at):
        first = max(0, (m.start() - WINDOW) // STRIDE + 1) * STRIDE
        near = min(m.start() // STRIDE * STRIDE, last)
        starts.update(range(first, near + 1, STRIDE))
        at = near + STRIDE if near < last else len(text)
    return sorted(starts)


def _digits(rng: np.random.Generator, n: int) -> str:
    return "".join(map(str, rng.integers(0, 10, n)))


def spellings(rng: np.random.Generator, kind: str) -> str:
    """Made-up personal data of a kind, in one of many spellings. Any other kind gives text that
    only looks like it: hexadecimal strings, dates, prices, versions and long numbers."""
    pick = lambda *options: str(rng.choice(options))
    name = lambda low, high: "".join(chr(c) for c in rng.integers(97, 123, rng.integers(low, high)))
    if kind == "email":
        at, dot = pick("@", "@", " at ", " (at) ", "[at]", "(at)", " @ ", " AT "), pick(".", ".", " dot ", " (dot) ", "[dot]")
        local = name(2, 9) + pick("", "." + name(2, 8), "_" + name(2, 6), _digits(rng, 2))
        return local + at + dot.join([name(3, 11), *[name(2, 6)] * int(rng.integers(0, 2)), pick("com", "org", "net", "de", "fr", "example")])
    if kind == "ip":
        return pick(".", ".", "[.]", " . ", "(.)", " dot ").join(map(str, rng.integers(0, 256, 4)))
    if kind == "card":
        digits = _digits(rng, int(rng.integers(12, 19)))
        digits += next(d for d in "0123456789" if luhn(digits + d))
        sign = pick(" ", "-", "", ".", "_", " - ", "/")
        return sign.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "phone":
        area, a, b = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
        return pick("+1 ", "", "", "001 ", "+44 ", "+") + pick(f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"{area}.{a}.{b}", f"{area} {a} {b}",
                                                              f"({area}) {a} {b}", f"{area}/{a}-{b}")
    return pick("".join(rng.choice(list("0123456789abcdef"), rng.integers(8, 65))), f"20{_digits(rng, 2)}-0{rng.integers(1, 10)}-1{rng.integers(10)}",
                f"{_digits(rng, 2)}:{_digits(rng, 2)}:{_digits(rng, 2)}", f"{_digits(rng, 3)}.{_digits(rng, 2)}", _digits(rng, int(rng.integers(1, 20))),
                f"v{rng.integers(20)}.{rng.integers(20)}.{rng.integers(20)}", f"{_digits(rng, 1)},{_digits(rng, 3)},{_digits(rng, 3)}",
                f"{name(2, 7)} at {name(3, 9)}", f"#{_digits(rng, 6)}", f"{name(2, 6)}{_digits(rng, 3)}.{name(2, 4)}")


def training_windows(texts: list[str], n: int = FIT_WINDOWS, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of texts with made-up data written into them, as classes, and the tags of their
    characters: 0 outside, 2k + 1 for the first and 2k + 2 for other characters of a span of kind k."""
    rng = np.random.default_rng(seed)
    windows, tags = np.zeros((n, FIT_WIDTH), np.int64), np.zeros((n, FIT_WIDTH), np.int64)
    for i in range(n):
        around = texts[rng.integers(len(texts))] if texts else ""
        start = int(rng.integers(0, max(len(around) - 2 * WINDOW, 0) + 1))
        line, own = "", []
        for kind in rng.permutation([*KINDS, "email", "other", "other"])[:rng.integers(1, 4)]:
            # Digits of the text itself have no label, so they are left out.
            size = int(rng.integers(0, 30))
            line += re.sub(r"[0-9@]+", "", around[start:start + size])
            start += size
            line += str(rng.choice(["", " ", " ", ": ", "\n", " ("])) if line and not line.endswith(" ") else ""
            found = spellings(rng, str(kind))
            if kind in KINDS:
                own.append((KINDS.index(kind), len(line), len(line) + len(found)))
            line += found + str(rng.choice([" ", ". ", ", ", "\n", ") ", ""]))
        line += re.sub(r"[0-9@]+", "", around[start:start + WINDOW])
        shift = int(rng.integers(0, max(min(len(line) - FIT_WIDTH, 40), 0) + 1))
        windows[i] = classes(line[shift:shift + FIT_WIDTH], FIT_WIDTH)
        for k, a, b in own:
            tags[i, max(a - shift, 0):max(b - shift, 0)] = 2 * k + 2
            if 0 <= a - shift < FIT_WIDTH:
                tags[i, a - shift] = 2 * k + 1
    return windows, tags


def _spans(tags: np.ndarray, start: int, text: str) -> list[tuple[str, int, int, bool, bool]]:
    """(kind, start, end, cut before, cut after) of the spans in one decoded window. A span is cut
    where it touches an inner edge of the window."""
    found, a = [], 0
    end = min(WINDOW, len(text) - start)
    while a < end:
        kind = (tags[a] + 1) // 2
        b = a + 1
        while b < end and tags[b] == 2 * kind and kind:
            b += 1
        if kind:
            found.append((KINDS[kind - 1], start + a, start + b, a == 0 and start > 0, b == WINDOW and start + b < len(text)))
        a = b
    return found


def _whole(spans: list[tuple[str, int, int, bool, bool]]) -> list[Span]:
    """Spans that are not cut, and those that are whole once the parts in several windows are
    put together."""
    out: list[Span] = []
    open_: dict[str, tuple[int, int]] = {}  # by kind, a stretch that is cut at its end
    for kind, a, b, before, after in sorted(spans, key=lambda s: (s[1], s[2])):
        start = a
        if before:
            if kind not in open_ or open_[kind][1] < a:
                continue
            start = open_[kind][0]
        if after:
            open_[kind] = (start, b)
        else:
            out.append((kind, start, b))
    return out


def reconciled(spans: list[Span]) -> list[Span]:
    """The non-overlapping spans of a text with the greatest total length."""
    spans = sorted(set(spans), key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in spans]
    best = [(0, 0, -1)]  # greatest total of the first i spans, how many come before, the span taken
    for i, (_, a, b) in enumerate(spans):
        before = bisect_right(ends, a, 0, i)
        taken = best[before][0] + b - a
        best.append((taken, before, i) if taken > best[i][0] else (best[i][0], i, -1))
    chosen, i = [], len(spans)
    while i:
        _, before, span = best[i]
        if span >= 0:
            chosen.append(spans[span])
        i = before
    return chosen[::-1]


_DOT = r"(?:\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s|\.)"
#: An e-mail address in any of its spellings. Alone it would match much else.
_EMAIL = re.compile(rf"[a-z0-9._%+-]+(?:\s?(?:[\[({{]\s?at\s?[\])}}]|@)\s?|\sat\s)[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)*{_DOT}[a-z]{{2,}}", re.I)
_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:.*[0-9])?", re.S)
_DATE = re.compile(r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}|\d\d:\d\d")


def _exact(span: Span, text: str) -> Span | None:
    """A tagged span with its exact borders: the address in or across it, or its first to last
    digit. None if it lacks what its kind needs, or is part of a longer word or number, such as
    a hexadecimal string."""
    kind, a, b = span
    if kind == "email":
        near = (m for m in _EMAIL.finditer(text, max(0, a - 24), b + 24) if m.start() < b and m.end() > a)
    else:
        while a and text[a - 1] in _DIGITS and text[a] in _DIGITS:
            a -= 1
        while b < len(text) and text[b] in _DIGITS and text[b - 1] in _DIGITS:
            b += 1
        near = _NUMBER.finditer(text, a, b)
    m = next(near, None)
    if not m or (m.start() and text[m.start() - 1].isalnum()) or text[m.end():m.end() + 1].isalnum():
        return None
    digits, parts = _NOT_DIGIT.sub("", m[0]), re.split(rf"\s?{_DOT}\s?", m[0])
    letters = re.search("[A-Za-z]", m[0]) or _DATE.search(m[0])
    fits = {"email": True, "ip": len(parts) == 4 and all(x.isascii() and x.isdecimal() and len(x) <= 3 and int(x) <= 255 for x in parts),
            "card": not letters and 13 <= len(digits) <= 19 and luhn(digits),
            "phone": not letters and 9 <= len(digits) <= 15 and len(re.findall("[0-9]+", m[0])) >= 3}
    return (kind, *m.span()) if fits[kind] else None


def fit_tagger(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_texts: int = MAX_FIT_TEXTS) -> CharTagger:
    """Train a tagger on made-up data within the words of at most ``max_texts`` texts, of which
    at most 4,000 characters each are read, from a place chosen by hash."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - 4000, F.lit(1))).cast("int") + 1
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    chosen = hashed_sample(rows, "id", max_texts).select("id", F.substring("text", place, F.lit(4000)).alias("text")).collect()
    tagger = CharTagger(2 * len(KINDS) + 1)
    tagger.fit(*training_windows([r["text"] for r in sorted(chosen, key=lambda r: (r["id"], r["text"]))]), batch=60, rate=0.015)
    return tagger


def tagged_spans(texts: list[str], tagger: CharTagger, batch: int = 1024) -> list[list[Span]]:
    """The reconciled spans that the tagger finds in each text."""
    found: list[list] = [[] for _ in texts]
    waiting = [(i, start) for i, text in enumerate(texts) for start in _window_starts(text)]
    for at in range(0, len(waiting), batch):
        part = waiting[at:at + batch]
        tags = tagger.decode(np.stack([classes(texts[i][s:s + WINDOW], WINDOW) for i, s in part]))
        for (i, start), own in zip(part, tags):
            if own.any():
                found[i] += _spans(own, start, texts[i])
    return [reconciled([e for s in _whole(spans) if (e := _exact(s, text))]) for spans, text in zip(found, texts)]


def all_spans(texts: list[str], tagger: CharTagger) -> list[tuple[list[Span], list[Span]]]:
    """(base, all) spans of each text, both by kind, then start."""
    out = []
    for text, more in zip(texts, tagged_spans(texts, tagger)):
        base = base_spans(text) if _CLUE.search(text) else []
        out.append((base, sorted(base + free_of(more, base), key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


_REPORT = pa.struct([*((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])


def personal_data_report(df: DataFrame, tagger: CharTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``df``: ``id_col``, the numbers of pattern spans by kind, the
    digest of these spans, and all spans. A null text is empty; repeated rows and null ids
    are reported like any other; other columns are ignored."""
    def report(column: pa.Array) -> pa.Array:
        rows = []
        for base, every in all_spans([t or "" for t in column.to_pylist()], tagger):
            kinds = [k for k, _, _ in base]
            rows.append({**{f"n_{k}": kinds.count(k) for k in KINDS}, "base_sha256": digest(base), "spans": joined(every)})
        return pa.array(rows, _REPORT)

    found = per_batch(report, f"struct<{','.join(f'n_{k}:bigint' for k in KINDS)},base_sha256:string,spans:string>")
    return df.select(F.col(id_col), found(F.col(text_col)).alias("_found")).select(id_col, "_found.*")


def mask_personal_data(df: DataFrame, tagger: CharTagger, text_col: str = "text") -> DataFrame:
    """``df`` with every span in ``text_col`` replaced by its kind, as in [EMAIL]."""
    def mask(column: pa.Array) -> pa.Array:
        out = []
        for text, (_, spans) in zip(column.to_pylist(), all_spans([t or "" for t in column.to_pylist()], tagger)):
            parts, at = [], 0
            for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
                if a >= at:
                    parts += [text[at:a], f"[{kind.upper()}]"]
                at = max(at, b)
            out.append(text and "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    new = unused(df, "_masked")
    masked = df.withColumn(new, per_batch(mask, "string")(F.col(text_col)))
    return masked.select(*[F.col(new).alias(c) if c == text_col else F.col(c) for c in df.columns])
