"""Fill-in-the-middle texts against a plain reading of their rules, and exact round trips."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from tastelake.llm.infill import fill_in_middle, infill_report, rearranged, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["", " ", "word", " word", "word ", "two words", "été 😀 größer\n\nline  \t", "a b c\x0bd", "has <M> in it", "<S", "x" * 70_000,
         "many words " * 20_000]


def test_outputs_follow_the_rules(spark, documents):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(240)]
    found = {r["doc_id"]: tuple(r)[1:] for r in fill_in_middle(documents(rows)).collect()}
    assert found == {i: plainly(i, text) for i, text in rows}
    assert {form for _, form, *_ in found.values()} == {"plain", "psm", "spm"}


def test_texts_are_restored_from_output_and_form(spark, documents):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(120)] + [(500, None), (3, TEXTS[3]), (None, "no id here")]
    report = infill_report(documents(rows)).collect()
    assert len(report) == len(rows)
    expected = sorted(hashlib.sha256((text or "").encode()).hexdigest() for _, text in rows)
    assert sorted(r["restored_sha256"] for r in report) == expected
    assert infill_report(documents(rows).limit(0)).count() == 0


@given(st.text("<>PSM a", max_size=30).filter(lambda t: not re.search("<[PSM]>", t)), st.integers(0, 30), st.integers(0, 30),
       st.sampled_from(["psm", "spm"]))
def test_any_cuts_are_undone(text, a, b, form):
    a, b = sorted((min(a, len(text)), min(b, len(text))))
    assert restored(bytes(rearranged(text.encode(), a, b, form)), form) == text.encode()
