"""Quality, line rules, licences, secrets and personal data. All names, numbers, keys and
passwords in these tests are made up."""

import base64
import gzip
import re
import textwrap
import time
import urllib.parse

import numpy as np
import pyarrow as pa
import pytest

from tastelake.llm import licences, personal_data, quality, queries, rules, secret_scan
from tastelake.llm.tagger import CharTagger

PROSE = "The river was high after the rain, and nobody crossed it that day. "
STORY = PROSE + "Two farmers waited by the bridge until noon. Their dogs slept in the shade of an old cart."


def test_quality_model_on_held_out_documents(spark, sf01):
    scored = queries.document_quality(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    held_out = scored.join(labels, "doc_id").where("held_out")
    assert held_out.count() > 50
    assert held_out.where("predicted = quality").count() >= 0.95 * held_out.count()


def test_good_texts_alone_separate_good_from_bad(documents):
    rng = np.random.default_rng(2)
    prose = lambda: " ".join(rng.choice(STORY.split(), 60))
    spam = lambda: " ".join(rng.choice(["BUY!!!", "$$$", "CLICK", "***", "WIN", "NOW!!!"], 60))
    rows = [(i, prose() if i % 4 else spam()) for i in range(1200)]
    labels = documents([]).sparkSession.createDataFrame([(i, 1) for i in range(0, 400) if i % 4], "doc_id long, quality int")
    model = quality.fit_quality_model(documents(rows), labels)
    assert 0.55 < model.prior < 0.8  # of the unlabelled texts: 600 good, 300 bad
    scores = {r.doc_id: r.score for r in quality.with_quality(documents(rows), model, "score").collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 > 0) for i, _ in rows) >= 1190


def test_quality_of_odd_texts_is_a_number():
    x = quality.measures(pa.array(["", None, " \n", "a", PROSE * 9, "é" * 200_000]))
    assert np.isfinite(x).all() and not x[:3].any()
    model = quality.fit(x[4:], x, 0.8, steps=50)
    assert ((0 <= model.score(x)) & (model.score(x) <= 1)).all()


def test_line_rules(documents):
    menu = "Home | News | About | Contact"
    rows = [(1, STORY + "\n" + menu), (2, "\n".join([menu] * 12)), (3, PROSE), (4, None), (5, "One line.\nOne line.\n \n \n"),
            (6, STORY + "\nAccept cookies to go on.\n" + PROSE[::-1])]
    found = {r.doc_id: r for r in rules.rule_report(documents(rows)).collect()}
    assert found[1].kept and not found[2].kept and found[3].base_failed
    assert (found[4].n_words, found[4].kept, found[5].n_dup_lines, found[1].n_symbols) == (0, False, 1, 3)
    assert (found[1].n_repeat_words, found[2].n_dup_lines) == (0, 11)
    cleaned = {r.doc_id: r.text for r in rules.clean_lines(documents(rows)).collect()}
    assert cleaned[1] == STORY and "cookies" not in cleaned[6] and cleaned[2] == ""


def test_lines_of_all_scripts_can_be_closed(documents):
    closed = ["नदी बारिश के बाद ऊँची थी।", "雨后河水很高。", "كان النهر عاليا بعد المطر؟", "แม่น้ำสูงหลังฝนตก", "Река была высокой.", "«Ja»", "Ends here 😀!"]
    cut = ["Fin du menu û", "to næ", "नदी बारिश", "雨后河水", "Home", "word 😀"]
    verdicts = rules.rule_report(documents(list(enumerate(closed + cut)))).collect()
    lost = {r.doc_id: r.n_lost_words for r in verdicts}
    assert [bool(lost[i]) for i in range(len(closed + cut))] == [False] * len(closed) + [True] * len(cut)


def test_licence_notices(documents):
    bsd = next(t for _, t in licences.TEMPLATES if t.startswith("Redistribution and use"))
    isc = next(t for _, t in licences.TEMPLATES if t.startswith("Permission to use"))
    mit = next(t for _, t in licences.TEMPLATES if t.startswith("Permission is hereby"))
    wrap = lambda text: "\n# ".join(textwrap.wrap(text, 70))
    rows = [(1, "Some text.\nReleased under the MIT License.\nmore"), (2, "licensed under the apache license version 2.0!"),
            (3, "This license is not the one you wanted to read about"), (4, None), (5, ""), (6, "License " * 10_000),
            (7, "This project is released under the MIT License."), (8, f"{STORY} Licensed under CC BY-SA 4.0. {STORY}"),
            (9, f"{STORY}\n# {wrap(bsd)}\n{STORY}"), (10, wrap(isc)), (11, f"Copyright 2020 A. Writer\n\n{wrap(mit)}, and more"),
            (12, "Released under the MIT License. " * 300), (13, mit[:200])]
    found = {}
    for r in licences.licence_notices(documents(rows)).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.licence, round(r.similarity, 2)))
    assert found.pop(12) and found == {
        1: [(2, "MIT", 1.0)], 2: [(0, "Apache-2.0", 1.0)], 7: [(3, "MIT", 1.0)], 8: [(len(STORY.split()), "CC-BY-SA-4.0", 1.0)],
        9: [(len(STORY.split()), "BSD-3-Clause", 1.0)], 10: [(0, "ISC", 1.0)], 11: [(4, "MIT", 1.0)]}
    assert licences.licence_notices(documents(rows).limit(0)).count() == 0


def test_licence_notices_against_brute_force(documents):
    """Every passage of a template's length that is similar enough lies at a place that is found."""
    rng = np.random.default_rng(3)
    templates = licences.TEMPLATES[:2] + licences.TEMPLATES[7:12] + licences.TEMPLATES[20:23]
    pairs = lambda words: set(zip(words, words[1:]))
    rows, expected = [], {}
    for i in range(120):
        words = licences._template_words(templates[rng.integers(len(templates))][1])
        for _ in range(rng.integers(0, 4)):
            words[rng.integers(len(words))] = rng.choice(["the", "license", "odd", "under", "mit"])
        text = ["some", "words", "before"][:rng.integers(4)] + words + ["and", "after"][:rng.integers(3)]
        rows.append((i, " ".join(text)))
        for licence, template in templates:
            own = licences._template_words(template)
            for start in range(len(text) - len(own) + 1):
                a, b = pairs(own), pairs(text[start:start + len(own)])
                if 2 * len(a & b) / (len(a) + len(b)) >= licences.MIN_SIMILARITY:
                    expected.setdefault(i, set()).add(licence)
    found = {}
    for r in licences.licence_notices(documents(rows), templates=templates).collect():
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert set(expected) == set(found) and len(found) > 60
    assert all(found[i] <= expected[i] for i in found)


def layers(text):
    yield urllib.parse.quote(text, safe="")
    yield base64.b64encode(text.encode()).decode()
    yield base64.b64encode(gzip.compress(text.encode())).decode()
    yield "".join(f"\\u{ord(c):04x}" for c in text)


def test_secrets_behind_nested_layers():
    secret = "password=correcthorse9"
    for outer in layers(secret):
        for text in (outer, *layers(outer)):
            base, every = secret_scan.secret_spans(f"é {text} end")
            assert any(kind == "assign" and 2 <= a < b <= 2 + len(text) for kind, a, b in every), text
            assert set(base) <= set(every)


def test_an_encoded_secret_at_two_places():
    for hidden in layers("password=correcthorse9"):
        text = f"first {hidden} then\n{hidden} end"
        masked = secret_scan.masked(text)
        assert masked.count("[SECRET]") == 2 and hidden not in masked, text


def test_secrets_in_wrapped_base64():
    rng = np.random.default_rng(5)
    for size in range(40, 260, 7):
        filler = "".join(chr(c) for c in rng.integers(97, 123, size))
        plain = f"{filler} password=correcthorse9 {filler[::-1]}".encode()
        for data in (plain, gzip.compress(plain)):
            token = base64.b64encode(data).decode()
            for width, end in ((64, "\n"), (76, "\r\n")):
                hidden = end.join(token[i:i + width] for i in range(0, len(token), width))
                for text in (f"Data:\n{hidden}\nend of it", f"data: {hidden}"):
                    start = text.index(hidden)
                    spans = secret_scan.secret_spans(text)[1]
                    assert ("assign", start, start + len(hidden)) in spans, text


def test_layers_in_other_encodings():
    plain = "name\u00a0x\x0cpassword=correcthorse9\x07 end"
    joined = gzip.compress(b"nothing in the first part") + gzip.compress(plain.encode())
    for data in (plain.encode(), plain.encode("utf-16"), plain.encode("utf-16-be"), plain.encode("latin-1"), joined,
                 gzip.compress(joined), gzip.compress(plain.encode("utf-16-le"))):
        token = base64.b64encode(data).decode()
        assert ("assign", 6, 6 + len(token)) in secret_scan.secret_spans(f"data: {token} end")[1]


def test_a_very_large_layer_is_searched_to_its_end():
    data = gzip.compress(b"many words " * 8_000_000 + b"password=correcthorse9")
    token = base64.b64encode(data).decode()
    assert ("assign", 0, len(token)) in secret_scan.secret_spans(token)[1]


def test_time_is_linear_in_the_length_of_a_run():
    for text in ("a" * 1_000_000 + "%41 \\u0041" + "a" * 1_000_000, "%" + "25" * 200_000 + "41", "\\" + "u005c" * 100_000 + "u0041",
                 "%41" * 100_000, "a%" * 200_000, "\\u00" * 100_000, "A" * 1_000_000):
        start = time.process_time()
        secret_scan.secret_spans(text)
        assert time.process_time() - start < 4, text[:20]


def test_base_secrets_agree_with_plain_expressions():
    kinds = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    rng = np.random.default_rng(8)
    parts = ["password", "Token", "api_key", "AKIA", "Q7" * 8, "0af9" * 6, "=", ": ", "'", "abc123", "é", " ", "\n", "secret"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 9)))
        expected = [(k, *m.span()) for k, p in kinds.items() for m in p.finditer(text) if least[k](m)]
        assert secret_scan.base_spans(text) == sorted(expected, key=lambda s: (s[1], list(kinds).index(s[0])))


def test_plain_secrets_and_masks(documents):
    text = 'api_key: "abc123" token=ab AKIA' + "Q" * 16 + " " + "0af9" * 6
    base, every = secret_scan.secret_spans(text)
    assert [(k, text[a:b]) for k, a, b in base] == [("assign", 'api_key: "abc123'), ("access", "AKIA" + "Q" * 16), ("hex", "0af9" * 6)]
    rows = documents([(1, text), (2, None), (3, ""), (4, "plain " * 50_000)])
    found = {r.doc_id: r for r in secret_scan.secret_report(rows).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex, found[2].spans, found[4].n_hex) == (1, 1, 1, "", 0)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(rows).collect()}
    assert masked[1].count("[SECRET]") == 3 and masked[2] is None and masked[4] == "plain " * 50_000


def test_personal_data_patterns_agree_with_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    texts = ["a@b.c_d@e.f x", "@@a@b..c a@b.c@d.e", "x%y+z@mail-1.example.com.", "né.e@a.b", "a@b a@b.c.d-", ""]
    for text in texts:
        assert [s[1:] for s in personal_data.base_spans(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]
    text = "10.0.0.256 or 1.2.3.4.5, 4111 1111 1111 1111, 4111111111111112; +1 (205) 555-0613 +12"
    assert [(k, text[a:b]) for k, a, b in personal_data.base_spans(text)] == [
        ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (205) 555-0613")]


@pytest.fixture(scope="module")
def tagger(documents):
    return personal_data.fit_tagger(documents([(i, PROSE * (i % 5 + 1) + STORY) for i in range(60)]))


def test_tagger_finds_spellings_that_the_patterns_miss(tagger):
    rng = np.random.default_rng(3)
    for kind, least in (("email", 30), ("ip", 40), ("card", 40), ("phone", 40)):
        planted = [personal_data.spellings(rng, kind) for _ in range(50)]
        texts = [f"{PROSE}Please use {p} before noon. {PROSE}" for p in planted]
        start = len(PROSE) + len("Please use ")
        found = [(kind, start, start + len(p)) in every for p, (_, every) in zip(planted, personal_data.all_spans(texts, tagger))]
        assert sum(found) >= least, kind


def test_tagger_adds_nothing_to_other_numbers(tagger):
    rng = np.random.default_rng(4)
    texts = [f"{PROSE}Key {personal_data.spellings(rng, 'other')} of it. {PROSE}" for _ in range(400)]
    texts += ["sum " + "".join(rng.choice(list("0123456789abcdef"), 64)) for _ in range(200)] + ["4111 1111 1111 1112", "+1 23 45", "300.1.2.3"]
    assert all(set(base) == set(every) for base, every in personal_data.all_spans(texts, tagger))


def test_a_span_longer_than_the_windows_overlap(tagger):
    parts = [("email", 10, 96, False, True), ("email", 48, 130, True, False), ("ip", 140, 150, False, False), ("card", 200, 240, True, False)]
    assert personal_data._whole(parts) == [("email", 10, 130), ("ip", 140, 150)]


def test_personal_data_report_and_masks(documents, tagger):
    text = PROSE * 2 + "phone +1 (205) 555-0613 or new.name@mail.example.com. " + PROSE
    found = personal_data.personal_data_report(documents([(1, text), (2, None), (3, "7" * 100_000), (1, text), (None, text)]), tagger).collect()
    assert sorted((r.doc_id or 0, r.n_phone, r.n_email) for r in found) == [(0, 1, 1), (1, 1, 1), (1, 1, 1), (2, 0, 0), (3, 0, 0)]
    masked = personal_data.mask_personal_data(documents([(1, text), (2, None)]), tagger).collect()
    assert {"[PHONE]" in (r.text or "") for r in masked} == {True, False}


def test_tagger_gradients():
    model, rng = CharTagger(3, hidden=4), np.random.default_rng(1)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    x, tags = rng.integers(0, 98, (3, 7)), rng.integers(0, 3, (3, 7))
    _, gradients = model.gradients(x, tags)
    for name, value in model.p.items():
        at = (x[0, 2] if name.startswith("in_") else 0, *[1] * (value.ndim - 1))
        losses = []
        for step in (1e-4, -2e-4):
            value[at] += step
            losses.append(model.gradients(x, tags)[0])
        value[at] += 1e-4
        assert abs((losses[0] - losses[1]) / 2e-4 - gradients[name][at]) < 1e-3


def test_reconciled_spans_are_the_longest_set():
    spans = [("ip", 0, 5), ("ip", 4, 12), ("card", 10, 14), ("ip", 5, 9), ("ip", 0, 5)]
    assert personal_data.reconciled(spans) == [("ip", 0, 5), ("ip", 5, 9), ("card", 10, 14)]
